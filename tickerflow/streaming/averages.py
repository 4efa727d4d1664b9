"""The cumulative moving average of a message stream, in which no bar is too late.

Spark allows no ordered window on a stream, and correcting one day changes the average of all later
days. So each ticker's state holds its last close of every day, which the calendar bounds.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, unix_date, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickerflow.functions.numeric import finite_or_null
from tickerflow.operators import messages as codec
from tickerflow.operators.bars import with_bar_day
from tickerflow.streaming.runner import Sink, table_sink

_STATE_SCHEMA = "days binary"
_OUTPUT_SCHEMA = "ticker string, day int, close double, cma double"
_CLOSE_DTYPE = np.dtype(
    [
        ("day", "<i4"),
        ("close", "<f8"),
        ("msg_time", "<i8"),
        ("msg_partition", "<i4"),
        ("msg_offset", "<i8"),
        ("pos", "<i4"),
    ]
)


def stream_moving_average(
    messages: DataFrame, *, output: str, default_ticker: str | None = None
) -> list[Sink]:
    """Maintain each ticker's closes and averages, upserting from the earliest changed day on."""
    valid_messages = codec.filter_valid_messages(
        codec.parse_messages(messages, default_ticker)
    )
    columns = {
        "day": unix_date("date"),
        "close": finite_or_null("c"),
        "msg_time": unix_micros("msg_time"),
    }
    bars = with_bar_day(codec.decode_bar_messages(valid_messages))
    closes = bars.withColumns(columns).select("ticker", *_CLOSE_DTYPE.names)
    updates = (
        closes.mapInPandas(_drop_superseded_closes, closes.schema)
        .groupBy("ticker")
        .applyInPandasWithState(
            _update_state,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select("ticker", date_from_unix_date("day").alias("date"), "close", "cma")
    )
    return [table_sink("averages", updates, output, ["ticker", "date"])]


def _drop_superseded_closes(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop superseded closes before the shuffle; a streaming aggregation is not allowed here."""
    for pdf in frames:
        yield pdf.sort_values(codec.BAR_ORDER).drop_duplicates(
            ["ticker", "day"], keep="last"
        )


def _update_state(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a ticker's new closes into its state, one frame at a time, and emit changed rows."""
    (state_bytes,) = state.getOption or (b"",)
    days = previous = np.frombuffer(state_bytes, _CLOSE_DTYPE)
    for pdf in frames:
        days = _last_per_day(np.concatenate([days, _to_records(pdf)]))
    state.update((days.tobytes(),))
    prefix = days[: len(previous)]
    is_unchanged = (prefix["day"] == previous["day"]) & (
        prefix["close"] == previous["close"]
    )
    start = np.argmin(np.append(is_unchanged, False))
    if start < len(days):
        counts = np.cumsum(~np.isnan(days["close"]))
        cma = np.nancumsum(days["close"]) / np.where(counts > 0, counts, np.nan)
        updates = {
            "day": days["day"][start:],
            "close": days["close"][start:],
            "cma": cma[start:],
        }
        yield pd.DataFrame({"ticker": key[0], **updates})


def _to_records(pdf: pd.DataFrame) -> np.ndarray:
    records = np.empty(len(pdf), _CLOSE_DTYPE)
    for name in _CLOSE_DTYPE.names:
        records[name] = pdf[name].to_numpy()
    return records


def _last_per_day(closes: np.ndarray) -> np.ndarray:
    ordered = closes[
        np.lexsort([closes[name] for name in reversed(["day", *codec.BAR_ORDER])])
    ]
    return ordered[np.append(np.diff(ordered["day"]) > 0, True)]
