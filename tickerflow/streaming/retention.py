"""The cumulative moving average of a message stream, with a memory of fixed size per ticker.

A day freezes once a message has shown a day more than the retention period newer. Whether a bar
came in time thus depends on the other messages of its batch. Keyed state would have to gather a
hot ticker's whole batch in one task to decide that, so here it is decided by aggregates, and the
memory is a table with one row per ticker.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    desc,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    try_divide,
    unix_date,
    when,
)

from tickerflow.functions.numeric import finite_or_null
from tickerflow.operators import messages as codec
from tickerflow.operators.bars import with_bar_day
from tickerflow.operators.joins import join_salted
from tickerflow.operators.ordering import cumulative_frame, unbounded_frame
from tickerflow.sources.parquet import ParquetTable
from tickerflow.streaming.runner import Sink, quarantine_late_rows, upsert
from tickerflow.workspace import cached

_MESSAGE = "struct<msg_time timestamp, msg_partition int, msg_offset bigint>"
STATE_SCHEMA = (
    "ticker string, frozen_sum double, frozen_count bigint, first_open_day int, "
    f"open_days array<struct<day int, bar struct<message {_MESSAGE}, pos int, close double>>>"
)

# Number of salt buckets across which the bars for one ticker and day are distributed.
_NUM_SALT_BUCKETS = 64


def stream_retained_average(
    messages: DataFrame,
    *,
    output: str,
    memory: str,
    retention_days: int = 30,
    default_ticker: str | None = None,
    quarantine: str | None = None,
) -> list[Sink]:
    """Maintain each ticker's closes and averages, ignoring bars older than the retention period.

    The state table ``memory`` holds a ticker's open days, and only the sum and count of its frozen
    days. Messages may arrive out of order. If later messages have already frozen a bar's day, the
    bar is written to ``late`` under ``quarantine``, which defaults to a path next to ``output``.
    """
    if retention_days < 0:
        raise ValueError("The retention cannot be negative.")

    def process_batch(batch_messages: DataFrame) -> None:
        state_table = ParquetTable(batch_messages.sparkSession, memory, STATE_SCHEMA)
        with cached(_explode_bars(batch_messages)) as batch, ExitStack() as caches:
            state = state_table.read_or_empty()
            new_bars = _latest_bars_before_freeze(batch, retention_days)
            if state_table.versions():
                caches.enter_context(cached(state))
                # Populate the cache first, or the next join's two concurrent scans would each do so.
                batch.write.format("noop").mode("append").save()
            bars = batch.select(
                "ticker", "day", "bar.message.*", "bar.pos", "bar.close"
            )
            quarantine_path = quarantine or f"{output}-quarantine"
            quarantine_late_rows(
                bars, _find_late_bars(bars, state), codec.BAR_ORDER, quarantine_path
            )
            with cached(_compute_averages(new_bars, state, retention_days)) as averages:
                # Commit the state last: once it is updated, reprocessing the batch is a no-op.
                updates = averages.filter("changed").select(
                    "ticker", "date", "bar.close", "cma"
                )
                upsert(updates, output, ["ticker", "date"])
                state_table.upsert(_build_state(averages), ["ticker"])

    valid_messages = codec.filter_valid_messages(
        codec.parse_messages(messages, default_ticker)
    )
    # These rows are logged and read back, so keep one row per message and prune unused fields.
    pruned_bars = arrays_zip(
        *(col("bars")[name].alias(name) for name in codec.CONSUMED_FIELDS)
    )
    return [
        Sink(
            "averages",
            valid_messages.withColumn("bars", pruned_bars),
            process_batch,
            needs_order=True,
        )
    ]


def _explode_bars(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per bar, with its day, arrival order and close."""
    message = struct(*codec.MESSAGE_ORDER).alias("message")
    return with_bar_day(codec.decode_bar_messages(messages)).select(
        "ticker",
        unix_date("date").alias("day"),
        struct(message, "pos", finite_or_null("c").alias("close")).alias("bar"),
    )


def _find_late_bars(bars: DataFrame, memory: DataFrame) -> DataFrame:
    """Return bars for frozen days that were sent before the latest message in the state table."""
    latest_message = array_max("open_days.bar.message").alias("newest")
    progress = memory.select("ticker", "first_open_day", latest_message)
    is_frozen = col("day") < col("first_open_day")
    joined = join_salted(bars, progress, ["ticker"], codec.BAR_ORDER)
    is_out_of_order = struct(*codec.MESSAGE_ORDER) < col("newest")
    return joined.filter(is_frozen & is_out_of_order).select(bars.columns)


def _latest_bars_before_freeze(bars: DataFrame, retention_days: int) -> DataFrame:
    """Return each day's latest bar, up to and including the first batch message that freezes it."""
    message = col("bar.message")
    keys = ["ticker", "day", "salt"]
    newest_first = Window.partitionBy("ticker").orderBy(desc("day"))
    freeze_window = newest_first.rangeBetween(
        Window.unboundedPreceding, -retention_days - 1
    )
    salted = bars.withColumn("salt", pmod(F.hash(message), lit(_NUM_SALT_BUCKETS)))
    deadlines = salted.groupBy(keys).agg(
        F.min(F.min(message)).over(freeze_window).alias("deadline")
    )
    on_time_bars = salted.join(deadlines, keys).filter(
        message <= coalesce("deadline", message)
    )
    return on_time_bars.groupBy("ticker", "day").agg(F.max("bar").alias("bar"))


def _compute_averages(
    new_bars: DataFrame, memory: DataFrame, retention_days: int
) -> DataFrame:
    """Compute ``cma`` and a ``changed`` flag for the open and new days of tickers with new bars."""
    tickers = (
        new_bars.groupBy("ticker")
        .agg(collect_list(struct("day", "bar")).alias("new_days"))
        .join(memory, "ticker", "left")
        .fillna(0, ["frozen_sum", "frozen_count"])
    )
    previous_bar = F.max(when(col("is_new") == 0, col("bar"))).alias("earlier")
    daily_bars = (
        tickers.select(
            "*", posexplode(array("open_days", "new_days")).alias("is_new", "days")
        )
        .select("*", inline("days"))
        .filter(col("day") >= coalesce("first_open_day", "day"))
        .groupBy("ticker", "day", "frozen_sum", "frozen_count")
        .agg(F.max("bar").alias("bar"), previous_bar)
    )
    window = Window.partitionBy("ticker").orderBy("day")
    close = col("bar.close")
    running_sum = col("frozen_sum") + F.sum(coalesce(close, lit(0))).over(
        cumulative_frame(window)
    )
    running_count = col("frozen_count") + count(close).over(cumulative_frame(window))
    is_changed = col("earlier").isNull() | ~close.eqNullSafe(col("earlier.close"))
    return daily_bars.withColumns(
        {
            "date": date_from_unix_date("day"),
            "cma": try_divide(running_sum, running_count),
            "changed": bool_or(is_changed).over(cumulative_frame(window)),
            "first_open_day": F.max("day").over(unbounded_frame(window))
            - retention_days,
        }
    )


def _build_state(averages: DataFrame) -> DataFrame:
    is_open = col("day") >= col("first_open_day")
    frozen_close = when(~is_open, col("bar.close"))
    return averages.groupBy("ticker", "first_open_day").agg(
        (F.max("frozen_sum") + coalesce(F.sum(frozen_close), lit(0))).alias(
            "frozen_sum"
        ),
        (F.max("frozen_count") + count(frozen_close)).alias("frozen_count"),
        collect_list(when(is_open, struct("day", "bar"))).alias("open_days"),
    )
