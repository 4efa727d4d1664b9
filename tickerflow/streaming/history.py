"""Live price history merged from the bar and quote streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from tickerflow.functions.dates import parse_iso_date_prefix
from tickerflow.operators.bars import normalize_bars
from tickerflow.operators.history import tag_source
from tickerflow.operators.keyed import latest_per_key
from tickerflow.operators.quotes import normalize_quotes
from tickerflow.schemas import DAY_KEY, HISTORY_COLUMNS
from tickerflow.streaming.runner import Sink, quarantine_sink, table_sink


def stream_history(
    bars: DataFrame, quotes: DataFrame, *, output: str, quarantine: str
) -> list[Sink]:
    """Maintain one row per ticker and day: the latest bar, falling back to the latest quote."""
    candidates = tag_source(normalize_bars(bars), "bar", "bar_id").unionByName(
        tag_source(normalize_quotes(quotes), "quote", "quote_id")
    )
    prioritized = candidates.withColumn("is_bar", col("source") == "bar")
    history = latest_per_key(prioritized, DAY_KEY, ["is_bar", "source_id"])
    undated = _to_quarantine_records(
        bars.filter(col("t").isNull()), "bar", "bar_id"
    ).unionByName(
        _to_quarantine_records(
            quotes.filter(parse_iso_date_prefix("quote_date").isNull()),
            "quote",
            "quote_id",
        )
    )
    return [
        table_sink("days", history.select(*HISTORY_COLUMNS, "source"), output, DAY_KEY),
        quarantine_sink("undated", undated, quarantine, ["source", "source_id"]),
    ]


def _to_quarantine_records(df: DataFrame, source: str, id_column: str) -> DataFrame:
    record = to_json(struct("*"), {"timeZone": "UTC"})
    return df.select(lit(source), id_column, "ticker", record).toDF(
        "source", "source_id", "ticker", "record"
    )
