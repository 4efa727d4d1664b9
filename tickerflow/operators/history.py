"""Read, append to, merge and adjust the stored price history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    get,
    lead,
    lit,
    product,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickerflow.functions.numeric import all_of, is_price
from tickerflow.operators.joins import join_salted
from tickerflow.operators.keyed import latest_per_key
from tickerflow.operators.ordering import cumulative_frame
from tickerflow.schemas import BAR_FIELDS, DAY_KEY, HISTORY_COLUMNS, PRICE_COLUMNS

SERIES_ORDER = ["date_numeric", "row_id"]

_COMPARED_COLUMNS = [*PRICE_COLUMNS, "num_of_trans", "trading_volume"]


def from_quote() -> Column:
    """Return a predicate matching history rows sourced from quotes, whose close is not final."""
    return col("unix_timestamp") == 0


def with_row_order(history: DataFrame) -> DataFrame:
    """Ensure that ``row_id`` uniquely identifies rows and orders them within each day.

    A freshly loaded history stores no insertion order. It has at most one bar and one quote per
    ticker and day, so a hash of that key is enough, with the lowest bit set to sort the quote last.
    """
    existing_id = col("row_id") if "row_id" in history.columns else lit(None)
    derived_id = 2 * shiftrightunsigned(xxhash64(*DAY_KEY), 2) + from_quote().cast(
        "long"
    )
    return history.withColumn("row_id", coalesce(existing_id, derived_id))


def last_row_per_day(history: DataFrame) -> DataFrame:
    """Return the most recently inserted row for each ticker and day."""
    return latest_per_key(history, DAY_KEY, ["row_id"])


def filter_valid_price_days(history: DataFrame, *price_cols: str) -> DataFrame:
    """Return the latest row with finite, positive ``price_cols`` for each ticker and day."""
    valid_df = history.filter(all_of(is_price(name) for name in price_cols))
    return last_row_per_day(valid_df).select(*DAY_KEY, *price_cols)


def latest_bar(history: DataFrame) -> DataFrame:
    """Return the latest row of each ticker's series."""
    return latest_per_key(history, ["ticker"], SERIES_ORDER)


def append_quotes(history: DataFrame, quote_rows: DataFrame) -> DataFrame:
    """Append quote rows without deduplicating, so a day present in both inputs appears twice."""
    return history.unionByName(quote_rows.select(history.columns))


def merge_bars(history: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Upsert daily bars into the history, returning one row per ticker and day.

    ``action`` indicates whether the row was kept, replaced or inserted.
    """
    action = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    merged = _full_join_by_day(history, daily_bars).withColumn(
        "row", coalesce("new", "old")
    )
    return merged.select("row.*", *DAY_KEY, action.alias("action"))


def diff_reload(history: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Return the days that a full reload from ``daily_bars`` would add, remove or change."""
    changed_cols = [
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in _COMPARED_COLUMNS
    ]
    matched = col("old").isNotNull() & col("new").isNotNull()
    change = (
        when(matched, "changed").when(col("old").isNull(), "added").otherwise("removed")
    )
    diff = _full_join_by_day(history, daily_bars).select(
        *DAY_KEY,
        change.alias("change"),
        when(matched, concat_ws(",", *changed_cols)).alias("changed_columns"),
        col("old.close").alias("old_close"),
        col("new.close").alias("new_close"),
    )
    return diff.filter(~col("changed_columns").eqNullSafe(""))


def adjust_for_splits(history: DataFrame, splits: DataFrame) -> DataFrame:
    """Split-adjust prices and volume; ``factor`` is the product of all later split ratios."""
    newest_first = Window.partitionBy("ticker").orderBy(desc("date_numeric"))
    periods = splits.select(
        "ticker",
        lead("date_numeric", default=0).over(newest_first).alias("_from"),
        col("date_numeric").alias("_until"),
        product("ratio").over(cumulative_frame(newest_first)).alias("factor"),
    )
    factor = coalesce("factor", lit(1.0))
    return join_periods(history, periods).withColumns(
        {
            **{name: try_divide(name, factor) for name in PRICE_COLUMNS},
            "trading_volume": col("trading_volume") * factor,
            "factor": factor,
        }
    )


def join_periods(
    df: DataFrame, periods: DataFrame, salt_cols: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Left-join each row to the period that matches its ticker and contains its date.

    ``periods`` has ``ticker`` and the date keys ``_from`` (inclusive) and ``_until`` (exclusive).
    A ticker's periods do not overlap, so their count is bounded by the number of days and the join
    cannot fan out. The join is salted on ``salt_cols`` to distribute hot tickers across tasks.
    """
    day = col("date_numeric")
    value_cols = periods.drop("ticker", "_from", "_until").columns
    period = struct("_from", "_until", *value_cols)
    ticker_periods = periods.groupBy("ticker").agg(
        collect_list(period).alias("_periods")
    )
    matches = F.filter("_periods", lambda p: (day >= p["_from"]) & (day < p["_until"]))
    matched_period = get(matches, 0)
    joined = join_salted(df, ticker_periods, ["ticker"], salt_cols, "left")
    return joined.select(
        *df.columns, *(matched_period[name].alias(name) for name in value_cols)
    )


def tag_source(df: DataFrame, source: str, id_column: str) -> DataFrame:
    """Select the history columns, tagged with ``source`` and ``source_id`` for lineage."""
    return df.select(
        lit(source).alias("source"), col(id_column).alias("source_id"), *HISTORY_COLUMNS
    )


def _full_join_by_day(history: DataFrame, daily_bars: DataFrame) -> DataFrame:
    values = struct(*BAR_FIELDS.values())
    existing = last_row_per_day(with_row_order(history)).select(
        *DAY_KEY, values.alias("old")
    )
    return existing.join(
        daily_bars.select(*DAY_KEY, values.alias("new")), DAY_KEY, "full"
    )
