"""Moving averages of the closing price.

Every function expects one row per ticker and day, so each window partition is bounded by the
number of calendar days, regardless of the ticker's raw row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from tickerflow.functions.dates import key_to_date
from tickerflow.functions.numeric import finite_or_null, integer_divide
from tickerflow.operators.ordering import cumulative_frame
from tickerflow.schemas import DAY_KEY

# Relative tolerance within which a close counts as equal to its average.
LEVEL_TOLERANCE = 1e-9

# Exponential weights within one block of days stay below e to this power.
_MAX_WEIGHT_EXPONENT = 50


def ticker_day_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date_numeric")


def cumulative_moving_average(daily_df: DataFrame) -> DataFrame:
    """Add ``cma``, the cumulative mean close for each day. Non-finite closes become null."""
    cleaned_df = daily_df.withColumn("close", finite_or_null("close"))
    return cleaned_df.withColumn(
        "cma", avg("close").over(cumulative_frame(ticker_day_window()))
    )


def compute_average_updates(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the moving average rows to upsert for incoming daily bars, including ``old_cma``.

    A day has changed if it is new or receives a later bar. That affects the average of every
    subsequent day, so the result covers each ticker's earliest changed day onward.
    """
    columns = [*DAY_KEY, "date", "bar_id", "close"]
    old_df = existing_df.join(
        incoming_df.select("ticker").distinct(), "ticker", "semi"
    ).select(*columns, col("bar_id").alias("old_bar_id"), col("cma").alias("old_cma"))
    union_df = old_df.unionByName(
        incoming_df.select(columns), allowMissingColumns=True
    ).repartition("ticker")
    daily_df = union_df.groupBy(*DAY_KEY, "date").agg(
        max_by("close", "bar_id").alias("close"),
        *(F.max(name).alias(name) for name in ("bar_id", "old_bar_id", "old_cma")),
    )
    is_changed = ~col("bar_id").eqNullSafe(col("old_bar_id"))
    is_affected = (
        bool_or(is_changed)
        .over(cumulative_frame(ticker_day_window()))
        .alias("affected")
    )
    flagged_df = daily_df.select(*columns, "old_cma", is_affected)
    return cumulative_moving_average(flagged_df).filter("affected").drop("affected")


def add_rolling_averages(
    daily_df: DataFrame,
    row_spans: Sequence[int] = (20, 50),
    day_spans: Sequence[int] = (30,),
) -> DataFrame:
    """Add ``ma_<n>`` over n rows (null until n exist) and ``ma_<n>_days`` over n calendar days."""
    window = Window.partitionBy("ticker").orderBy("_day")
    averages = {}
    for span in row_spans:
        mean = avg("close").over(window.rowsBetween(1 - span, 0))
        averages[f"ma_{span}"] = when(row_number().over(window) >= span, mean)
    for span in day_spans:
        averages[f"ma_{span}_days"] = avg("close").over(
            window.rangeBetween(1 - span, 0)
        )
    indexed_df = daily_df.withColumn("_day", unix_date(key_to_date("date_numeric")))
    return indexed_df.withColumns(averages).drop("_day")


def add_exponential_average(daily_df: DataFrame, span: int = 20) -> DataFrame:
    """Add ``ema``, the exponential moving average seeded with the first close.

    The recurrence ``alpha * close + (1 - alpha) * ema``, with ``alpha = 2 / (span + 1)``, unrolls
    into a running sum of closes divided by powers of ``1 - alpha``. To avoid overflow on long
    series, the exponent resets in each block of days, and every completed block adds its decayed
    contribution. The history is never truncated.
    """
    if span < 2:
        raise ValueError("The span must be at least 2 days.")
    alpha = 2 / (span + 1)
    block_days = int(_MAX_WEIGHT_EXPONENT / -math.log(1 - alpha))

    def decay(days: Column) -> Column:
        return F.pow(lit(1 - alpha), days)

    position = col("_position")
    offset = position % block_days
    block_window = Window.partitionBy(
        "ticker", integer_divide(position, block_days)
    ).orderBy(position)
    term = col("close") * when(position == 0, 1.0).otherwise(alpha) / decay(offset)
    block_end = when(offset == block_days - 1, struct("_position", "_share"))
    preceding_window = ticker_day_window().rowsBetween(Window.unboundedPreceding, -1)
    running_window = cumulative_frame(ticker_day_window())
    contributions_df = (
        daily_df.withColumn("_position", row_number().over(ticker_day_window()) - 1)
        .withColumn(
            "_share", F.sum(term).over(cumulative_frame(block_window)) * decay(offset)
        )
        .withColumn("_finished", collect_list(block_end).over(preceding_window))
    )
    ema = aggregate(
        "_finished",
        "_share",
        lambda acc, block: acc + block["_share"] * decay(position - block["_position"]),
    )
    # Clamp to the running min and max so that a constant series stays exactly constant.
    clamped_ema = greatest(
        F.min("close").over(running_window),
        least(ema, F.max("close").over(running_window)),
    )
    return contributions_df.select(*daily_df.columns, clamped_ema.alias("ema"))


def find_crossovers(averages_df: DataFrame) -> DataFrame:
    """Return the days on which the close crosses its ``cma``, skipping days when they are equal."""
    direction_df = averages_df.withColumn("direction", _close_vs_average()).filter(
        col("direction").isNotNull()
    )
    lagged_df = direction_df.withColumn(
        "_before", lag("direction").over(ticker_day_window())
    )
    crossovers_df = lagged_df.filter(col("direction") != col("_before"))
    previous_crossing = (
        lag("date_numeric").over(ticker_day_window()).alias("previous_crossing")
    )
    return crossovers_df.select(
        *DAY_KEY, "direction", "close", "cma", previous_crossing
    )


def compute_market_breadth(averages_df: DataFrame) -> DataFrame:
    """Count the tickers that close above and below their ``cma`` on each day."""
    counts_df = averages_df.groupBy("date_numeric").agg(
        count("*").alias("tickers"),
        count_if(_close_vs_average() == "up").alias("above"),
        count_if(_close_vs_average() == "down").alias("below"),
    )
    return counts_df.withColumn("share_above", col("above") / col("tickers"))


def _close_vs_average() -> Column:
    close, average = col("close"), col("cma")
    is_above = close > average * (1 + LEVEL_TOLERANCE)
    return when(is_above, "up").when(close < average * (1 - LEVEL_TOLERANCE), "down")
