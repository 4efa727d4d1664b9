"""Approximate aggregates using mergeable sketches: tasks shuffle fixed-size summaries, not rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tickerflow.functions.dates import epoch_ms_to_date, month_key, utc_date
from tickerflow.operators.ordering import cumulative_frame

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2 ** 15 HyperLogLog registers give distinct counts with a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
# With this many counters, a ticker's count error is below 0.05% of the total row count.
TRACKED_TICKERS = 10_000


def approx_percentiles(
    df: DataFrame,
    group_by: str,
    value_column: str,
    percents: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return each group's exact row count and approximate percentiles as ``p<percent>`` columns.

    Each estimate is a value that occurs in the group.
    """
    estimates = percentile_approx(
        value_column, [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    groups = df.groupBy(group_by).agg(
        count("*").alias(count_as), estimates.alias("estimates")
    )
    columns = [
        col("estimates")[index].alias(f"p{p:02d}") for index, p in enumerate(percents)
    ]
    return groups.select(group_by, count_as, *columns)


def feed_coverage(bars: DataFrame) -> DataFrame:
    """Estimate distinct tickers and ticker-days received per month, and cumulative ticker-days."""
    ticker_day = when(col("t").isNotNull(), xxhash64("ticker", epoch_ms_to_date("t")))
    monthly = bars.groupBy(_received_month()).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg(xxhash64("ticker"), DISTINCT_SKETCH_BITS).alias("tickers"),
        hll_sketch_agg(ticker_day, DISTINCT_SKETCH_BITS).alias("ticker_days"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative = hll_union_agg("ticker_days").over(
        cumulative_frame(Window.orderBy("month"))
    )
    sketches = monthly.withColumn("ticker_days_so_far", cumulative)
    names = ("tickers", "ticker_days", "ticker_days_so_far")
    return sketches.withColumns({name: hll_sketch_estimate(name) for name in names})


def find_heavy_hitters(
    bars: DataFrame, share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find tickers that account for at least ``share`` of a month's deliveries.

    The threshold is lowered by ``tolerance``, which must exceed the sketch's error to avoid
    false negatives.
    """
    threshold = share - tolerance
    top_k = call_function(
        "approx_top_k", col("ticker"), lit(int(2 / threshold)), lit(TRACKED_TICKERS)
    )
    month_rows = count("*").alias("month_rows")
    monthly = bars.groupBy(_received_month()).agg(month_rows, top_k.alias("top"))
    estimates = inline("top").alias("ticker", "estimated_rows")
    ticker_counts = monthly.select("month", estimates, "month_rows")
    return ticker_counts.filter(col("estimated_rows") >= col("month_rows") * threshold)


def _received_month() -> Column:
    return month_key(utc_date("received_at")).alias("month")
