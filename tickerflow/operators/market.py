"""Market-wide return, risk and daily price movement metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    min_by,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from tickerflow.functions.numeric import is_price, relative_change
from tickerflow.operators.averages import ticker_day_window
from tickerflow.operators.ordering import cumulative_frame


def with_move(df: DataFrame) -> DataFrame:
    """Keep rows with valid open and close prices and add the open-to-close return as ``move``."""
    valid = df.filter(is_price("open") & is_price("close"))
    return valid.withColumn("move", try_divide("close", "open") - 1)


def with_intraday_return(daily: DataFrame) -> DataFrame:
    """Compute total return, volatility of daily returns and maximum drawdown per ticker."""
    peak = F.max("close").over(cumulative_frame(ticker_day_window()))
    lagged = daily.withColumns(
        {"_before": lag("close").over(ticker_day_window()), "_peak": peak}
    )
    first = min_by("close", "date_numeric")
    last = max_by("close", "date_numeric")
    return lagged.groupBy("ticker").agg(
        count("*").alias("days"),
        relative_change(last, first).alias("total_return"),
        stddev_pop(relative_change("close", "_before")).alias("volatility"),
        F.max(1 - col("close") / col("_peak")).alias("max_drawdown"),
    )


def top_movers(moves: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest gains and losses for each day.

    Spark applies the rank limit within each partition before the shuffle.
    """
    side = when(col("move") > 0, "gain").otherwise("loss")
    rank_window = Window.partitionBy("date_numeric", "side").orderBy(
        F.abs("move").desc(), "ticker"
    )
    return (
        moves.filter(col("move") != 0)
        .withColumn("side", side)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("date_numeric", "side", "rank", "ticker", "open", "close", "move")
    )
