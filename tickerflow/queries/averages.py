"""Queries for moving averages and the indicators derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import averages
from tickerflow.queries import sql
from tickerflow.queries.common import read_latest_daily_bars, read_daily_closes

_SIDES = f"""{sql.CLOSES},
sides AS (
    SELECT *, avg(close) OVER ({sql.BY_DAY}) AS cma,
           CASE WHEN close > cma * (1 + 1e-9) THEN 'up'
                WHEN close < cma * (1 - 1e-9) THEN 'down' END AS direction
    FROM closes)"""


def cumulative_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's daily close beside its cumulative moving average, from the whole bar feed."""
    cma_df = averages.cumulative_moving_average(read_latest_daily_bars(spark, data_dir))
    return cma_df.select("ticker", "date", "close", "cma")


CUMULATIVE_MOVING_AVERAGE_SQL = f"""
WITH {sql.LATEST_BARS}
SELECT ticker, date, {sql.FINITE_CLOSE} AS close, avg({sql.FINITE_CLOSE}) OVER ({sql.BY_DAY}) AS cma
FROM winners
"""


def rolling_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling averages over the last 20 and 50 closes and the last 30 calendar days."""
    return averages.add_rolling_averages(read_daily_closes(spark, data_dir))


ROLLING_MOVING_AVERAGES_SQL = f"""
WITH {sql.CLOSES}
SELECT *,
       if(count(*) OVER days >= 20, avg(close) OVER (days ROWS 19 PRECEDING), NULL) AS ma_20,
       if(count(*) OVER days >= 50, avg(close) OVER (days ROWS 49 PRECEDING), NULL) AS ma_50,
       avg(close) OVER (days RANGE INTERVAL 29 DAY PRECEDING) AS ma_30_days
FROM closes WINDOW days AS (PARTITION BY ticker ORDER BY {sql.DATE})
"""


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of each ticker's close with a 20-day span."""
    return averages.add_exponential_average(read_daily_closes(spark, data_dir))


EXPONENTIAL_MOVING_AVERAGE_SQL = f"""
WITH {sql.CLOSES}
SELECT *, list_reduce(list(close) OVER ({sql.BY_DAY}), lambda e, x: (2 * x + 19 * e) / 21) AS ema
FROM closes
"""


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a close crosses its cumulative moving average."""
    return averages.find_crossovers(
        averages.cumulative_moving_average(read_daily_closes(spark, data_dir))
    )


AVERAGE_CROSSOVERS_SQL = f"""
WITH {_SIDES},
crossings AS (
    SELECT * FROM sides WHERE direction IS NOT NULL
    QUALIFY direction <> lag(direction) OVER ({sql.BY_DAY}))
SELECT ticker, date_numeric, direction, close, cma,
       lag(date_numeric) OVER ({sql.BY_DAY}) AS previous_crossing
FROM crossings
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, how many tickers close above and below their cumulative moving average."""
    return averages.compute_market_breadth(
        averages.cumulative_moving_average(read_daily_closes(spark, data_dir))
    )


MARKET_BREADTH_SQL = f"""
WITH {_SIDES}
SELECT date_numeric, count(*) AS tickers, count(*) FILTER (direction = 'up') AS above,
       count(*) FILTER (direction = 'down') AS below, above / tickers AS share_above
FROM sides GROUP BY date_numeric
"""
