"""Queries that evaluate logged forecasts against actual prices."""

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import hindsight, outcomes
from tickerflow.operators.sketches import approx_percentiles
from tickerflow.queries import sql
from tickerflow.queries.common import read_latest_daily_bars
from tickerflow.sources.tables import read_dataset

_TRADES = f"""{sql.LATEST_BARS},
timely AS (
    SELECT ticker, date_numeric, arg_max(prediction, forecast_id) AS prediction FROM forecast_log
    WHERE isfinite(prediction) AND {sql.day_of("epoch_ms(issued_at)")} <= {sql.DATE} GROUP BY ALL),
trades AS (
    SELECT *, sign(prediction - open) AS side, close / open - 1 AS move
    FROM timely JOIN winners USING (ticker, date_numeric)
    WHERE isfinite(open) AND isfinite(close) AND open > 0 AND close > 0)"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast bias, MAE and RMSE against actual closes, per ticker and month."""
    forecast_log = read_dataset(spark, data_dir, "forecast_log")
    return outcomes.monthly_accuracy(
        forecast_log, read_latest_daily_bars(spark, data_dir)
    )


FORECAST_ACCURACY_SQL = f"""
WITH {sql.LATEST_BARS},
newest AS (
    SELECT ticker, date_numeric, arg_max(prediction, forecast_id) AS prediction
    FROM forecast_log WHERE isfinite(prediction) GROUP BY ALL)
SELECT ticker, {sql.MONTH} AS month, count(*) AS forecasts, count(miss) AS scored,
       avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, prediction - {sql.FINITE_CLOSE} AS miss
      FROM newest LEFT JOIN winners USING (ticker, date_numeric))
GROUP BY ticker, month
"""


def forecast_trade_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-to-close returns from trading on each ticker's forecasts."""
    forecast_log = read_dataset(spark, data_dir, "forecast_log")
    return outcomes.trade_returns(forecast_log, read_latest_daily_bars(spark, data_dir))


FORECAST_TRADE_RETURNS_SQL = f"""
WITH {_TRADES}
SELECT ticker, count(*) FILTER (side = 1) AS buys, count(*) FILTER (side = -1) AS sells,
       count(*) FILTER (side = 0) AS holds, count(*) FILTER (side * move > 0) AS wins,
       sum(side * move) AS total_return, sum(move) AS always_buy_return
FROM trades GROUP BY ticker
"""


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's forecast skill score against a naive close-equals-open baseline."""
    forecast_log = read_dataset(spark, data_dir, "forecast_log")
    return outcomes.skill_score_vs_open(
        forecast_log, read_latest_daily_bars(spark, data_dir)
    )


FORECAST_SKILL_SQL = f"""
WITH {_TRADES}
SELECT ticker, count(*) AS days, sqrt(avg((prediction - close) ** 2)) AS forecast_rmse,
       sqrt(avg((open - close) ** 2)) AS naive_rmse,
       1 - forecast_rmse / nullif(naive_rmse, 0) AS skill
FROM trades GROUP BY ticker
"""


def approx_forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate relative error quantiles per ticker, for use as prediction intervals."""
    forecast_log = read_dataset(spark, data_dir, "forecast_log")
    errors = outcomes.relative_errors(
        forecast_log, read_latest_daily_bars(spark, data_dir)
    )
    return approx_percentiles(errors, "ticker", "error", (5, 50, 95), count_as="errors")


def forecast_input_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bar feed as of each forecast's issue time and count the days revised since."""
    forecasts, bars = (
        read_dataset(spark, data_dir, name) for name in ("forecast_log", "raw_bars")
    )
    return hindsight.summarize_feed_as_of_forecast(forecasts, bars)


FORECAST_INPUT_REPLAY_SQL = f"""
WITH {sql.BARS},
forecasts AS (SELECT DISTINCT forecast_id, ticker, date_numeric, issued_at FROM forecast_log),
known AS (
    SELECT forecast_id, date, open, close, bar_id < final_id AS is_revised
    FROM forecasts
    JOIN (SELECT *, max(bar_id) OVER (PARTITION BY ticker, date) AS final_id FROM bars)
        USING (ticker)
    WHERE received_at <= issued_at
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY forecast_id, date))
SELECT forecast_id, ticker, date_numeric, count(date) AS known_days, max(date) AS last_date,
       arg_max_null(CASE WHEN isfinite(open) THEN open END, date) AS open,
       avg({sql.FINITE_CLOSE}) AS cma, count(*) FILTER (is_revised) AS revised_days
FROM forecasts LEFT JOIN known USING (forecast_id) GROUP BY ALL
"""
