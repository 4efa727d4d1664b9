"""Evaluate logged forecasts against actual daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from tickerflow.functions.dates import date_key, key_to_month, utc_date
from tickerflow.functions.numeric import (
    finite_or_null,
    relative_change,
    root_mean_squared_error,
)
from tickerflow.operators.joins import join_salted
from tickerflow.operators.market import with_move
from tickerflow.operators.predictions import distinct_forecasts, newest_forecasts
from tickerflow.schemas import DAY_KEY


def with_outcome(forecasts: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Add the ``actual`` close and forecast ``error``; both are null without a finite close."""
    closes = daily_bars.select(*DAY_KEY, finite_or_null("close").alias("actual"))
    joined = join_salted(forecasts, closes, DAY_KEY, ["forecast_id"], "left")
    return joined.withColumn("error", col("prediction") - col("actual"))


def monthly_accuracy(forecast_log: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE per ticker and month, using each day's latest forecast."""
    outcomes = with_outcome(newest_forecasts(forecast_log), daily_bars)
    error = col("error")
    return outcomes.groupBy("ticker", key_to_month("date_numeric").alias("month")).agg(
        count("*").alias("forecasts"),
        count(error).alias("scored"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        root_mean_squared_error(error).alias("rmse"),
    )


def relative_errors(forecast_log: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Compute the relative ``error`` of every forecast whose day has a valid closing price."""
    outcomes = join_salted(
        distinct_forecasts(forecast_log), daily_bars, DAY_KEY, ["forecast_id"]
    )
    errors = outcomes.select(
        *DAY_KEY, relative_change("prediction", "close").alias("error")
    )
    return errors.filter(col("error").isNotNull())


def trade_returns(forecast_log: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Backtest open-to-close trades in the forecast direction and report returns per ticker."""
    days = _tradable_days(forecast_log, daily_bars)
    is_buy = col("prediction") > col("open")
    is_sell = col("prediction") < col("open")
    trade_return = when(is_buy, col("move")).when(is_sell, -col("move")).otherwise(0.0)
    return days.groupBy("ticker").agg(
        count_if(is_buy).alias("buys"),
        count_if(is_sell).alias("sells"),
        count_if(~is_buy & ~is_sell).alias("holds"),
        count_if(trade_return > 0).alias("wins"),
        F.sum(trade_return).alias("total_return"),
        F.sum("move").alias("always_buy_return"),
    )


def skill_score_vs_open(forecast_log: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Compute each ticker's RMSE skill score against a baseline that predicts the open price.

    Both RMSEs cover the same days. A negative score means the forecasts underperform the baseline.
    """
    days = _tradable_days(forecast_log, daily_bars)
    errors = days.groupBy("ticker").agg(
        count("*").alias("days"),
        root_mean_squared_error(col("prediction") - col("close")).alias(
            "forecast_rmse"
        ),
        root_mean_squared_error(col("open") - col("close")).alias("naive_rmse"),
    )
    return errors.withColumn("skill", 1 - try_divide("forecast_rmse", "naive_rmse"))


def _tradable_days(forecast_log: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Join each day with valid prices to its latest forecast issued on or before that day."""
    on_time = forecast_log.filter(
        date_key(utc_date("issued_at")) <= col("date_numeric")
    )
    return newest_forecasts(on_time).join(with_move(daily_bars), DAY_KEY)
