"""Idempotent in-place table updates. An interrupted job leaves the existing table intact."""

from pyspark.sql import DataFrame, SparkSession

from tickerflow import schemas
from tickerflow.functions.dates import key_to_month
from tickerflow.operators.averages import (
    cumulative_moving_average,
    compute_average_updates,
)
from tickerflow.operators.bars import filter_month_range, last_bar_per_day
from tickerflow.operators.history import merge_bars
from tickerflow.operators.predictions import attach_predictions, newest_forecasts
from tickerflow.plans.inputs import read_days_to_predict
from tickerflow.sources.parquet import ParquetTable
from tickerflow.sources.tables import Location, overwrite_table, read_table

MONTHLY_HISTORY = f"{schemas.HISTORY}, month int"
AVERAGES = f"{schemas.DAYS}, date date, bar_id bigint, close double, cma double"


def copy_table(spark: SparkSession, *, source: Location, target: Location) -> DataFrame:
    """Overwrite ``target`` with ``source``, e.g. to import plain Parquet into a managed table."""
    return overwrite_table(read_table(spark, source), target)


def export_table(spark: SparkSession, *, source: Location, folder: str) -> None:
    """Write a table as plain Parquet to a new folder, for other tools to read."""
    read_table(spark, source).write.parquet(folder)


def locate_table(spark: SparkSession, *, table: str) -> str:
    """Return the folder where other tools can read a table's current version as plain Parquet."""
    return ParquetTable(spark, table).current_folder()


def fill_predictions(
    spark: SparkSession, *, predictions: Location, forecasts: str
) -> DataFrame:
    """Replace each day's prediction with the latest finite logged forecast, or null if none."""
    latest = newest_forecasts(read_table(spark, forecasts, schemas.FORECAST_LOG))
    filled = attach_predictions(read_days_to_predict(spark, predictions), latest)
    return overwrite_table(
        filled.select(*schemas.PREDICTION_COLUMNS, "forecast_id"), predictions
    )


def merge_into_history(
    spark: SparkSession, *, history: Location, bars: str
) -> DataFrame:
    """Merge a bar feed into the history, leaving one row per ticker and day."""
    daily = last_bar_per_day(read_table(spark, bars, schemas.RAW_BARS))
    existing = read_table(spark, history, schemas.PRICE_HISTORY)
    return overwrite_table(merge_bars(existing, daily), history)


def store_by_month(spark: SparkSession, *, history: Location, output: str) -> DataFrame:
    """Write the history partitioned by month, so each month can be backfilled independently."""
    rows = _with_month(read_table(spark, history, schemas.HISTORY))
    return _monthly_table(spark, output).overwrite(rows)


def backfill_months(
    spark: SparkSession, *, history: str, bars: str, first_month: int, last_month: int
) -> DataFrame:
    """Backfill a range of the history's month partitions (yyyyMM) from the bar feed.

    Other partitions are neither read nor written. Returns the whole table.
    """
    feed = filter_month_range(
        read_table(spark, bars, schemas.RAW_BARS), first_month, last_month
    )
    table = _monthly_table(spark, history)
    table.replace_range(
        _with_month(last_bar_per_day(feed)), "month", first_month, last_month
    )
    return table.read()


def refresh_averages(spark: SparkSession, *, averages: str, bars: str) -> DataFrame:
    """Incrementally update the moving-average table with new bars."""
    return upsert_averages(read_table(spark, bars, schemas.RAW_BARS), averages)


def upsert_averages(bars: DataFrame, averages: str) -> DataFrame:
    """Upsert and return the moving averages affected by ``bars``, creating the table if needed."""
    table = ParquetTable(bars.sparkSession, averages, AVERAGES)
    daily = last_bar_per_day(bars).select(*schemas.DAY_KEY, "date", "bar_id", "close")
    if not table.versions():
        return table.overwrite(cumulative_moving_average(daily))
    return table.upsert(compute_average_updates(table.read(), daily), schemas.DAY_KEY)


def _monthly_table(spark: SparkSession, location: str) -> ParquetTable:
    return ParquetTable(spark, location, MONTHLY_HISTORY, partition_by=["month"])


def _with_month(df: DataFrame) -> DataFrame:
    month = key_to_month("date_numeric").alias("month")
    # Rebalancing produces evenly sized files and splits months that are too large for one task.
    return df.select(*schemas.HISTORY_COLUMNS, month).hint("rebalance", "month")
