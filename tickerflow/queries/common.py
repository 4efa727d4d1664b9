"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators.bars import last_bar_per_day
from tickerflow.operators.features import split_history
from tickerflow.operators.history import filter_valid_price_days
from tickerflow.sources.tables import overwrite_table, read_dataset
from tickerflow.workspace import scratch_folder

# The legacy producer omits the message key and only publishes this ticker.
DEFAULT_TICKER = "X:QUVORAUSD"


def read_latest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bar feed, deduplicated to the latest bar per ticker and day."""
    return last_bar_per_day(read_dataset(spark, data_dir, "raw_bars"))


def read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest positive, finite close per ticker and day from the price history."""
    return filter_valid_price_days(
        read_dataset(spark, data_dir, "price_history"), "close"
    )


def read_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid price history rows, split chronologically into train and test sets."""
    return split_history(read_dataset(spark, data_dir, "price_history"))


def create_working_copy(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Copy a table to a new scratch directory for in-place updates and return its path."""
    path = scratch_folder(spark, table_name)
    overwrite_table(read_dataset(spark, data_dir, table_name), path)
    return path
