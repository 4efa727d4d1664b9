"""Input readers shared by multiple jobs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tickerflow import schemas
from tickerflow.operators.history import with_row_order
from tickerflow.operators.messages import parse_messages
from tickerflow.operators.predictions import days_to_predict
from tickerflow.sources import files
from tickerflow.sources.database import DatabaseLocation
from tickerflow.sources.tables import Location, read_table, repartition_if_small
from tickerflow.sources.topics import Topic
from tickerflow.workspace import materialize, scratch_folder


def read_history(spark: SparkSession, location: Location) -> DataFrame:
    """Read the price history with its row order. Materialize database sources to avoid rescans."""
    history = with_row_order(read_table(spark, location, schemas.PRICE_HISTORY))
    return (
        materialize(history, "history")
        if isinstance(location, DatabaseLocation)
        else history
    )


def read_days_to_predict(spark: SparkSession, location: Location) -> DataFrame:
    """Read a prediction table's distinct days. Existing predictions, of any type, are not read."""
    return days_to_predict(read_table(spark, location, schemas.DAYS))


def read_responses(spark: SparkSession, location: str) -> DataFrame:
    """Read saved responses, repartitioning small inputs for parallel parsing."""
    return repartition_if_small(
        read_table(spark, location, schemas.BAR_RESPONSES), "response_id"
    )


def read_messages(
    spark: SparkSession, topic: Topic, default_ticker: str | None
) -> DataFrame:
    """Read, parse and validate every message in a topic, starting from the earliest offset."""
    return parse_messages(
        repartition_if_small(topic.read(spark), "msg_offset"), default_ticker
    )


def iter_ticker_batches(df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield up to ``num_batches`` batches, hashed by ticker, so long jobs can write incrementally.

    The input is written once, partitioned by batch, so each batch scans only its own rows.
    """
    if num_batches <= 1:
        yield df
        return
    spark = df.sparkSession
    folder = scratch_folder(spark, "instalments")
    batched = df.withColumn("instalment", pmod(xxhash64("ticker"), lit(num_batches)))
    batched.hint("rebalance", "instalment").write.partitionBy("instalment").parquet(
        folder
    )
    for name in files.list_folder(spark, folder):
        if name.startswith("instalment="):
            yield spark.read.schema(df.schema).parquet(f"{folder}/{name}")
