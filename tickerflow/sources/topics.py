"""Message topics backed by Kafka or by a folder of Parquet files that emulates it.

Both are read as ``schemas.BAR_MESSAGES``. Both publish DataFrames with ``message_id``, ``msg_key``,
``msg_value`` and an optional ``producer`` column. Message ids are unique per producer and define
the send order within each key.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tickerflow import schemas
from tickerflow.sources import files
from tickerflow.sources.parquet import ADDING_VERSIONS, ParquetTable
from tickerflow.workspace import cached

# Limit the micro-batch size, which also bounds a stateful task's input for any single key.
BYTES_PER_TRIGGER = 2**30
MESSAGES_PER_TRIGGER = 1_000_000

_STORED = f"{schemas.BAR_MESSAGES}, message_id bigint, digest bigint"


def stream_folder(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its subfolders.

    For a versioned table, only the initial load and appends are streamed, not rewritten rows.
    """
    if ParquetTable(spark, location).is_versioned():
        location = f"{location}/{ADDING_VERSIONS}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BYTES_PER_TRIGGER
    )
    return reader.parquet(location, recursiveFileLookup=True)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Without a ``name``, reads are not filtered by topic."""

    location: str
    name: str | None = None
    partitions: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages from the earliest offset."""
        return self.read_with_ids(spark).drop("message_id", "digest")

    def read_with_ids(self, spark: SparkSession) -> DataFrame:
        """Read all messages with the ``message_id`` and ``digest`` they were published with."""
        reader = spark.read.schema(_STORED).option("recursiveFileLookup", True)
        return self._own(reader.parquet(self.location))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset."""
        return self._own(stream_folder(spark, self.location, schemas.BAR_MESSAGES))

    def publish(self, messages: DataFrame) -> None:
        """Append messages after the topic's highest offset, skipping those already published.

        A message is a duplicate only if a stored one has the same id, key, value and producer.
        """
        if self.name is None:
            raise ValueError("Publishing needs a topic name.")
        spark = messages.sparkSession
        messages = messages.withColumn("digest", xxhash64(*sorted(messages.columns)))
        if not files.exists(spark, self.location):
            self._append(messages, shift=0)
            return
        stored = self.read_with_ids(spark)
        with cached(
            messages.join(stored, ["message_id", "digest"], "anti")
        ) as new_messages:
            min_id = new_messages.agg(F.min("message_id")).first()[0]
            max_offset = stored.agg(F.max("msg_offset")).first()[0]
            self._append(
                new_messages,
                0 if None in (min_id, max_offset) else max(0, max_offset + 1 - min_id),
            )

    def _append(self, messages: DataFrame, shift: int) -> None:
        records = messages.select(
            (col("message_id") + shift).alias("msg_offset"),
            pmod(F.hash("msg_key"), lit(self.partitions)).alias("msg_partition"),
            lit(self.name).alias("topic"),
            current_timestamp().alias("msg_time"),
            "msg_key",
            "msg_value",
            "message_id",
            "digest",
        )
        records.write.mode("append").parquet(self.location)

    def _own(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.name is None
            else messages.filter(col("topic") == self.name)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages from the earliest offset."""
        return self._load(spark.read)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset."""
        return self._load(
            spark.readStream.option("maxOffsetsPerTrigger", MESSAGES_PER_TRIGGER)
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish messages at least once, in order per key, with an id header for deduplication."""
        header = struct(
            lit("message_id").alias("key"),
            col("message_id").cast("string").cast("binary").alias("value"),
        )
        records = (
            messages.repartition("msg_key")
            .sortWithinPartitions("message_id")
            .select("msg_key", "msg_value", array(header))
            .toDF("key", "value", "headers")
        )
        records.write.format(self.connector).mode("append").options(
            topic=self.name, **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader) -> DataFrame:
        reader = reader.format(self.connector).options(
            subscribe=self.name, startingOffsets="earliest"
        )
        return reader.load(**self._connection()).select(
            col("offset").alias("msg_offset"),
            col("partition").alias("msg_partition"),
            "topic",
            col("timestamp").alias("msg_time"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return the topic for a ``kafka://servers/name`` or ``folder#name`` address."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name)
    location, _, name = address.partition("#")
    return FolderTopic(location, name or None)
