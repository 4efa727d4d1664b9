"""Test tables, topics and providers. All addresses, keys and passwords are dummy values."""

import io
import json
import math
import sys
import urllib.error
import urllib.request
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, upper
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests import builders as make
from tests.builders import tuples
from tickerflow import workspace
from tickerflow.sources import parquet
from tickerflow.sources.database import Database, DatabaseTable, embedded_database
from tickerflow.sources.parquet import ParquetTable
from tickerflow.sources.providers import QUOTE_PACKAGE, WebProvider, open_provider
from tickerflow.sources.tables import overwrite_table, read_table
from tickerflow.sources.topics import FolderTopic, KafkaTopic, open_topic, stream_folder
from tickerflow.streaming.runner import Sink, run_streams

ID_TEXT_SCHEMA = "id int, text string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ID_TEXT_SCHEMA).coalesce(2)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), ID_TEXT_SCHEMA)


def make_outgoing_messages(spark, *message_ids):
    rows = [(message_id, b"AAA", b"[]") for message_id in message_ids]
    return spark.createDataFrame(
        rows, "message_id long, msg_key binary, msg_value binary"
    )


def test_parquet_table_can_be_overwritten_from_itself(table, pairs):
    table.overwrite(pairs((1, "a"), (2, "b")))
    snapshot = table.read()
    table.overwrite(snapshot.withColumn("text", upper("text")))
    assert tuples(table.read()) == [(1, "A"), (2, "B")]
    assert tuples(snapshot) == [(1, "a"), (2, "b")]
    assert table.superseded_versions() == table.versions()[:1]


def test_failed_write_leaves_table_unchanged(table, pairs):
    failing_df = pairs((1, "x"), (2, "y")).withColumn(
        "text", raise_error("stop").cast("string")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert tuples(table.read_or_empty()) == []
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(pairs((1, "a")))
    with pytest.raises(PySparkException):
        table.upsert(failing_df, ["id"])
    assert tuples(table.read()) == [(1, "a")]


def test_writes_apply_in_order_and_survive_compaction(table, pairs, monkeypatch):
    monkeypatch.setattr(parquet, "COMPACT_AFTER", 4)
    table.upsert(pairs((1, "a"), (2, "b"), (7, "c")), ["id"])
    table.upsert(pairs((2, None)), ["id"])
    table.append(pairs((3, "d"), (3, "d")))
    table.replace_range(pairs((6, "e"), (9, "outside")), "id", 5, 8)
    assert tuples(table.read()) == [(1, "a"), (2, None), (3, "d"), (3, "d"), (6, "e")]
    table.upsert(pairs((3, "f")), ["id"])
    assert tuples(table.read()) == [(1, "a"), (2, None), (3, "f"), (6, "e")]
    assert len(table.superseded_versions()) == 5


def test_external_readers_see_current_snapshot(spark, table, pairs):
    table.overwrite(pairs((1, "a"), (2, "b")))
    table.upsert(pairs((2, "c")), ["id"])
    assert tuples(spark.read.parquet(table.current_folder())) == [(1, "a"), (2, "c")]
    assert table.current_folder().endswith(table.versions()[2])


def test_stream_skips_uncommitted_and_rewritten_versions(spark, table, pairs, tmp_path):
    table.overwrite(pairs((1, "a")))
    with patch.object(parquet.files, "move", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.append(pairs((2, "stopped before its commit")))
    table.append(pairs((2, "b")))
    table.overwrite(table.read())
    streamed = []
    df = stream_folder(spark, table.location, ID_TEXT_SCHEMA)
    run_streams(
        [Sink("rows", df, lambda batch: streamed.extend(tuples(batch)))], str(tmp_path)
    )
    assert streamed == [(1, "a"), (2, "b")]


def test_plain_parquet_is_readable_but_cannot_be_overwritten(table, pairs):
    pairs((1, "a")).write.parquet(table.location)
    with pytest.raises(FileExistsError):
        table.overwrite(pairs((2, "b")))
    assert tuples(table.read()) == [(1, "a")]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert workspace.scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_database_table_can_be_overwritten_from_itself(spark):
    location = embedded_database(spark, "tests").table("history")
    ticker = "Å😀" * 100 + " "
    overwrite_table(
        make.history(spark, {ticker: [(1.0, math.nan), (2.0, 5e-324)] * 8}), location
    )
    stored = read_table(spark, location)
    assert stored.rdd.getNumPartitions() == 8
    overwrite_table(
        stored.where((col("ticker") == ticker) & (col("row_id") < 2)), location
    )
    assert tuples(read_table(spark, location), "open", "close", "ticker") == [
        (1.0, None, ticker),
        (2.0, 5e-324, ticker),
    ]


def test_database_scan_is_evenly_partitioned_by_date(spark):
    location = embedded_database(spark, "tests").table("years")
    stored = overwrite_table(make.history(spark, {"AAA": [(1.0, 1.0)] * 800}), location)
    assert [n for _, n in stored.groupBy(spark_partition_id()).count().collect()] == [
        100
    ] * 8
    assert overwrite_table(stored.limit(0), location).isEmpty()


def test_database_write_retries_on_row_count_mismatch(spark, monkeypatch):
    counts = iter([2, 1, 2, 2, 2])
    monkeypatch.setattr(DatabaseTable, "row_count", lambda *_: next(counts))
    location = embedded_database(spark, "tests").table("retried")
    df = make.history(spark, {"AAA": [(1.0, 1.0)]})
    assert overwrite_table(df, location).count() == 1
    with pytest.raises(RuntimeError, match="does not hold"):
        overwrite_table(df.withColumn("ticker", lit("BBB")), location)
    assert tuples(read_table(spark, location), "ticker") == [("AAA",)]


def test_failed_swap_preserves_existing_database_table(spark, monkeypatch):
    location = embedded_database(spark, "tests").table("prices.swapped")
    overwrite_table(make.history(spark, {"OLD": [(1.0, 1.0)]}), location)
    monkeypatch.setattr(Database, "renaming", lambda *_: "no statement")
    with pytest.raises(Py4JJavaError):
        overwrite_table(make.history(spark, {"NEW": [(1.0, 1.0)]}), location)
    assert tuples(read_table(spark, location), "ticker") == [("OLD",)]


def test_credentials_are_passed_through_but_hidden_from_repr():
    # The URL, user and password are dummy values.
    database = Database("jdbc:mysql://db.example/prices", "loader", "made-up-secret")
    assert database.jdbc_options()["password"] == "made-up-secret"
    assert database.quoted("open") == "`open`"
    assert "secret" not in repr(
        [database, WebProvider("https://bars.example", "made-up-secret")]
    )


def test_republishing_appends_only_new_messages(spark, tmp_path):
    topic = open_topic(f"{tmp_path}#bars")
    topic.publish(make_outgoing_messages(spark, 1, 2))
    topic.publish(make_outgoing_messages(spark, 2, 3))
    FolderTopic(str(tmp_path), "other").publish(make_outgoing_messages(spark, 3))
    assert tuples(topic.read(spark), "msg_offset") == [(1,), (2,), (3,)]
    assert FolderTopic(str(tmp_path)).read(spark).count() == 4


def test_message_ids_are_deduplicated_per_producer_and_key(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), "bars", partitions=1)
    base = make_outgoing_messages(spark, 1, 2)
    variants = base.withColumn("msg_key", lit(b"BBB")), base.withColumn(
        "producer", lit("new")
    )
    for messages in (base, *variants, variants[0]):
        topic.publish(messages)
    expected = zip(
        range(1, 7), [1, 2] * 3, [b"AAA", b"AAA", b"BBB", b"BBB", b"AAA", b"AAA"]
    )
    assert tuples(
        topic.read_with_ids(spark), "msg_offset", "message_id", "msg_key"
    ) == [*expected]


def test_kafka_topic_preserves_message_order_and_columns(spark, tmp_path):
    class FakeTopicLog(DataSourceReader, DataSourceWriter):
        """Fake Kafka reader and writer backed by a local file instead of a broker."""

        def __init__(self, options):
            topic_name = options.get("topic") or options["subscribe"]
            self.path = Path(options["kafka.bootstrap.servers"]) / topic_name

        def write(self, iterator):
            if records := [
                [r.key.decode(), r.headers[0].value.decode()] for r in iterator
            ]:
                self.path.write_text(json.dumps(records))
            return WriterCommitMessage()

        def read(self, partition):
            for offset, (key, message_id) in enumerate(
                json.loads(self.path.read_text())
            ):
                yield key.encode(), message_id.encode(), self.path.name, 0, offset, None

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.log = FakeTopicLog(options)

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            messages = list(self.log.read(None))
            return iter(messages[start["next"] :]), {"next": len(messages)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.log.read(None))[start["next"] : end["next"]])

    class Broker(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp"
            )

        def reader(self, schema):
            return FakeTopicLog(self.options)

        def writer(self, schema, overwrite):
            return FakeTopicLog(self.options)

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

    spark.dataSource.register(Broker)
    topic = KafkaTopic(str(tmp_path), "bars", connector="Broker")
    topic.publish(make_outgoing_messages(spark, 9, 3, 5))
    assert tuples(topic.read(spark), "msg_offset", "topic", "msg_key", "msg_value") == [
        (offset, "bars", b"AAA", message_id)
        for offset, message_id in enumerate([b"3", b"5", b"9"])
    ]
    streamed = []
    sink = Sink(
        "messages", topic.subscribe(spark), lambda batch: streamed.extend(tuples(batch))
    )
    run_streams([sink], f"{tmp_path}/checkpoint")
    assert streamed == tuples(topic.read(spark))
    assert open_topic("kafka://a:9092,b:9092/bars") == KafkaTopic(
        "a:9092,b:9092", "bars"
    )


@pytest.mark.parametrize(
    ("replies", "answer"),
    [
        ([429, None, b"{}"], (200, "{}")),
        ([404], (404, "not for ***")),
        ([503] * 4, (503, "not for ***")),
        ([None] * 4, (None, None)),
        ([b"\xff"], (200, "�")),
    ],
)
def test_only_transient_errors_are_retried(monkeypatch, replies, answer):
    requested_urls = []

    def fake_urlopen(url, timeout):
        reply = replies[len(requested_urls)]
        requested_urls.append(url)
        if isinstance(reply, bytes):
            return io.BytesIO(reply)
        body = io.BytesIO(b"not for k&y")
        raise (
            urllib.error.HTTPError(url, reply, "", {}, body)
            if reply
            else TimeoutError()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and API key are dummy values.
    provider = WebProvider("https://bars.example/", "k&y", first_pause_seconds=0)
    assert provider.fetch("/ticker/X:Å ?/day?sort=asc") == answer
    expected_url = (
        "https://bars.example/ticker/X:%C3%85%20%3F/day?sort=asc&apiKey=k%26y"
    )
    assert requested_urls == [expected_url] * len(replies)


def test_quote_provider_preserves_local_date_and_isolates_failures(monkeypatch):
    midnight = pd.Timestamp("2023-08-28", tz="Asia/Tokyo")
    quotes = pd.DataFrame({"Open": [5.0], "Volume": [7]}, [midnight])
    tickers = {"AAA": SimpleNamespace(history=lambda period: quotes)}
    monkeypatch.setitem(
        sys.modules, QUOTE_PACKAGE, SimpleNamespace(Ticker=tickers.__getitem__)
    )
    provider = open_provider(QUOTE_PACKAGE)
    expected = {"Date": "2023-08-28T00:00:00+09:00", "Open": 5.0, "Volume": 7}
    assert json.loads(provider.fetch("AAA").body) == {"rows": [expected]}
    assert provider.fetch("UNKNOWN").body is None
