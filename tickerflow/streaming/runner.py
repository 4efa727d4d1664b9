"""Build common sinks and run streaming jobs, each defined as a list of sinks."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerflow.sources.parquet import ParquetTable

_POLL_SECONDS = 1
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# RocksDB keeps state on disk instead of the heap; changelog checkpointing writes only the changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Sink(NamedTuple):
    """A streaming DataFrame and a handler for the new or updated rows of each micro-batch.

    An interrupted batch is replayed after a restart, so ``handle`` must be idempotent.

    Sources split a backlog into batches by file or partition, not by arrival order. When
    ``needs_order`` is set, rows are therefore staged first. The handler receives the whole
    backlog as one batch and is responsible for sorting it.
    """

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame], object]
    needs_order: bool = False


def upsert(df: DataFrame, table_path: str, key_cols: Sequence[str]) -> DataFrame:
    """Upsert a batch into the Parquet table at ``table_path``."""
    return ParquetTable(df.sparkSession, table_path).upsert(df, key_cols)


def table_sink(
    name: str, df: DataFrame, table_path: str, key_cols: Sequence[str]
) -> Sink:
    """Build a sink that upserts into a table. Each batch must be unique on ``key_cols``."""
    return Sink(name, df, lambda batch_df: upsert(batch_df, table_path, key_cols))


def quarantine_sink(
    name: str, df: DataFrame, table_path: str, key_cols: Sequence[str]
) -> Sink:
    """Build a sink that deduplicates rejected rows and upserts them into a quarantine table."""
    return Sink(
        name,
        df,
        lambda batch_df: upsert(
            batch_df.dropDuplicates(list(key_cols)), table_path, key_cols
        ),
    )


def quarantine_late_rows(
    batch_df: DataFrame, late_df: DataFrame, key_cols: Sequence[str], quarantine: str
) -> None:
    """Quarantine a batch's late rows, excluding redeliveries.

    Rows are written to the ``late`` table under ``quarantine``. The ``seen`` table there records
    every batch's keys and is read only when there are late rows. Call this before updating state.
    """
    seen_table = ParquetTable(
        batch_df.sparkSession,
        f"{quarantine}/seen",
        batch_df.select(*key_cols).schema.toDDL(),
    )
    if not late_df.isEmpty():
        unseen_df = late_df.join(seen_table.read_or_empty(), list(key_cols), "anti")
        upsert(unseen_df.dropDuplicates(list(key_cols)), f"{quarantine}/late", key_cols)
    seen_table.append(batch_df.select(*key_cols))


def run_streams(
    sinks: Sequence[Sink],
    checkpoint_dir: str,
    interval: str | None = None,
    max_partitions: int | None = None,
) -> None:
    """Run a streaming job, resuming from its checkpoint. If one sink fails, stop the others.

    Without a trigger ``interval`` (e.g. ``30 seconds``), process the available data and return.
    Spark never coalesces state store partitions, and each one writes files in every batch, so
    small jobs can use ``max_partitions`` to cap the session's shuffle partition count.
    """
    spark = sinks[0].rows.sparkSession
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    num_partitions = min(num_partitions, max_partitions or num_partitions)
    settings = _STATE_SETTINGS | {_SHUFFLE_PARTITIONS: num_partitions}
    if not any(sink.needs_order for sink in sinks):
        _run_concurrently(sinks, checkpoint_dir, interval, settings)
        return
    while True:
        prepared_sinks = [
            _stage_backlog(sink, checkpoint_dir) if sink.needs_order else sink
            for sink in sinks
        ]
        _run_concurrently(prepared_sinks, checkpoint_dir, None, settings)
        if interval is None:
            return
        time.sleep(pd.Timedelta(interval).total_seconds())


def _stage_backlog(sink: Sink, checkpoint_dir: str) -> Sink:
    """Stage all pending rows as Parquet and return a sink that reads them with no rate limit."""
    staging_dir = f"{checkpoint_dir}/{sink.name}-log"
    writer = sink.rows.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(
        f"{staging_dir}/rows", checkpointLocation=f"{staging_dir}/checkpoint"
    ).awaitTermination()
    reader = sink.rows.sparkSession.readStream.schema(sink.rows.schema)
    return sink._replace(rows=reader.parquet(f"{staging_dir}/rows"))


def _run_concurrently(
    sinks: Sequence[Sink],
    checkpoint_dir: str,
    interval: str | None,
    settings: Mapping[str, object],
) -> None:
    active_queries = []
    try:
        for sink in sinks:
            with _temporary_settings(sink.rows.sparkSession, settings):
                active_queries.append(_start(sink, checkpoint_dir, interval))
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _start(sink: Sink, checkpoint_dir: str, interval: str | None) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        sink.rows.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: sink.handle(batch_df))
        .trigger(**trigger)
        .start(checkpointLocation=f"{checkpoint_dir}/{sink.name}")
    )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings so a streaming query can copy them at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
