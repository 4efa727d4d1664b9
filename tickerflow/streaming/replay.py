"""Replay archived logs through a streaming job to backfill its tables and state."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx

from tickerflow.sources import files
from tickerflow.sources.topics import stream_folder
from tickerflow.streaming.runner import Sink, run_streams

REPLAY_BATCHES = 3

_ROWS_PER_PARTITION = 250_000


class ReplayLog(NamedTuple):
    """Archived rows and the columns that define their arrival order."""

    rows: DataFrame
    arrival: Sequence[str]


def replay(
    job: Callable[..., Sequence[Sink]],
    work_dir: str,
    *logs: ReplayLog,
    batches: int = REPLAY_BATCHES,
) -> None:
    """Replay all log rows, unchanged and in order, through a job that takes one stream per log.

    Each log is split into a fixed number of arrival ranges, regardless of size, which are copied
    to the job's input folders one at a time. For each batch, the job resumes from its checkpoint
    and stops once it has caught up. ``work_dir`` must be a new folder.
    """
    spark = logs[0].rows.sparkSession
    row_counts, splits = zip(*(_split_by_arrival(log, batches) for log in logs))
    partitions = max(
        spark.sparkContext.defaultParallelism, sum(row_counts) // _ROWS_PER_PARTITION
    )
    input_paths = [f"{work_dir}/released/{index}" for index in range(len(logs))]
    for input_path in input_paths:
        files.make_folder(spark, input_path)
    sinks = job(
        *(
            stream_folder(spark, path, log.rows.schema)
            for path, log in zip(input_paths, logs)
        )
    )
    for batch_dfs in zip(*splits):
        for input_path, df in zip(input_paths, batch_dfs):
            df.write.mode("append").parquet(input_path)
        run_streams(sinks, f"{work_dir}/checkpoint", max_partitions=partitions)


def _split_by_arrival(log: ReplayLog, num_splits: int) -> tuple[int, list[DataFrame]]:
    """Return a log's row count and its splits by arrival quantile, filtering to avoid a sort."""
    arrival = col(log.arrival[0])
    quantiles = (
        percentile_approx(arrival, step / num_splits) for step in range(1, num_splits)
    )
    row_count, *bounds = log.rows.agg(count("*"), *quantiles).first()
    lower_filters = [lit(True), *(arrival > lit(bound) for bound in bounds)]
    upper_filters = [
        *(arrival.isNull() | (arrival <= lit(bound)) for bound in bounds),
        lit(True),
    ]
    return row_count, [
        log.rows.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]
