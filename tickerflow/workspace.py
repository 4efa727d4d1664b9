"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerflow-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back to truncate their lineage."""
    spark = rows.sparkSession
    scratch_dir = scratch_folder(spark, prefix)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
