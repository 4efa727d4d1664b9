"""A common interface for reading and overwriting Parquet and database tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerflow import schemas
from tickerflow.sources import files
from tickerflow.sources.database import DatabaseLocation, DatabaseTable
from tickerflow.sources.parquet import ParquetTable

Location = str | DatabaseLocation

_SMALL_BYTES_PER_CORE = 8 << 20


def read_table(
    spark: SparkSession, location: Location, schema: str | None = None
) -> DataFrame:
    """Read a table. ``schema`` applies only to Parquet; database tables use their own."""
    return _open_table(spark, location, schema).read()


def overwrite_table(df: DataFrame, location: Location) -> DataFrame:
    """Overwrite a table and read it back. ``df`` may be derived from the same table."""
    return _open_table(df.sparkSession, location, None).overwrite(df)


def repartition_if_small(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition expensive-to-parse rows, but only if a few small files would leave cores idle."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(paths) < cores:
        return df
    total_bytes = sum(files.get_file_size(spark, path) for path in paths)
    return (
        df.repartition(cores, id_column)
        if total_bytes <= cores * _SMALL_BYTES_PER_CORE
        else df
    )


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a ``schemas.DATASETS`` table within a market data folder."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a market data folder using its declared schema."""
    return spark.read.schema(schemas.DATASETS[name]).parquet(
        dataset_path(data_dir, name)
    )


def _open_table(
    spark: SparkSession, location: Location, schema: str | None
) -> ParquetTable | DatabaseTable:
    if isinstance(location, DatabaseLocation):
        return DatabaseTable(spark, location)
    return ParquetTable(spark, location, schema)
