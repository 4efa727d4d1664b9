"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_file_size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of the file at the given URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(location))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"Could not create {location}.")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, path = _resolve_hadoop_path(spark, source)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
