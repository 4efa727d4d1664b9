"""Recommended Spark session settings. None is required for correctness."""

from pyspark.sql import SparkSession

SUGGESTED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression costs more than analyzing most plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, every stream start recompiles its code and launches its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Split join partitions skewed by a hot ticker, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder configured with the suggested settings."""
    return SparkSession.builder.appName("tickerflow").config(map=SUGGESTED_SETTINGS)
