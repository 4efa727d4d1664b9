"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerflow.queries import (
    averages,
    features,
    loading,
    maintenance,
    market,
    messaging,
    outcomes,
    quality,
    saved_models,
    streams,
    training,
)

_MODULES = [
    loading,
    messaging,
    maintenance,
    quality,
    averages,
    market,
    features,
    saved_models,
    training,
    outcomes,
    streams,
]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, *, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query against a market data directory."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name}. Choose from: {', '.join(sorted(QUERIES))}."
        )
    return QUERIES[name](spark, data_dir)


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no reference SQL."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
