"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the path length. Each step is an aggregation and a
join, so a node's neighbours are never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickerflow.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``. Root nodes get no row."""
    src, dst = edges.columns
    directed_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        directed_edges = materialize(
            _small_star(_large_star(directed_edges)), "components"
        )
        if _has_converged(directed_edges):
            return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = edges.join(min_roots, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    src = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_roots, "node")
        .select(src, "smallest")
        .toDF("node", "root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_upper", "node")
    )
    aggregates = count("*").alias("edges"), F.max("is_upper").alias("upper")
    degrees = endpoints.groupBy("node").agg(*aggregates)
    return degrees.filter((col("upper") == 1) & (col("edges") > 1)).isEmpty()
