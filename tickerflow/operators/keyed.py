"""Select one row per key, using aggregation so hot keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, monotonically_increasing_id, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row by ``order_by`` for each key, with any additional aggregates.

    The ordering columns must be non-null, and rows that tie on them must be exact duplicates.
    """
    return _one_per_key(df, keys, order_by, max_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order_by`` for each key."""
    return _one_per_key(df, keys, order_by, min_by, ())


def with_next_ids(df: DataFrame, id_column: str, existing: DataFrame) -> DataFrame:
    """Assign unique IDs above the maximum in ``existing``, without global row numbering."""
    max_id = existing.agg(F.max(id_column)).first()[0] or 0
    return df.withColumn(id_column, monotonically_increasing_id() + max_id + 1)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Scalar buffers allow hash aggregation and let column pruning reach the scan.
        return grouped.agg(
            *(agg_fn(c, order_by[0]).alias(c) for c in value_cols), *aggregates
        )
    selected_row = agg_fn(struct(*value_cols), struct(*order_by)).alias("_winner")
    return (
        grouped.agg(selected_row, *aggregates).select("*", "_winner.*").drop("_winner")
    )
