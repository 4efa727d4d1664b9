"""Broadcast and salted joins for tables with skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Broadcast threshold as a count of fixed-size values, which is about 64 MB on an executor.
MAX_BROADCAST_VALUES = 2_000_000
MAX_BROADCAST_VALUES_SETTING = "spark.tickerflow.maxBroadcastValues"
# Salt buckets per key: one for each bit of a long, so the used salts fit in a bitmask.
NUM_SALT_BUCKETS = 64


def can_broadcast(df: DataFrame, values_per_row: Column | int | None = None) -> bool:
    """Return whether ``df`` is within the session's broadcast limit. It should be cheap to scan."""
    limit = df.sparkSession.conf.get(
        MAX_BROADCAST_VALUES_SETTING, str(MAX_BROADCAST_VALUES)
    )
    row_size = lit(len(df.columns) if values_per_row is None else values_per_row)
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= int(limit)


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | int | None = None
) -> DataFrame:
    """Add a broadcast hint if the table is small. Larger tables fall back to a shuffle join."""
    return broadcast(df) if can_broadcast(df, values_per_row) else df


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    having: Column,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window, this does not force a group onto one task: it aggregates map-side before the
    shuffle and joins back on a key salted by ``salt_cols``. Rows with a null key are dropped.
    """
    salted = _with_salt(df, salt_cols)
    agg_exprs = (column.alias(name) for name, column in aggregates.items())
    summary = salted.groupBy(*keys).agg(_salt_bitmask(), *agg_exprs).filter(having)
    return salted.join(_explode_salts(summary), [*keys, "_salt"]).drop("_salt")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the join key by ``salt_cols``.

    Lookup rows are replicated only for the salts that occur for their key. If every key is known to
    fit in one task, leave ``salt_cols`` empty to reuse any existing partitioning by key.
    """
    if not salt_cols:
        return df.join(lookup, list(keys), how)
    salted = _with_salt(df, salt_cols)
    replicated = _explode_salts(
        lookup.join(salted.groupBy(*keys).agg(_salt_bitmask()), list(keys))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and a salted join otherwise."""
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, salt_cols, how)


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(NUM_SALT_BUCKETS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return bit_or(expr("shiftleft(1L, _salt)")).alias("_salts")


def _explode_salts(summary: DataFrame) -> DataFrame:
    all_salts = sequence(lit(0), lit(NUM_SALT_BUCKETS - 1))
    used_salts = F.filter(all_salts, lambda salt: getbit("_salts", salt) == 1)
    return summary.withColumn("_salt", explode(used_salts)).drop("_salts")
