"""Skew-tolerant running sums and lag/lead values over ordered groups of any size.

A window processes each group in a single task. That is safe with one row per ticker and day, since
the date range bounds the group size, but not when duplicates are unbounded. Groups above a size
threshold are therefore range-partitioned, sorted and split into blocks of at most that many rows,
regardless of value distribution. A window runs within each block, and a second window over one
summary row per block supplies the values from preceding and following blocks. The result matches
that of a single window over the group.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tickerflow.functions.numeric import integer_divide
from tickerflow.workspace import materialize

# About 45 years of daily rows, so typical series are not split.
MAX_GROUP_ROWS = 16_384
MAX_GROUP_ROWS_SETTING = "spark.tickerflow.maxGroupRows"
# Broadcast up to this many large-group keys; use a shuffle join beyond that.
MAX_BROADCAST_GROUPS = 200_000
# Spark sizes tasks by compressed bytes, but sorts and hash tables hold uncompressed rows.
ROWS_PER_TASK = 250_000

# Rows are first counted per hash bucket, which keeps the aggregate small at any key cardinality.
_BUCKETS = 1 << 16


def max_group_rows(rows: DataFrame) -> int:
    """Return the row count above which a group is split, from the session config of ``rows``."""
    return int(rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS)))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to span the partition's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to span the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class OrderedGroups:
    """Groups that each fit in one task. Rows with the same ``partition`` key are co-located."""

    are_cut = False

    def __init__(self, partition: Sequence[str], order: Sequence[str]):
        self.partition = list(partition)
        self.order = list(order)

    def scan(
        self,
        rows: DataFrame,
        sums: Mapping[str, Column],
        neighbour: Column | None = None,
        peak: Column | None = None,
    ) -> DataFrame:
        """Add running aggregates and lag/lead values within each group.

        Each name in ``sums`` adds an inclusive running sum, plus the group sum as ``<name>_total``.
        ``neighbour``, a non-null expression, adds its lag as ``previous`` and its lead as
        ``following``. ``peak`` adds its inclusive running maximum as a column named ``peak``.
        """
        window = Window.partitionBy(*self.partition).orderBy(*self.order)
        columns = {}
        for name, value in sums.items():
            columns[name] = F.sum(value).over(cumulative_frame(window))
            columns[f"{name}_total"] = F.sum(value).over(unbounded_frame(window))
        if neighbour is not None:
            columns["previous"] = lag(neighbour).over(window)
            columns["following"] = lead(neighbour).over(window)
        if peak is not None:
            columns["peak"] = F.max(peak).over(cumulative_frame(window))
        return rows.withColumns(columns)


class _BlockedGroups(OrderedGroups):
    """Groups that are split into blocks; the last ``partition`` column is the block id."""

    are_cut = True

    def scan(
        self,
        rows: DataFrame,
        sums: Mapping[str, Column],
        neighbour: Column | None = None,
        peak: Column | None = None,
    ) -> DataFrame:
        *keys, block_column = self.partition
        block_window = Window.partitionBy(*keys).orderBy(block_column)
        preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        block_aggs, adjusted = {}, {}
        for name, value in sums.items():
            block_aggs[f"_{name}_before"] = F.sum(F.sum(value)).over(preceding_blocks)
            block_aggs[f"_{name}_total"] = F.sum(F.sum(value)).over(
                unbounded_frame(block_window)
            )
            adjusted[name] = col(name) + coalesce(f"_{name}_before", lit(0))
            adjusted[f"{name}_total"] = col(f"_{name}_total")
        if neighbour is not None:
            sort_key = struct(*self.order)
            block_aggs["_previous"] = lag(max_by(neighbour, sort_key)).over(
                block_window
            )
            block_aggs["_following"] = lead(min_by(neighbour, sort_key)).over(
                block_window
            )
            adjusted["previous"] = coalesce("previous", "_previous")
            adjusted["following"] = coalesce("following", "_following")
        if peak is not None:
            block_aggs["_peak"] = F.max(F.max(peak)).over(preceding_blocks)
            adjusted["peak"] = greatest("peak", "_peak")
        summaries = rows.groupBy(*self.partition).agg(
            *(column.alias(name) for name, column in block_aggs.items())
        )
        block_results = super().scan(rows, sums, neighbour, peak)
        # Without the hint, Spark may broadcast the rows if they finish first and join in one task.
        joined = block_results.join(summaries.hint("shuffle_hash"), self.partition)
        return joined.withColumns(adjusted).drop(*block_aggs)


def over_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
    merge_ties: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply ``transform`` to small and large groups separately and union the results.

    Eagerly runs a small job to measure group sizes. Rows that tie on ``order`` may end up in
    different blocks, so a transform that treats them as one must aggregate them in ``merge_ties``.
    """
    keys = list(keys)
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS))
    is_large = col("count") > max_group_rows(rows)
    bucket_sizes = rows.groupBy(bucket.alias("bucket")).count()
    total_rows, hot_bucket_rows, hot_buckets = bucket_sizes.agg(
        F.sum("count"),
        F.sum(when(is_large, col("count"))),
        collect_list(when(is_large, struct("bucket"))),
    ).first()

    def transform_small(df: DataFrame) -> DataFrame:
        partitioned = df.repartition(
            *_partition_count_args(rows, total_rows or 0), *keys
        )
        return transform(merge_ties(partitioned), OrderedGroups(keys, order))

    if not hot_buckets:
        return transform_small(rows)
    hot_buckets = broadcast(
        rows.sparkSession.createDataFrame(hot_buckets, "_bucket long")
    )
    hot_rows = rows.join(hot_buckets, bucket == col("_bucket"), "semi")
    large = materialize(
        hot_rows.groupBy(keys).count().filter(is_large).select(keys), "large-groups"
    )
    large_group_count = large.count()
    if not large_group_count:
        return transform_small(rows)
    if large_group_count <= MAX_BROADCAST_GROUPS:
        large = broadcast(large)
    tasks = _partition_count_args(rows, hot_bucket_rows)
    blocks = _assign_blocks(
        merge_ties(rows.join(large, keys, "semi")), [*keys, *order], tasks
    )
    large_result = transform(
        blocks.repartition(*tasks, *keys, "_block"),
        _BlockedGroups([*keys, "_block"], order),
    )
    return transform_small(rows.join(large, keys, "anti")).unionByName(
        large_result.drop("_block")
    )


def _partition_count_args(rows: DataFrame, row_count: int) -> list[int]:
    """Return ``[numPartitions]`` for ``row_count`` rows, or ``[]`` if Spark's defaults suffice."""
    spark = rows.sparkSession
    required_partitions = math.ceil(row_count / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_small = required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    return [] if is_small else [max(required_partitions, shuffle_partitions)]


def _assign_blocks(
    rows: DataFrame, order: Sequence[str], tasks: Sequence[int]
) -> DataFrame:
    """Assign block ids to consecutive rows. Materialized because Spark resamples range bounds."""
    sorted_rows = rows.repartitionByRange(*tasks, *order).sortWithinPartitions(*order)
    block_id = integer_divide(monotonically_increasing_id(), max_group_rows(rows))
    return materialize(sorted_rows.withColumn("_block", block_id), "blocks")
