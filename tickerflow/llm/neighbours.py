"""Approximate nearest neighbours by inner product, using a kd-tree over Gaussian projections.

The Gaussian is a stable distribution: after projecting to m dimensions, a squared distance equals
the true one times a chi-square variable with m degrees of freedom. A search retrieves candidates
in order of projected distance and scores them on the original vectors. It terminates once the next
projected distance is so large that, with the requested confidence, any vector better than the
current k-th result would already have been retrieved (Sun et al., 2014). The confidence is a lower
bound on expected recall for any dataset; the number of candidates scored depends on the data.

Vectors are hash-partitioned into shards and queries into blocks. Each task indexes one shard and
runs one block against it, so its memory is bounded even if a third of the vectors are identical.
"""

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tickerflow.llm import chi_square

NUM_NEIGHBOURS = 20
NUM_PROJECTIONS = 12
CONFIDENCE = 0.97
SHARD_ROWS = 16_384
# Every shard is replicated once per query block, so blocks are as large as shards.
BLOCK_ROWS = 16_384

_LEAF_ROWS = 64
# Upper bound on the rounding error of one float32 operation on unit vectors.
_ROUNDING_TOLERANCE = 1e-6
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    k: int = NUM_NEIGHBOURS,
    projections: int = NUM_PROJECTIONS,
    confidence: float = CONFIDENCE,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors. Ranks start at 1, and
    ties are broken by the smaller id. A query's candidates are all vectors of the same dimension
    with a different id; if there are fewer than ``k``, all are returned. A ``confidence`` of 1
    disables early termination and makes the search exact.

    Rows are skipped if the id is null, or if the vector is null, zero, or has a null or non-finite
    component. Duplicate rows in ``vectors`` are separate candidates, while queries are
    deduplicated. If either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1 or not 0 < confidence <= 1:
        raise ValueError(
            "Ask for at least one neighbour, with a confidence above 0 and up to 1."
        )
    num_shards = max(1, -(-vectors.count() // shard_rows))
    num_blocks = max(1, -(-queries.count() // block_rows))
    stop_threshold = chi_square.quantile(confidence, projections)

    def assign_partition(num_partitions: int) -> Column:
        return pmod(xxhash64("id", "vector"), lit(num_partitions)).cast("int")

    def explode_partitions(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return _RESULT_SCHEMA.empty_table()
        index = ProjectedIndex(*_matrix(shard.sort_by("id")), projections, seed)
        query_ids, query_vectors = _matrix(block)
        neighbour_ids, scores = zip(
            *(
                index.search(*query, k, stop_threshold)
                for query in zip(query_ids, query_vectors)
            )
        )
        columns = np.repeat(query_ids, list(map(len, neighbour_ids))), *map(
            np.concatenate, (neighbour_ids, scores)
        )
        return pa.table(list(columns), _RESULT_SCHEMA)

    query_df = _filter_valid_vectors(queries, id_column, vector).distinct()
    query_df = query_df.withColumn("block", assign_partition(num_blocks)).withColumn(
        "shard", explode_partitions(num_shards)
    )
    vector_df = _filter_valid_vectors(vectors, id_column, vector)
    vector_df = vector_df.withColumn("shard", assign_partition(num_shards)).withColumn(
        "block", explode_partitions(num_blocks)
    )
    group_keys = "shard", "block", "dimensions"
    cogrouped = query_df.groupBy(*group_keys).cogroup(vector_df.groupBy(*group_keys))
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``, or 1 if there are none."""
    total = exact.count()
    return (
        exact.join(approximate, ["query_id", "vec_id"], "semi").count() / total
        if total
        else 1.0
    )


class ProjectedIndex:
    """An index of one shard's vectors, backed by a kd-tree over their random projections.

    Vectors are scaled into the unit ball and augmented with one coordinate to give them unit norm.
    For a unit query, the nearest augmented vector is then the one with the largest inner product.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self._ids, self._vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        extra_coordinate = np.sqrt(1 - (norms / self._scale) ** 2)
        directions = np.random.default_rng(seed).normal(
            size=(vectors.shape[1] + 1, projections)
        )
        self._directions, self._rough = directions[:-1], (vectors / self._scale).astype(
            np.float32
        )
        self._tree = KdTree(
            np.column_stack([vectors / self._scale, extra_coordinate]) @ directions
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int, stop_threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates scored before termination."""
        norm = np.linalg.norm(query)
        unit_query = (query / norm).astype(np.float32)
        ids = self._ids[:0]
        scores = np.empty(0)
        kth_score = -inf
        for rows, squared_radius in self._tree.nearest_first(
            query / norm @ self._directions
        ):
            # A float32 prefilter discards most rows. The remaining candidates are scored exactly.
            rows = rows[
                self._rough.take(rows, axis=0) @ unit_query
                >= kth_score - _ROUNDING_TOLERANCE * len(unit_query)
            ]
            if len(rows := rows[self._ids[rows] != query_id]):
                ids = np.concatenate([ids, self._ids[rows]])
                scores = np.concatenate(
                    [scores, np.einsum("ij,j->i", self._vectors[rows], query)]
                )
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                kth_score = scores[-1] / (norm * self._scale) if len(ids) == k else -inf
            if squared_radius > stop_threshold * (
                2 - 2 * kth_score + _ROUNDING_TOLERANCE
            ):
                break
        return ids, scores


class KdTree:
    """A kd-tree that recursively splits points along their widest axis into fixed-size leaves."""

    def __init__(self, points: np.ndarray):
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= _LEAF_ROWS:
                leaves.append(
                    np.pad(rows, (0, _LEAF_ROWS - len(rows)), constant_values=-1)
                )
                continue
            split_index = -(-len(rows) // (2 * _LEAF_ROWS)) * _LEAF_ROWS
            axis_values = points[rows, np.ptp(points[rows], axis=0).argmax()]
            stack += np.split(
                rows[np.argpartition(axis_values, split_index)], [split_index]
            )
        self._rows = np.array(leaves)
        # Row -1 pads the one partial leaf with a NaN point, which fails every distance comparison.
        padded = np.vstack([points, np.full(points.shape[1], np.nan)])
        self._points = (
            padded[self._rows].transpose(0, 2, 1).astype(np.float32, order="C")
        )
        self._low, self._high = np.nanmin(self._points, axis=2), np.nanmax(
            self._points, axis=2
        )

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield batches of row indices, nearest first, each with its maximum squared distance.

        Leaves are visited in order of distance to their bounding boxes. A point is yielded once no
        unvisited leaf could contain a closer one.
        """
        point = point.astype(np.float32)
        lower_bounds = _squared_norms(np.clip(point, self._low, self._high) - point)
        unvisited = np.argsort(lower_bounds)
        rows = self._rows[:0].ravel()
        distances = lower_bounds[:0]
        leaves_per_step, num_yielded = 4, 0
        while len(unvisited):
            leaves = unvisited[:leaves_per_step]
            unvisited = unvisited[leaves_per_step:]
            leaves_per_step *= 8
            rows = np.append(rows, self._rows[leaves])
            distances = np.append(
                distances, _squared_norms(self._points[leaves] - point[:, None])
            )
            next_bound = lower_bounds[unvisited[0]] if len(unvisited) else inf
            ready = np.flatnonzero(distances <= next_bound)
            ready = ready[np.argsort(distances[ready])]
            while len(ready):
                batch = ready[: _LEAF_ROWS + num_yielded // 4]
                ready = ready[_LEAF_ROWS + num_yielded // 4 :]
                num_yielded += len(batch)
                yield rows[batch], distances[batch[-1]]
            pending = distances > next_bound
            rows = rows[pending]
            distances = distances[pending]


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("li...,li...->l...", differences, differences)


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    df = df.select(col(id_column).cast("long").alias("id"), col(vector).alias("vector"))
    is_finite = forall("vector", lambda component: F.abs(component) < inf)
    is_non_zero = exists("vector", lambda component: component != 0)
    valid_df = df.filter(col("id").isNotNull() & is_finite & is_non_zero)
    return valid_df.withColumn("dimensions", array_size("vector"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), components.astype(np.float64).reshape(
        table.num_rows, -1
    )
