"""Exact pairwise correlations of tickers' daily moves, without materializing every pair.

Each pair is correlated over its own common days, so per-series sketches cannot prune pairs and the
computation is quadratic in the number of tickers. To limit the cost, tickers are hashed into
blocks. Each task processes a fixed number of block pairs in *tiles*: a few bounded-size matrix
products that emit a fixed number of rows per ticker, even if thousands are highly correlated.
Only the first block of a pair is buffered; the second is streamed, and each tile's output is
emitted immediately. Block pairs are batched into *runs* that share one copy of the buffered block.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerflow.functions.numeric import integer_divide
from tickerflow.operators.components import connected_components
from tickerflow.workspace import materialize

MIN_COMMON_DAYS = 60
BLOCK_TICKERS = 8192
TILE_TICKERS = 1024
BLOCK_PAIRS_PER_TASK = 4

# A variance this small relative to its sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION = 1e-4
_DAYS_PER_PRODUCT = 2048


class _Tile(NamedTuple):
    """Sorted left and right tickers with pairwise matrices. NaN marks an undefined correlation."""

    left: np.ndarray
    right: np.ndarray
    common_days: np.ndarray
    correlation: np.ndarray

    def views(self) -> list["_Tile"]:
        """Return the tile and, unless both sides are the same, its transpose."""
        if self.left is self.right:
            return [self]
        return [
            self,
            _Tile(self.right, self.left, self.common_days.T, self.correlation.T),
        ]


def find_top_correlated_peers(
    moves: DataFrame, count: int = 5, block_tickers: int = BLOCK_TICKERS
) -> DataFrame:
    """Return each ticker's ``count`` most correlated peers, ranked from 1."""
    candidates = _map_tiles(
        moves,
        partial(_top_peers_in_tile, count),
        "ticker string, peer string, common_days int, correlation double",
        block_tickers,
    )
    rank_window = Window.partitionBy("ticker").orderBy(desc("correlation"), "peer")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= count).select(
        "ticker", "rank", "peer", "common_days", "correlation"
    )


def cluster_by_correlation(
    moves: DataFrame, threshold: float = 0.8, block_tickers: int = BLOCK_TICKERS
) -> DataFrame:
    """Group tickers into connected components, linking pairs with correlation >= ``threshold``."""
    schema = "ticker string, anchor string, links bigint"
    tile_components = materialize(
        _map_tiles(moves, partial(_local_components, threshold), schema, block_tickers),
        "links",
    )
    degrees = tile_components.groupBy("ticker").agg(F.sum("links").alias("links"))
    roots = connected_components(tile_components.select("ticker", "anchor")).toDF(
        "ticker", "root"
    )
    sizes = roots.groupBy(col("root").alias("group_ticker")).agg(
        F.count("*").alias("others")
    )
    members = (
        moves.select("ticker")
        .distinct()
        .join(degrees, "ticker", "left")
        .join(roots, "ticker", "left")
        .withColumn("group_ticker", coalesce("root", "ticker"))
    )
    return members.join(sizes, "group_ticker", "left").select(
        "ticker",
        "group_ticker",
        (coalesce("others", lit(0)) + 1).alias("group_size"),
        coalesce("links", lit(0)).alias("links"),
    )


def _map_tiles(
    moves: DataFrame,
    reduce_tile: Callable[[_Tile], pd.DataFrame],
    schema: str,
    block_tickers: int,
) -> DataFrame:
    """Reduce every tile. ``moves`` has one row per ticker and day, which bounds series length."""
    sorted_moves = sort_array(collect_list(struct("date_numeric", "move")))
    collected = moves.groupBy("ticker").agg(
        sorted_moves["date_numeric"].alias("days"), sorted_moves["move"].alias("moves")
    )
    series = materialize(
        collected.where(size("days") >= MIN_COMMON_DAYS), "move-series"
    )
    parallelism = moves.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(series.count() / block_tickers), math.ceil(math.sqrt(parallelism))
    )

    def process_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for left, right in _iter_block_pairs(batches):
            yield reduce_tile(_correlate(left, right))

    return _replicate_to_runs(series, n_blocks).mapInPandas(process_partition, schema)


def _replicate_to_runs(series: DataFrame, n_blocks: int) -> DataFrame:
    """Replicate each series to the partition of every run that needs it.

    Blocks form a ring. Each is paired with itself and the next half of the ring to balance the
    load. A run is identified by its buffered block ``low`` and its starting position ``high``.
    """
    block, other = col("block"), col("other")
    ahead = pmod(other - block, lit(n_blocks))
    behind = pmod(block - other, lit(n_blocks))
    is_buffered = (ahead < behind) | ((ahead == behind) & (block <= other))
    distance = least(ahead, behind)
    low = when(is_buffered, block).otherwise(other)
    run_index = integer_divide(distance, BLOCK_PAIRS_PER_TASK)
    n_pairs = n_blocks * (n_blocks + 1) // 2
    n_partitions = max(n_blocks, math.ceil(n_pairs / BLOCK_PAIRS_PER_TASK))
    return (
        series.withColumn("block", pmod(xxhash64("ticker"), lit(n_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
        .where(~is_buffered | (distance % BLOCK_PAIRS_PER_TASK == 0))
        .withColumns({"low": low, "high": low + run_index * BLOCK_PAIRS_PER_TASK})
        # Assign runs round-robin, since hash partitioning would skew them across tasks.
        .repartitionById(
            n_partitions, ((run_index * n_blocks + low) % n_partitions).cast("int")
        )
        .sortWithinPartitions(
            "low", "high", is_buffered.desc(), "block", asc_nulls_last("ticker")
        )
    )


def _iter_block_pairs(
    batches: Iterable[pd.DataFrame],
) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """Yield each tile's two sides from series sorted by run, block (buffered first) and ticker."""
    buffer, current_run = [], None
    for (low, high, block), members in groupby(_iter_series(batches), itemgetter(0)):
        if current_run != (low, high):
            buffer, current_run = [], (low, high)
        while series := [member for _, member in islice(members, TILE_TICKERS)]:
            chunk = pd.DataFrame(series, columns=["ticker", "days", "moves", "centre"])
            if block == low:
                buffer.append(chunk)
            if block != low or high == low:
                # Put the lower block on the left so rounding does not depend on which is buffered.
                yield from (
                    (other, chunk) if low <= block else (chunk, other)
                    for other in buffer
                )


def _iter_series(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[tuple, tuple]]:
    """Yield series keyed by run and block. Arrays are copied, as views retain the whole batch."""
    for batch in batches:
        for row in batch.itertuples():
            series = row.ticker, row.days.copy(), row.moves.copy(), np.median(row.moves)
            yield (row.low, row.high, row.block), series


def _correlate(left: pd.DataFrame, right: pd.DataFrame) -> _Tile:
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = _sums_over_common_days(left, right)
    with np.errstate(all="ignore"):
        # Compute in place, overwriting sums that are no longer needed.
        correlation = np.subtract(sum_xy, sum_x * sum_y / n, sum_xy)
        var_x = np.subtract(sum_xx, sum_x**2 / n, sum_x)
        var_y = np.subtract(sum_yy, sum_y**2 / n, sum_y)
        correlation /= np.sqrt(var_x * var_y)
    eligible = (n >= MIN_COMMON_DAYS) & (sum_xx > 0) & (sum_yy > 0)
    if left is right:
        eligible = np.triu(eligible, 1)
    correlation[~eligible] = np.nan
    unstable = eligible & (
        (var_x <= _CANCELLATION * sum_xx) | (var_y <= _CANCELLATION * sum_yy)
    )
    for row in np.flatnonzero(unstable.any(axis=1)):
        mask = unstable[row]
        correlation[row, mask] = _two_pass_correlations(left.iloc[row], right[mask])
    correlation = correlation.clip(-1, 1, correlation)
    tickers = left.ticker.to_numpy()
    if left is right:
        return _Tile(tickers, tickers, n, np.fmax(correlation, correlation.T))
    return _Tile(tickers, right.ticker.to_numpy(), n, correlation)


def _sums_over_common_days(left: pd.DataFrame, right: pd.DataFrame) -> list[np.ndarray]:
    sides = [_centered_sparse_entries(left), _centered_sparse_entries(right)]
    calendar = np.intersect1d(sides[0][1], sides[1][1])
    sums = [np.zeros((len(left), len(right))) for _ in range(6)]
    for start in range(0, len(calendar), _DAYS_PER_PRODUCT):
        days = calendar[start : start + _DAYS_PER_PRODUCT]
        (has_x, x), (has_y, y) = (_to_dense(*side, days) for side in sides)
        operands = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for total, (lhs, rhs) in zip(sums, operands):
            total += lhs @ rhs.T
    return sums


def _centered_sparse_entries(
    chunk: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, day, move) arrays, median-centered per ticker so that flat periods are 0."""
    rows = np.repeat(np.arange(len(chunk)), [len(days) for days in chunk.days])
    centered = np.concatenate(list(chunk.moves)) - chunk.centre.to_numpy()[rows]
    return rows, np.concatenate(list(chunk.days)), centered


def _to_dense(
    rows: np.ndarray, days: np.ndarray, values: np.ndarray, calendar: np.ndarray
):
    columns = np.searchsorted(calendar, days).clip(max=len(calendar) - 1)
    in_calendar = calendar[columns] == days
    mask, matrix = np.zeros((2, rows[-1] + 1, len(calendar)))
    mask[rows[in_calendar], columns[in_calendar]] = 1
    matrix[rows[in_calendar], columns[in_calendar]] = values[in_calendar]
    return mask, matrix


def _two_pass_correlations(series: pd.Series, others: pd.DataFrame) -> np.ndarray:
    """Correlate a series with others, centered on each pair's common days; NaN if constant."""
    rows = np.repeat(np.arange(len(others)), others.days.map(len))
    days, moves = (np.concatenate(list(others[name])) for name in ("days", "moves"))
    mask, y = _to_dense(rows, days, moves, series.days)
    stacked = np.stack([mask * series.moves, y])
    stacked -= mask * np.take_along_axis(
        stacked, mask.argmax(axis=1)[None, :, None], axis=2
    )
    stacked -= (
        mask * stacked.sum(axis=2, keepdims=True) / mask.sum(axis=1, keepdims=True)
    )
    with np.errstate(invalid="ignore"):
        return stacked.prod(axis=0).sum(axis=1) / np.linalg.norm(stacked, axis=2).prod(
            axis=0
        )


def _top_peers_in_tile(count: int, tile: _Tile) -> pd.DataFrame:
    frames = []
    for view in tile.views():
        indices = _top_k_per_row(view.correlation, count)
        peers = {
            "ticker": view.left[indices[0]],
            "peer": view.right[indices[1]],
            "common_days": view.common_days[indices].astype(np.int32),
            "correlation": view.correlation[indices],
        }
        frames.append(pd.DataFrame(peers))
    return pd.concat(frames)


def _top_k_per_row(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of each row's top ``count`` non-NaN values; ties go to the earlier column."""
    remaining = np.fmax(values, -np.inf, order="C")
    rows = np.arange(len(values))
    selected = np.zeros(values.shape, bool)
    for _ in range(min(count, values.shape[1])):
        max_indices = rows, remaining.argmax(axis=1)
        selected[max_indices] |= remaining[max_indices] > -np.inf
        remaining[max_indices] = -np.inf
    return np.nonzero(selected)


def _local_components(threshold: float, tile: _Tile) -> pd.DataFrame:
    """Return each linked ticker's degree and its component's smallest ticker within the tile."""
    adjacency = tile.correlation >= threshold
    tickers, node_ids = np.unique(
        np.concatenate([tile.left, tile.right]), return_inverse=True
    )
    left, right = np.split(node_ids, [len(tile.left)])
    degree = np.zeros(len(tickers), np.int64)
    degree[left], degree[right] = adjacency.sum(axis=1), adjacency.sum(axis=0)
    rows, columns = np.nonzero(adjacency)
    edges = np.stack([left[rows], right[columns]])
    parent = np.arange(len(tickers))
    while (parent[edges[0]] != parent[edges[1]]).any():
        np.minimum.at(parent, parent[edges].max(axis=0), parent[edges].min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pd.DataFrame(
        {"ticker": tickers, "anchor": tickers[parent], "links": degree}
    )[degree > 0]
