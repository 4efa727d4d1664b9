"""Test correlations, groups, clusters and sketches against exact computations."""

import weakref
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import builders as make
from tests.builders import tuples
from tests.compare import assert_same_rows, run_sql
from tickerflow.models import clusters
from tickerflow.models.clusters import cluster_profiles
from tickerflow.operators import correlation
from tickerflow.operators.components import connected_components
from tickerflow.queries import market as market_queries
from tickerflow.queries import outcomes, quality, sql

RECEIVED_MONTH = f"{sql.key_of(sql.day_of('epoch_ms(received_at)'))} // 100"


def make_moves_df(spark, series: dict[str, np.ndarray]):
    rows = [
        (ticker, make.key(day), float(move))
        for ticker, moves in series.items()
        for day, move in enumerate(moves)
        if not np.isnan(move)
    ]
    return spark.createDataFrame(rows, "ticker string, date_numeric long, move double")


def test_constant_series_check_uses_only_overlapping_days(spark):
    noise = np.random.default_rng(0).normal(size=200)
    series = {
        "EARLY": np.append(noise[:60], [np.nan] * 140),
        "FLAT THEN WILD": np.append([0.3] * 60, noise[60:]),
        "FAINT THEN WILD": np.append(0.3 + 1e-9 * noise[:60], noise[60:]),
        "ONE DAY SHORT": np.append(np.nan, noise[1:]),
    }
    peers = correlation.find_top_correlated_peers(
        make_moves_df(spark, series), block_tickers=1
    )
    assert tuples(peers.where("ticker = 'EARLY'")) == [
        ("EARLY", 1, "FAINT THEN WILD", 60, pytest.approx(1, abs=1e-9))
    ]


def test_identical_series_rank_by_ticker_and_form_one_group(spark):
    noise = np.random.default_rng(0).integers(-4, 5, size=64) / 64
    tickers = [f"COPY{i:02d}" for i in range(40)]
    moves = make_moves_df(spark, dict.fromkeys(tickers, noise) | {"OPPOSITE": -noise})
    peers = correlation.find_top_correlated_peers(moves, block_tickers=7).where(
        "ticker = 'COPY02'"
    )
    assert [peer for _, peer in tuples(peers, "rank", "peer")] == tickers[:2] + tickers[
        3:6
    ]
    assert tuples(correlation.cluster_by_correlation(moves, block_tickers=7)) == [
        *((ticker, "COPY00", 40, 39) for ticker in tickers),
        ("OPPOSITE", "OPPOSITE", 1, 0),
    ]


def test_transitively_correlated_tickers_form_one_group(spark):
    factors = np.random.default_rng(1).normal(size=(40, 2500))
    names = [f"T{i:02d}" for i in np.random.default_rng(2).permutation(30)]
    series = {
        name: factors[start : start + 7].sum(axis=0) for start, name in enumerate(names)
    }
    groups = correlation.cluster_by_correlation(
        make_moves_df(spark, series), block_tickers=8
    )
    endpoints = names[0], names[-1]
    assert tuples(groups) == [
        (name, "T00", 30, 2 - (name in endpoints)) for name in sorted(names)
    ]


def test_tiling_preserves_peers_and_task_count_scales_with_block_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    moves = make_moves_df(spark, {f"T{i:02}": rng.normal(size=60) for i in range(40)})
    expected = correlation.find_top_correlated_peers(moves).toArrow()
    monkeypatch.setattr(correlation, "TILE_TICKERS", 4)
    assert_same_rows(correlation.find_top_correlated_peers(moves), expected)
    plan = (
        correlation.find_top_correlated_peers(moves, block_tickers=1)
        ._jdf.queryExecution()
        .toString()
    )
    assert f", {40 * 41 // 2 // correlation.BLOCK_PAIRS_PER_TASK})" in plan


@pytest.mark.parametrize(("blocks", "copies"), [(3, 2), (7, 4), (15, 9)])
def test_each_run_replicates_first_block_once_and_has_own_partition(
    spark, blocks, copies
):
    series = spark.range(300).selectExpr("string(id) AS ticker")
    replicated = correlation._replicate_to_runs(series, blocks).withColumn(
        "task", spark_partition_id()
    )
    rows = replicated.collect()
    assert set(Counter(row.ticker for row in rows).values()) == {copies}
    assert len({row.task for row in rows}) == len({(row.low, row.high) for row in rows})


@pytest.mark.parametrize("block_tickers", [1, 2, 3, 8])
def test_each_ticker_pair_is_compared_exactly_once(spark, block_tickers):
    rng = np.random.default_rng(0)
    tickers = [f"T{i:02}" for i in range(30)]
    moves = make_moves_df(spark, {ticker: rng.normal(size=60) for ticker in tickers})
    peers = correlation.find_top_correlated_peers(
        moves, count=99, block_tickers=block_tickers
    ).collect()
    assert sorted((row.ticker, row.peer) for row in peers) == list(
        permutations(tickers, 2)
    )


def test_peer_search_handles_null_and_empty_tickers_and_duplicate_days(spark):
    noise = np.random.default_rng(0).normal(size=60)
    moves = make_moves_df(
        spark, {None: noise, "": -noise, "FLAT": np.zeros(60), "SHORT": noise[:9]}
    )
    assert tuples(
        correlation.find_top_correlated_peers(moves.union(moves), block_tickers=1)
    ) == [
        (None, 1, "", 60, pytest.approx(-1)),
        ("", 1, None, 60, pytest.approx(-1)),
    ]
    assert correlation.find_top_correlated_peers(moves.limit(0)).isEmpty()


def test_right_block_is_never_fully_materialized(monkeypatch):
    monkeypatch.setattr(correlation, "TILE_TICKERS", 2)
    yielded_ids, tile_refs, pairs = [], [], []

    def generate_batches():
        for i in range(24):
            yielded_ids.append(i)
            series = {"ticker": f"T{i:02}", "days": np.arange(60), "moves": np.ones(60)}
            yield pd.DataFrame([series | {"low": 0, "high": 1, "block": int(i >= 4)}])

    for left, right in correlation._iter_block_pairs(generate_batches()):
        tile_refs.append(weakref.ref(right))
        pairs += [(ticker, peer) for ticker in left.ticker for peer in right.ticker]
        assert right.ticker.iloc[-1] == f"T{yielded_ids[-1]:02}"
        assert all(ref() is None or ref() is right for ref in tile_refs)
    assert sorted(pairs) == [
        (f"T{a:02}", f"T{b:02}") for a in range(4) for b in range(4, 24)
    ]


def test_peers_and_groups_are_independent_of_arrow_batch_size(spark, market, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    peers_sql = market_queries.CORRELATED_PEERS_SQL
    groups_sql = market_queries.CORRELATED_GROUPS_SQL
    assert_same_rows(
        market_queries.correlated_peers(spark, market), run_sql(peers_sql, market)
    )
    assert_same_rows(
        market_queries.correlated_groups(spark, market), run_sql(groups_sql, market)
    )


def test_connected_components_handles_long_path_and_cycles(spark):
    path = np.random.default_rng(0).permutation(150).tolist()
    edges = [*zip(path, path[1:]), (201, 200), (202, 201), (200, 202), (300, 300)]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert tuples(roots) == [
        *((node, 0) for node in range(1, 150)),
        (201, 200),
        (202, 200),
    ]


@pytest.mark.parametrize("steps", [clusters.MAX_ITERATIONS, 1])
def test_each_ticker_is_assigned_to_nearest_centroid(
    spark, data_dir, monkeypatch, steps
):
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", steps)
    clustered = market_queries.ticker_clusters(spark, data_dir)
    pdf = clustered.toPandas()
    profiles = pdf[["mean_move", "move_std"]]
    points = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = points.groupby(pdf.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(distances.argmin(axis=1)) == list(pdf.cluster)
    assert list(pdf.distance) == pytest.approx(distances.min(axis=1), abs=1e-12)
    assert tuples(clustered) == tuples(market_queries.ticker_clusters(spark, data_dir))


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_no_cluster_is_empty_with_few_distinct_points(spark, distinct):
    rows = [(f"T{i}", float(min(i, distinct - 1) ** 6), 0.1) for i in range(30)]
    profiles = spark.createDataFrame(
        rows, "ticker string, mean_move double, move_std double"
    )
    labels = {cluster for (cluster,) in tuples(cluster_profiles(profiles), "cluster")}
    assert labels == set(range(min(distinct, 5)))


@pytest.mark.parametrize(
    ("query", "values"),
    [
        (
            market_queries.approx_move_quantiles,
            f"SELECT {sql.MONTH}, close / open - 1 FROM winners "
            "WHERE isfinite(open * close) AND least(open, close) > 0",
        ),
        (
            outcomes.approx_forecast_error_quantiles,
            "SELECT ticker, prediction / close - 1 FROM (SELECT DISTINCT * FROM forecast_log) "
            "JOIN winners USING (ticker, date_numeric) "
            "WHERE isfinite(prediction * close) AND close > 0",
        ),
    ],
    ids=["moves", "forecast errors"],
)
def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, query, values):
    exact = run_sql(f"WITH {sql.LATEST_BARS} {values}", data_dir).rename_columns(
        ["by", "value"]
    )
    groups = exact.to_pandas().groupby("by").value
    estimates = query(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimates} == groups.size().to_dict()
    for row in estimates:
        ordered = np.sort(groups.get_group(row[0]))
        for name, estimate in list(row.asDict().items())[2:]:
            errors = (
                np.flatnonzero(ordered == estimate)
                + 1
                - int(name[1:]) / 100 * len(ordered)
            )
            assert np.abs(errors).min() <= 0.001 * len(ordered) + 1


def test_approx_feed_coverage_is_within_tolerance(spark, data_dir):
    statement = f"SELECT {RECEIVED_MONTH} AS month, ticker, {sql.day_of('t')} AS day FROM raw_bars"
    feed = run_sql(statement, data_dir).to_pandas()
    estimates = quality.approx_feed_coverage(spark, data_dir).collect()
    assert {
        row.month: row.deliveries for row in estimates
    } == feed.month.value_counts().to_dict()
    for row in estimates:
        monthly, cumulative = (
            feed[feed.month == row.month],
            feed[feed.month <= row.month],
        )
        days = [
            len(pdf[["ticker", "day"]].dropna().drop_duplicates())
            for pdf in (monthly, cumulative)
        ]
        assert row[2:] == pytest.approx(
            (monthly.ticker.nunique(), *days), rel=0.05, abs=2
        )


def test_heavy_hitters_include_frequent_tickers_and_exclude_rare_ones(spark, data_dir):
    feed = run_sql(
        f"SELECT {RECEIVED_MONTH} AS month, * FROM raw_bars", data_dir
    ).to_pandas()
    shares = feed.groupby("month").ticker.value_counts(normalize=True)
    estimates = (
        quality.approx_heavy_tickers(spark, data_dir)
        .toPandas()
        .set_index(["month", "ticker"])
    )
    assert set(shares[shares >= 0.01].index) <= set(estimates.index)
    assert shares[estimates.index].min() >= 0.008
    assert (
        estimates.estimated_rows / estimates.month_rows - shares[estimates.index]
    ).abs().max() <= 0.002
