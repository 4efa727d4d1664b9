"""Test catalog queries against their reference SQL and check their physical plans."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows, run_sql
from tickerflow.operators import ordering
from tickerflow.operators.features import scale_per_split, split_history
from tickerflow.queries.catalog import QUERIES, run_query, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
MODEL_SCORED_QUERIES = [
    "backtest_stored_models",
    "point_in_time_scoring",
    "correlated_peers",
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    df = run_query(spark, name=name, data_dir=data_dir)
    plan = get_executed_plan(df)
    assert_same_rows(df, run_sql(get_reference_sql(name), data_dir))
    for node in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert node not in plan
    assert name in MODEL_SCORED_QUERIES or not ("InArrow" in plan or "InPandas" in plan)


@pytest.mark.parametrize(
    "name",
    [
        "moving_average_job",
        "history_month_backfill",
        "correlated_groups",
        "ticker_clusters",
        "stream_moving_average",
    ],
)
def test_empty_tables_return_no_rows(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []


def test_moving_average_prunes_columns_and_aggregates_before_shuffle(spark, odd):
    plan = get_executed_plan(QUERIES["cumulative_moving_average"](spark, odd))
    assert "struct<bar_id:bigint,ticker:string,c:double,t:bigint>" in plan
    assert "PushedFilters: [IsNotNull(t)]" in plan
    assert "partial_max_by" in plan
    assert "SortAggregate" not in plan
    assert plan.count("Exchange") == 2


def get_shuffle_keys(df) -> set[tuple[str, ...]]:
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_executed_plan(df)
    )
    return {tuple(re.findall(r"(\w+)#", keys)) for keys in shuffles}


@pytest.mark.parametrize(
    "name",
    ["scale_per_split", "linear_close_baseline", "feature_drift", "score_models_carry"],
)
def test_unskewed_series_shuffle_only_by_ticker(spark, odd, no_broadcasts, name):
    assert get_shuffle_keys(QUERIES[name](spark, odd)) == {("ticker",)}


@pytest.mark.parametrize(
    "name",
    [
        "split_adjust_history",
        "attach_latest_open",
        "approx_forecast_error_quantiles",
        "point_in_time_scoring",
        "backtest_stored_models",
    ],
)
def test_unaggregated_rows_use_salted_join_key(
    spark, odd, no_broadcasts, cut_groups, name
):
    cut_groups(9)
    assert any("_salt" in keys for keys in get_shuffle_keys(QUERIES[name](spark, odd)))


def test_point_in_time_scoring_skips_salting_for_unskewed_series(
    spark, odd, no_broadcasts
):
    scored = QUERIES["point_in_time_scoring"](spark, odd)
    assert not any(
        "_salt" in keys or len(keys) > 2 for keys in get_shuffle_keys(scored)
    )


def test_hot_ticker_is_distributed_across_partitions(
    spark, no_broadcasts, cut_groups, configure
):
    cut_groups(100)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(8000).selectExpr(
        "id AS row_id",
        "if(id < 7990, 'HOT', 'COLD') AS ticker",
        "20240229 + id div 7999 * 72 AS date_numeric",
        "id / 7 AS open",
        "id / 9 AS close",
    )
    scaled = scale_per_split(split_history(skewed_df))
    partition_counts = (
        scaled.groupBy(spark_partition_id()).agg(F.count("close_scaled")).collect()
    )
    assert sum(count for _, count in partition_counts) == 8000
    assert max(count for _, count in partition_counts) < 2000


def test_large_group_list_is_not_broadcast_above_threshold(
    spark, odd, no_broadcasts, cut_groups, monkeypatch
):
    cut_groups(9)
    assert "BroadcastExchange" in get_executed_plan(
        QUERIES["chronological_split"](spark, odd)
    )
    monkeypatch.setattr(ordering, "MAX_BROADCAST_GROUPS", 0)
    df = QUERIES["chronological_split"](spark, odd)
    assert "BroadcastExchange" not in get_executed_plan(df)
    assert_same_rows(df, run_sql(get_reference_sql("chronological_split"), odd))


def test_unknown_query_raises_value_error(spark, odd):
    with pytest.raises(ValueError, match="cumulative_moving_average"):
        run_query(spark, name="nothing", data_dir=odd)
