"""Unit tests for the operators, using synthetic data."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests import builders as make
from tests.builders import make_dataframe, tuples
from tickerflow import schemas
from tickerflow.operators import averages, bars, features, history, messages, quality
from tickerflow.operators.evaluation import compute_regression_error
from tickerflow.operators.joins import join_salted, with_group_summary
from tickerflow.operators.ordering import over_ordered_groups


def daily(spark, closes):
    return make.history(spark, {"AAA": [(1.0, close) for close in closes]})


def collect_in_date_order(df, column):
    return [value for _, value in tuples(df, "date_numeric", column)]


def test_last_bar_per_day_keeps_latest_record_including_nulls(spark):
    raw_bars = [
        make.make_raw_bar(1, 0, 10.0, t=make.day_to_epoch_ms(1) - 1),
        make.make_raw_bar(2, 0, None, o=11.0),
        make.make_raw_bar(2, 0, None, o=11.0),
        make.make_raw_bar(3, 0, 99.0, t=None),
    ]
    latest_df = bars.last_bar_per_day(
        make_dataframe(spark, schemas.RAW_BARS, raw_bars), count_versions=True
    )
    assert tuples(latest_df, "date", "open", "close", "versions") == [
        (make.day(0), 11.0, None, 2)
    ]


def test_cumulative_moving_average_skips_non_finite_closes(spark):
    history_df = daily(spark, [None, 10.0, math.nan, 20.0, math.inf, 60.0])
    cma_df = averages.cumulative_moving_average(history_df)
    assert collect_in_date_order(cma_df, "cma") == [None, 10, 10, 15, 15, 30]


@pytest.mark.parametrize("span", [2, 20])
def test_exponential_average_matches_full_recurrence_on_long_series(spark, span):
    closes = [1e200] + [1.0 + i % 7 for i in range(9000)]
    alpha = 2 / (span + 1)
    expected = list(
        accumulate(closes, lambda ema, close: alpha * close + (1 - alpha) * ema)
    )
    ema_df = averages.add_exponential_average(daily(spark, closes), span)
    assert collect_in_date_order(ema_df, "ema") == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize(
    ("rows", "test_rows"), [(502, 151), (1, 1), (2, 1), (10, 3), (11, 4)]
)
def test_split_history_assigns_last_30_percent_to_test_set(spark, rows, test_rows):
    split_df = features.split_history(daily(spark, [1.0] * rows))
    assert (
        collect_in_date_order(split_df, "split")
        == ["train"] * (rows - test_rows) + ["test"] * test_rows
    )


def test_regression_error(spark):
    history_df = make.history(spark, {"AAA": [(1.0, 1.0), (2.0, 2.0), (5.0, 3.0)]})
    metrics_df = compute_regression_error(history_df, [], col("open") - col("close"))
    assert tuples(metrics_df) == [pytest.approx((3, 1.333333, 1.154701))]


def test_bar_message_encode_decode_round_trip(spark):
    valid_bars = [
        make.bar(0, 1 / 3, v=4.5e7, n=2**62),
        make.bar(1, 5e-324, o=None, h=1.7e308),
    ]
    raw_bars = [
        make.make_raw_bar(1, 1, 7.0, "Å/ "),
        make.make_raw_bar(3, 1, 0, "Å/ ", **valid_bars[1] | {"o": math.nan}),
        make.make_raw_bar(4, 0, 0, "Å/ ", **valid_bars[0]),
        make.make_raw_bar(5, 0, math.inf, "Å/ "),
    ]
    encoded = messages.encode_bar_messages(
        make_dataframe(spark, schemas.RAW_BARS, raw_bars)
    ).first()
    message_rows = [make.message(0, encoded.msg_value, msg_key=encoded.msg_key)]
    parsed_df = messages.parse_messages(
        make_dataframe(spark, schemas.BAR_MESSAGES, message_rows)
    )
    decoded_df = messages.decode_bar_messages(messages.filter_valid_messages(parsed_df))
    assert tuples(decoded_df, "pos", "ticker", *schemas.BAR_FIELDS) == [
        (pos, "Å/ ", *bar.values()) for pos, bar in enumerate(valid_bars)
    ]


def test_message_without_key_requires_default_ticker(spark):
    messages_df = make_dataframe(
        spark, schemas.BAR_MESSAGES, [make.message(0, [], ticker=None)]
    )
    assert tuples(messages.parse_messages(messages_df), "ticker", "reason") == [
        (None, "bad_key")
    ]
    assert tuples(messages.parse_messages(messages_df, "AAA"), "ticker", "reason") == [
        ("AAA", None)
    ]


def test_audit_offsets_detects_gaps_near_max_long(spark):
    offsets = [2**63 - delta for delta in (1, 1, 2, 5, 9, 10)]
    message_rows = [make.message(0, None, msg_offset=offset) for offset in offsets]
    audit_df = quality.audit_offsets(
        make_dataframe(spark, schemas.BAR_MESSAGES, message_rows)
    )
    assert tuples(audit_df, "deliveries", "messages", "missing_offsets", "gaps") == [
        (6, 5, 5, 2)
    ]


@pytest.mark.parametrize("limit", [1, 7, 1000])
def test_ordered_group_scan_is_independent_of_block_size(spark, cut_groups, limit):
    cut_groups(limit)
    rng = random.Random(limit)
    rows = sorted(
        (rng.choice("HHHHHab"), rng.choice([1, 1, 1, 2, 5]), row_id)
        for row_id in rng.sample([*range(-50, 200), 2**62, 2**62 + 1], 252)
    )
    input_df = spark.createDataFrame(rows, "name string, day int, id long")
    scanned_df = over_ordered_groups(
        input_df,
        ["name"],
        ["day", "id"],
        lambda df, groups: groups.scan(df, {"days": col("day")}, neighbour=col("id")),
    )
    expected = []
    for name in "Hab":
        group = [row for row in rows if row[0] == name]
        sums, ids = list(accumulate(row[1] for row in group)), [
            None,
            *(r[2] for r in group),
            None,
        ]
        expected += [
            (*row, sums[i], sums[-1], ids[i], ids[i + 2]) for i, row in enumerate(group)
        ]
    assert tuples(scanned_df) == expected


def test_block_size_stays_within_limit_for_skewed_ids(spark, cut_groups):
    cut_groups(1000)
    skewed_id_expr = "if(id = 0, -1e18, id div 30000 * 1e12 + id)::long AS id"
    skewed_df = spark.range(100_000).selectExpr("'HOT' AS name", skewed_id_expr)
    block_sizes_df = over_ordered_groups(
        skewed_df,
        ["name"],
        ["id"],
        lambda df, groups: df.groupBy(groups.partition).count(),
    )
    assert block_sizes_df.agg(F.max("count"), F.sum("count")).first() == (1000, 100_000)


@pytest.mark.parametrize("limit", [4, 1000])
def test_bar_versioning_scales_partitions_with_row_count(
    spark, monkeypatch, cut_groups, limit
):
    monkeypatch.setattr(
        "tickerflow.operators.ordering.ROWS_PER_TASK", 200, raising=False
    )
    cut_groups(limit)
    raw_bars = [
        make.bar(bar_id // 5, float(bar_id), bar_id=bar_id, ticker="AAA")
        for bar_id in range(4000)
    ]
    versions_df = bars.build_bar_versions(
        make_dataframe(spark, schemas.RAW_BARS, raw_bars)
    )
    rows = versions_df.select("from_bar_id", "version", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (bar_id, bar_id % 5 + 1) for bar_id in range(4000)
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 400


def test_salted_joins_distribute_hot_key_without_dropping_rows(
    spark, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(8000).selectExpr(
        "id", "if(id < 7998, 0, nullif(id, 7999)) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (5, "unused")], "key long, name string"
    )
    joined_df = join_salted(skewed_df, lookup_df, ["key"], ["id"], "left")
    assert tuples(joined_df.groupBy("name").count()) == [(None, 2), ("hot", 7998)]
    summary_df = with_group_summary(
        skewed_df, ["key"], ["id"], {"n": count("*")}, col("n") > 1
    )
    assert tuples(summary_df.groupBy("n").count()) == [(7998, 7998)]
    for df in (joined_df, summary_df):
        assert (
            max(n for _, n in df.groupBy(spark_partition_id()).count().collect()) < 2000
        )
