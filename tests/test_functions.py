"""Tests for date, scaling and JSON expressions. The malformed documents are synthetic."""

import json
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.builders import make_dataframe, tuples
from tickerflow.functions import dates, scaling
from tickerflow.functions.payloads import parse_bars
from tickerflow.schemas import BAR_FIELDS


def evaluate_expression(spark, data_type, values, expression) -> list:
    df = make_dataframe(
        spark,
        f"id int, x {data_type}",
        [{"id": i, "x": x} for i, x in enumerate(values)],
    )
    return [row[1] for row in sorted(df.select("id", expression).collect())]


def test_epoch_ms_to_date_uses_utc_day_boundaries(spark):
    days = evaluate_expression(
        spark, "long", [-1, 0, 1693180799999, None], dates.epoch_ms_to_date("x")
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(2023, 8, 27), None]


def test_date_keys_convert_both_ways(spark):
    assert evaluate_expression(
        spark, "string", ["2023-08-28"], dates.date_key("x")
    ) == [20230828]
    assert evaluate_expression(spark, "long", [20240229], dates.key_to_date("x")) == [
        date(2024, 2, 29)
    ]


def test_lookback_from_leap_day_starts_on_february_28(spark):
    start, _ = dates.lookback_bounds("x")
    assert evaluate_expression(spark, "date", [date(2024, 2, 29)], start) == [
        date(2022, 2, 28)
    ]


def test_parse_iso_date_prefix_preserves_local_date(spark):
    inputs = [
        "2024-02-29T00:00:00+09:00",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "0000-01-01",
        "",
    ]
    days = evaluate_expression(
        spark, "string", inputs, dates.parse_iso_date_prefix("x")
    )
    assert days == [date(2024, 2, 29), None, None, None, None, None]


def test_weekdays_between_counts_across_epoch(spark):
    end = date(1970, 1, 14)
    starts = [end - timedelta(days_back) for days_back in range(1, 40)]
    expected = [
        sum(day.weekday() < 5 for day in starts[:index]) for index in range(len(starts))
    ]
    assert (
        evaluate_expression(
            spark, "date", starts, dates.weekdays_between("x", lit(end))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("values", "standardized", "ranged"),
    [
        ([1.0, 2.0, 3.0], [-1.224745, 0, 1.224745], [0, 0.5, 1]),
        ([10.1] * 7, [0] * 7, [0] * 7),
        ([4.0], [0], [0]),
    ],
)
def test_scalers_use_population_stddev_and_map_constants_to_zero(
    spark, values, standardized, ranged
):
    df = make_dataframe(
        spark, "x double", [{"x": value} for value in values]
    ).repartition(3)
    stats = df.agg(
        *scaling.feature_moments("x", "x"), *scaling.target_range("x", "x")
    ).first()
    mean, stddev, x_min, x_max = map(lit, stats)
    scaled = scaling.minmax_scale("x", x_min, x_max)
    result_df = df.select(
        scaling.standardize("x", mean, stddev),
        scaled,
        scaling.inverse_minmax(scaled, x_min, x_max),
    )
    columns = list(zip(*tuples(result_df.toDF("z", "scaled", "back"))))
    expected = standardized, ranged, values
    assert columns == [pytest.approx(column, rel=1e-6, abs=0) for column in expected]


def test_inverse_minmax_does_not_clip(spark):
    unscaled = scaling.inverse_minmax("x", lit(10), lit(60))
    assert evaluate_expression(spark, "double", [1.2], unscaled) == [70]


def test_parse_bars_requires_exactly_one_valid_json_document(spark):
    payloads = [None, "", " ", "[] x", "[]]", "[],[]"]
    payloads += ["[{'c':1}]", '[{"c":NaN}]', '[{"c":01}]', "[1,]"]
    payloads += ['[{"c":1,"t":5}]],"x":[1', '[]],"documents":[[]', "[]]}", '["\\q"]']
    assert evaluate_expression(spark, "string", payloads, parse_bars("x")) == [
        (False, None)
    ] * len(payloads)


def test_parse_bars_rejects_envelope_injection(spark):
    payloads = [
        '{"results":[{"c":1,"t":5}]}],"x":[1',
        '{"results":"[{}]"}',
        '"{\\"results\\":[]}"',
    ]
    expected = [(False, None), (True, None), (True, None)]
    assert (
        evaluate_expression(spark, "string", payloads, parse_bars("x", "results"))
        == expected
    )


def test_parse_bars_uses_last_value_for_duplicate_keys(spark):
    payloads = [
        '[{"c":1,"t":5,"o":"x","z":1,"z":2}]',
        '[{"c":"a\\":","c":1,"t":5,"x":["y", ":"]}]',
        '[{"c":1,"c":"x","t":5}]',
        '["{\\"c\\":1,\\"t\\":5}"]',
    ]
    bars = [
        result.bars[0]
        for result in evaluate_expression(spark, "string", payloads, parse_bars("x"))
    ]
    assert [(bar.c, bar.t) for bar in bars] == [(1, 5), (1, 5), (None, 5), (None, None)]


JSON_VALUES = st.one_of(
    st.integers(-(2**64), 2**64),
    st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from(
        [None, True, "", "12", "NaN", "Infinity", [1], {"c": 1}, 2**63, 2**63 - 1]
    ),
)
JSON_ELEMENTS = (
    st.dictionaries(st.sampled_from([*BAR_FIELDS, "C", "extra"]), JSON_VALUES)
    | JSON_VALUES
)


def typed_fields(element) -> tuple:
    fields = element if isinstance(element, dict) else {}

    def cast_field(name: str):
        value = fields.get(name)
        if name in "nt":
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        return float(value) if type(value) in (int, float) else None

    return tuple(map(cast_field, BAR_FIELDS))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(arrays=st.lists(st.lists(JSON_ELEMENTS, max_size=4), min_size=20, max_size=40))
def test_parse_bars_field_types_match_strict_parser(spark, arrays):
    payloads = [json.dumps({"results": array}, indent=1) for array in arrays]
    results = evaluate_expression(spark, "string", payloads, parse_bars("x", "results"))
    bars = [[tuple(bar or [None] * 7) for bar in result.bars] for result in results]
    assert bars == [list(map(typed_fields, array)) for array in arrays]
