"""Check reports against hand-computed results on small inputs with ties, nulls and boundaries."""

from math import inf, nan, sqrt

import pytest

from tests import builders as make
from tests import odd_market
from tests.builders import day, make_raw_bar, make_history_rows, key, quote, tuples
from tickerflow.queries import streams
from tickerflow.queries.catalog import QUERIES


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns selected columns."""

    def run_query(name: str, columns: str = "", **tables: list[dict]) -> list:
        result_df = QUERIES[name](spark, odd_market.write(tmp_path, tables))
        return [
            pytest.approx(row, abs=1e-7, nan_ok=True)
            for row in tuples(result_df, *columns.split())
        ]

    return run_query


def closes(**series: list) -> list[dict]:
    return make_history_rows(
        {
            ticker: [(1.0, close) for close in prices]
            for ticker, prices in series.items()
        }
    )


def forecast(
    forecast_id: int, day_offset: int, prediction: float, issued: float = 0
) -> dict:
    key_fields = {
        "forecast_id": forecast_id,
        "ticker": "AAA",
        "date_numeric": key(day_offset),
    }
    return key_fields | {
        "prediction": prediction,
        "issued_at": make.make_timestamp(issued),
    }


def test_split_adjustment_applies_only_later_splits_once_per_day(report):
    splits = [(1, 3.0), (1, 2.0), (1, 0.0), (2, 5.0), (3, nan)]
    assert report(
        "split_adjust_history",
        "row_id factor open close",
        price_history=make_history_rows(
            {"AAA": [(100.0, nan), (50.0, None), (10.0, 9.0)]}
        ),
        day_quotes=[
            quote(n, day_offset, 1.0, stock_splits=ratio)
            for n, (day_offset, ratio) in enumerate(splits)
        ],
    ) == [(0, 10, 10, nan), (1, 5, 10, None), (2, 1, 10, 9)]


def test_reload_diff_treats_nan_as_equal_to_nan_but_not_null(report):
    defaults = {
        "open": 9.5,
        "high": 99.0,
        "low": 1.0,
        "num_of_trans": 7,
        "trading_volume": 1e3,
    }
    bars = [
        make_raw_bar(0, 1, 8.0),
        make_raw_bar(1, 1, nan),
        make_raw_bar(2, 2, nan, o=2.0),
    ]
    assert report(
        "history_reload_diff",
        price_history=[row | defaults for row in closes(AAA=[5.0, nan, None])],
        raw_bars=[*bars, make_raw_bar(3, 3, 6.0)],
    ) == [
        ("AAA", key(0), "removed", None, 5, None),
        ("AAA", key(2), "changed", "open,close", None, nan),
        ("AAA", key(3), "added", None, None, 6),
    ]


def test_reverting_to_earlier_values_creates_new_version(report):
    bars = [
        make_raw_bar(bar_id, 0, close)
        for bar_id, close in enumerate([5.0, 5.0, nan, nan, 5.0])
    ]
    actual = report(
        "bar_version_history", "version c from_bar_id arrivals", raw_bars=bars + bars
    )
    assert actual == [(1, 5, 0, 2), (2, nan, 2, 2), (3, 5, 4, 1)]


def test_bar_is_late_from_day_eight_and_can_fail_multiple_checks(report):
    bars = [
        make_raw_bar(0, 0, 0.0, received_at=make.make_timestamp(7.99)),
        make_raw_bar(1, 0, inf, received_at=make.make_timestamp(8)),
        make_raw_bar(2, 0, 99.0, t=None, received_at=make.make_timestamp(50)),
    ]
    assert report("bar_quality_report", raw_bars=bars + bars[:1]) == [
        ("AAA", 4, 3, *[1] * 6)
    ]


def test_weekends_are_gaps_only_for_crypto(report):
    # Day 2 is a Friday, day 5 a Monday and day 7 a Wednesday.
    asset_classes = {"COIN": "crypto", "STOCK": None, "UNQUOTED": "stock"}
    assert report(
        "series_gaps",
        watchlist=[
            {"ticker": t, "asset_class": c, "as_of": day(7)}
            for t, c in asset_classes.items()
        ],
        raw_bars=[
            make_raw_bar(n + len(t), n, None, t)
            for t in ("COIN", "STOCK")
            for n in (2, 5, 20)
        ],
    ) == [
        ("COIN", day(2), day(5), 2),
        ("COIN", day(5), day(7), 1),
        ("STOCK", day(5), day(7), 1),
    ]


def test_reconciliation_joins_latest_quote_and_bar_per_day(report):
    assert report(
        "quote_bar_reconciliation",
        "date close_diff open_diff status",
        day_quotes=[
            quote(0, 0, 1.0),
            quote(1, 0, 19.0),
            quote(2, 1, 19.0),
            quote(3, 2, nan),
        ],
        raw_bars=[
            make_raw_bar(0, 0, 3.0),
            make_raw_bar(1, 0, 20.0),
            make_raw_bar(2, 1, 0.0),
        ],
    ) == [
        (day(0), -0.05, 1, "compared"),
        (day(1), None, 1, "unusable"),
        (day(2), None, None, "no_bar"),
    ]


def test_rolling_averages_use_row_or_calendar_day_windows(report):
    history = closes(
        AAA=[float(close) for close in range(1, 21)] + [None] * 10 + [31.0]
    )
    actual = report(
        "rolling_moving_averages", "close ma_20 ma_50 ma_30_days", price_history=history
    )
    assert actual[18:] == [
        (19, None, None, 10),
        (20, 10.5, None, 10.5),
        (31, 12, None, 12),
    ]


def test_crossovers_skip_days_when_close_equals_average(report):
    history = closes(AAA=[4.0, 8, 6, 2, 0, 10], FLAT=[3.0] * 3)
    assert report("average_crossovers", price_history=history) == [
        ("AAA", key(3), "down", 2, 5, None),
        ("AAA", key(5), "up", 10, 6, key(3)),
    ]


def test_market_breadth_counts_only_tickers_with_data_that_day(report):
    history = closes(UP=[1.0, 2.0], DOWN=[2.0, 1.0], FLAT=[0.1, 0.1], GONE=[1.0, nan])
    expected = [(key(0), 4, 0, 0, 0), (key(1), 3, 1, 1, 1 / 3)]
    assert report("market_breadth", price_history=history) == expected


def test_monthly_bars_aggregate_only_complete_deduplicated_bars(report):
    # Day 8 is August 31.
    bars = [
        make_raw_bar(0, 6, 4.0),
        make_raw_bar(1, 6, nan),
        make_raw_bar(2, 7, 5.0, o=3.0, v=inf),
    ]
    bars += [make_raw_bar(3, 8, 6.0, h=120.0), make_raw_bar(4, 9, 7.0, n=None, v=None)]
    assert report("monthly_bars", raw_bars=bars + bars) == [
        ("AAA", 202308, 2, 3, 120, 1, 6, 14, 1000),
        ("AAA", 202309, 1, 9.5, 99, 1, 7, 0, 0),
    ]


def test_returns_span_gaps_and_single_day_volatility_is_null(report):
    history = closes(AAA=[10.0, None, 20.0, 5.0], ONE=[3.0, -1.0])
    expected = [("AAA", 3, -0.5, 0.875, 0.75), ("ONE", 1, 0, None, 0)]
    assert report("return_risk_summary", price_history=history) == expected


def test_top_movers_break_ties_by_ticker_and_keep_top_ten(report):
    series = dict.fromkeys("aBCDEFGHIJK", [(2.0, 3.0)]) | {
        "Y": [(2.0, 2.0)],
        "Z": [(2.0, 1.0)],
    }
    gains = [("gain", rank, ticker, 0.5) for rank, ticker in enumerate("BCDEFGHIJK", 1)]
    actual = report(
        "daily_top_movers",
        "side rank ticker move",
        price_history=make_history_rows(series),
    )
    assert actual == [*gains, ("loss", 1, "Z", -0.5)]


TRADING_TABLES = {
    "raw_bars": [
        make_raw_bar(n, n, close, o=10.0)
        for n, close in enumerate([12.0, 11.0, 9.0, nan])
    ],
    "forecast_log": [
        forecast(0, 0, 11.0),
        forecast(1, 0, nan),
        forecast(2, 1, 9.0, issued=1.99),
        forecast(3, 1, 14.0, issued=2),
        forecast(4, 2, 10.0),
        forecast(5, 3, 10.0),
        forecast(6, 9, 10.0),
    ],
}


def test_accuracy_uses_latest_finite_forecast_even_if_late(report):
    assert report("forecast_accuracy", **TRADING_TABLES) == [
        ("AAA", 202308, 4, 3, 1, 5 / 3, sqrt(11 / 3)),
        ("AAA", 202309, 1, 0, None, None, None),
    ]


def test_trade_returns_and_skill_exclude_late_forecasts(report):
    assert report("forecast_trade_returns", **TRADING_TABLES) == [
        ("AAA", 1, 1, 1, 1, 0.1, 0.2)
    ]
    assert report("forecast_skill", **TRADING_TABLES) == [
        ("AAA", 3, sqrt(2), sqrt(2), 0)
    ]


def test_linear_baseline_requires_ten_train_rows_and_two_varying_features(report):
    opens = [3.0, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9]
    prices = [
        (price, 1 + 2 * price + 3 * (index >= 10)) for index, price in enumerate(opens)
    ]
    history = make_history_rows(
        {"AAA": prices, "FLAT": [(1.0, 2.0)] * 15, "SHORT": prices[:14]}
    )
    expected = [("AAA", 10, 0, 2, 0, 3), ("FLAT", 10, None, None, None, None)]
    assert report("linear_close_baseline", price_history=history) == expected


def test_feature_drift_treats_train_range_as_inclusive(report):
    prices = [(1.0, 1.0), (3.0, 3.0), (3.0, 0.0), (7.0, 4.0)]
    history = make_history_rows(
        {"AAA": prices, "FLAT": [(1.0, 1.0)] * 2, "ONE": prices[:1]}
    )
    expected = [("AAA", 3, 0.5, 1, 0.5), ("FLAT", None, 0, 0, 0)]
    assert report("feature_drift", price_history=history) == expected


def test_spike_detection_flags_isolated_outliers_but_not_level_shifts(report):
    history = closes(AAA=[10.0, 15, 10, 16, 10, 10, 5, 5, 0, 5])
    actual = report("history_price_spikes", "date_numeric close", price_history=history)
    assert actual == [(key(3), 16), (key(8), 0)]


def test_topic_feed_reconciliation_compares_latest_closes(report):
    payloads = [[make.bar(0, 1), make.bar(1, 2), make.bar(2, 3)], [make.bar(0, 5)]]
    assert report(
        "topic_feed_reconciliation",
        bar_messages=[
            make.message(offset, bars) for offset, bars in enumerate(payloads)
        ],
        raw_bars=[
            make_raw_bar(0, 0, 5.0),
            make_raw_bar(1, 1, None),
            make_raw_bar(2, 3, 4.0),
        ],
    ) == [("AAA", 1, 1, 1, 1, key(1))]


def test_missed_revisions_match_those_dropped_by_stream(spark, report, tmp_path):
    initial_bars = [make.bar(day_offset, 1) for day_offset in (0, 1, 10, 33, 40)]
    # Corrections that are 40, 30 and 7 days late, a new close 8 days late, and an exact duplicate.
    late_bars = [make.bar(day_offset, 2) for day_offset in (0, 10, 33, 32)] + [
        make.bar(1, 1)
    ]
    messages = [
        make.message(0, initial_bars),
        make.message(1, late_bars),
        make.message(1, late_bars),
    ]
    actual = report(
        "retention_tradeoff", "retention_days revisions missed", bar_messages=messages
    )
    assert actual == [(1, 4, 4), (7, 4, 3), (30, 4, 1), (90, 4, 0), (365, 4, 0)]
    for retention_days, missed in ((7, 3), (30, 1)):
        averages_df = streams.stream_moving_average_retention(
            spark, str(tmp_path), retention_days
        )
        assert averages_df.filter("close = 2").count() == 4 - missed


def test_input_replay_uses_bars_received_as_of_forecast_issue_time(report):
    arrivals = [(1, 0, 1e14, 1), (5, 0, 0.1, 3), (3, 0, 7.0, 4), (2, 1, nan, 2)]
    assert report(
        "forecast_input_replay",
        "forecast_id known_days last_date cma revised_days",
        raw_bars=[
            make_raw_bar(*bar, received_at=make.make_timestamp(received))
            for *bar, received in arrivals
        ]
        * 2,
        forecast_log=[
            forecast(n, 0, nan, issued) for n, issued in enumerate([0.5, 1, 2, 9])
        ]
        * 2,
    ) == [
        (0, 0, None, None, 0),
        (1, 1, day(0), 1e14, 1),
        (2, 2, day(1), 1e14, 1),
        (3, 2, day(1), 0.1, 0),
    ]
