"""Tests for batch job outputs, including after interruptions and reruns."""

import io
import json
import urllib.error
from pathlib import Path
from unittest.mock import patch

import pytest

from tests import builders as make
from tests.builders import make_dataframe, tuples
from tests.compare import assert_same_rows
from tickerflow import cli, schemas
from tickerflow.plans import (
    fetch,
    maintenance,
    moving_average,
    publishing,
)
from tickerflow.plans.inputs import iter_ticker_batches
from tickerflow.queries import averages, messaging
from tickerflow.queries.common import create_working_copy
from tickerflow.sources.database import embedded_database
from tickerflow.sources.providers import SavedProvider, WebProvider
from tickerflow.sources.tables import (
    dataset_path,
    overwrite_table,
    read_dataset,
    read_table,
)
from tickerflow.sources.topics import FolderTopic


class Stopped(Exception):
    """Raised to simulate a job failing mid-run."""


@pytest.fixture
def stop_before(monkeypatch):
    """Provide a function that makes a module's next write to a given location fail."""

    def inject_failure(module, location):
        def write_or_fail(rows, target):
            if target == location:
                monkeypatch.undo()
                raise Stopped
            return overwrite_table(rows, target)

        monkeypatch.setattr(module, "overwrite_table", write_or_fail)

    return inject_failure


@pytest.fixture
def load(odd, tmp_path) -> dict[str, str]:
    return {
        "watchlist": dataset_path(odd, "watchlist"),
        "responses": dataset_path(odd, "bar_responses"),
        "quotes": dataset_path(odd, "day_quotes"),
        "history": f"{tmp_path}/history",
        "predictions": f"{tmp_path}/predictions",
    }


def test_cli_runs_load_and_forecast_against_database(spark, load, tmp_path):
    database = embedded_database(spark, "tests")
    options = load | {
        "history": "db:prices",
        "predictions": "db:forecasts",
        "run-id": "1",
    }
    options |= {
        "database-url": database.url,
        "output": str(tmp_path),
        "epochs": "2",
        "seed": "7",
    }
    options |= {
        "scaling": "per_split",
        "state": "carry",
        "result": f"{tmp_path}/report",
    }
    cli.main(
        ["load-and-forecast", *(f"--{name}={value}" for name, value in options.items())]
    )
    stored_df = read_table(spark, database.table("forecasts"))
    assert stored_df.filter("prediction IS NOT NULL").count() == 6
    assert_same_rows(
        stored_df, read_table(spark, options["result"]).select(stored_df.columns)
    )


def test_every_job_has_a_command(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--retention-days" in capsys.readouterr().out


def test_advancing_as_of_date_preserves_watchlist_tickers(spark, tmp_path):
    command = ["watch-tickers", f"--watchlist={tmp_path}"]
    cli.main([*command, "--as-of=2023-08-23", "--tickers", "AAA", "X:BBBUSD", "AAA"])
    cli.main([*command, "--as-of=2023-08-24", "--tickers", "AAA", "--horizon-days=3"])
    cli.main([*command, "--as-of=2023-08-25"])
    assert tuples(read_table(spark, str(tmp_path))) == [
        ("AAA", "stock", make.day(2), 3),
        ("X:BBBUSD", "crypto", make.day(2), 1),
    ]


def test_http_errors_are_recorded_and_can_be_retried(spark, odd, tmp_path):
    class StubProvider(WebProvider):
        """Offline provider that responds with the HTTP status at the end of its fake URL."""

        def fetch(self, request):
            status = int(self.address[-3:])
            body = io.BytesIO(b'{"results":[]}')
            http_error = urllib.error.HTTPError(
                request, status, "", {}, io.BytesIO(b"no")
            )
            with patch(
                "urllib.request.urlopen",
                side_effect=[body if status == 200 else http_error],
            ):
                return super().fetch(request)

    def fetch_outcomes(status: int, **options) -> set[tuple]:
        provider = StubProvider(f"https://bars.example/{status}", connections=1)
        responses_df = fetch.fetch_daily_bars(
            spark, **tables, provider=provider, **options
        )
        return set(tuples(responses_df, "outcome", "http_status"))

    tables = {"watchlist": dataset_path(odd, "watchlist"), "responses": str(tmp_path)}
    with pytest.raises(fetch.AccessRefused, match="403"):
        fetch_outcomes(403)
    assert set(tuples(read_table(spark, str(tmp_path)), "outcome", "body")) == {
        ("error", "no")
    }
    assert fetch_outcomes(404) == fetch_outcomes(200) == {("error", 404)}
    assert fetch_outcomes(200, retry_errors=True) == {("ok", 200)}


def test_refetch_preserves_malformed_bodies_and_skips_repaired_responses(
    spark, tmp_path
):
    rows = [
        make.make_response(index, body)
        for index, body in enumerate(["{", None, [], "<p>"])
    ]
    saved_path = f"{tmp_path}/saved"
    landing_path = f"{tmp_path}/landed"
    for location in (saved_path, landing_path):
        overwrite_table(make_dataframe(spark, schemas.BAR_RESPONSES, rows), location)
    options = {
        "provider": SavedProvider(saved_path),
        "quarantine": str(tmp_path),
        "max_retries": 2,
    }
    for _ in range(2):
        report_df = fetch.refetch_broken_responses(
            spark, responses=landing_path, **options
        )
    assert tuples(
        report_df, "response_id", "first_status", "retries", "source_id", "status"
    ) == [
        (0, "not_object", 2, 2, "empty"),
        (1, "no_body", 1, 2, "empty"),
        (2, "empty", 0, None, "empty"),
        (3, "not_object", 2, None, "not_object"),
    ]
    attempts_df = read_table(spark, f"{tmp_path}/attempts").filter("response_id = 0")
    assert tuples(attempts_df, "attempt", "body") == [(0, "{"), (1, None), (2, None)]
    assert tuples(read_table(spark, f"{tmp_path}/unrepaired"), "response_id") == [(3,)]


def test_failed_audit_raises_and_preserves_existing_rows(spark, odd, load, tmp_path):
    def publish() -> publishing.Publication:
        with pytest.raises(publishing.AuditFailed) as exc_info:
            publishing.publish_audited_history(
                spark, **load, quarantine=f"{tmp_path}/aside"
            )
        return exc_info.value.publication

    load["audits"] = load.pop("predictions")
    existing = {
        "AAA": [(1.0, 1.0)] * 150,
        "NO PRICES": [(2.0, 2.0)],
        "UNWATCHED": [(3.0, 3.0)],
    }
    overwrite_table(make.history(spark, existing), load["history"])
    first_run, second_run = publish(), publish()
    failed_audits = tuples(first_run.audits.filter("audit <> 'passed'"))
    assert failed_audits == [("AAA", "lost_days"), ("NO PRICES", "no_bars")]
    row_counts = dict(
        tuples(spark.read.parquet(first_run.folder).groupBy("ticker").count())
    )
    assert (row_counts["AAA"], row_counts["NO PRICES"], len(row_counts)) == (150, 1, 6)
    assert_same_rows(
        spark.read.parquet(second_run.folder), spark.read.parquet(first_run.folder)
    )


def test_ticker_batches_read_disjoint_files(spark):
    batches = list(
        iter_ticker_batches(spark.range(100).selectExpr("string(id % 20) AS ticker"), 3)
    )
    input_files = [path for batch in batches for path in batch.inputFiles()]
    assert len(input_files) == len(set(input_files))
    assert sum(batch.count() for batch in batches) == 100


def test_moving_average_is_idempotent_on_same_topic(spark, load, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", "bars")
    options = {name: load[name] for name in ("watchlist", "responses")}
    options |= {
        "topic": topic,
        "output": f"{tmp_path}/out",
        "quarantine": f"{tmp_path}/aside",
    }
    first_run_df = moving_average.moving_average(spark, **options)
    message_count = topic.read(spark).count()
    assert_same_rows(moving_average.moving_average(spark, **options), first_run_df)
    assert topic.read(spark).count() == message_count
    assert set(tuples(read_table(spark, f"{tmp_path}/aside/messages"), "reason")) == {
        ("bad_bar",)
    }
    assert ("not_object",) in tuples(
        read_table(spark, f"{tmp_path}/aside/responses"), "reason"
    )


def test_published_messages_match_latest_valid_bars(spark, data_dir):
    def is_finite(value) -> bool:
        return value is not None and value - value == 0

    latest_bars = {}
    for row in read_dataset(spark, data_dir, "raw_bars").orderBy("bar_id").collect():
        if is_finite(row.t) and is_finite(row.c):
            bar = {
                name: row[name] for name in schemas.BAR_FIELDS if is_finite(row[name])
            }
            latest_bars.setdefault(row.ticker, {})[row.t // 86_400_000] = bar
    published = messaging.publish_bar_messages(spark, data_dir).collect()
    assert sorted(row.ticker for row in published) == sorted(latest_bars)
    for row in published:
        bars = [bar for _, bar in sorted(latest_bars[row.ticker].items())]
        assert json.loads(row.payload) == bars
        assert row[1:4] == (len(bars), bars[0]["t"], bars[-1]["t"])


def test_dead_letters_preserve_raw_bytes(spark, odd, tmp_path):
    topic = FolderTopic(dataset_path(odd, "bar_messages"), "bars")
    dead_letters_df = moving_average.collect_dead_letters(
        spark, topic=topic, output=str(tmp_path)
    )
    columns = [*schemas.MESSAGE_KEY, "msg_key", "msg_value"]
    assert (
        set()
        < set(tuples(dead_letters_df, *columns))
        < set(tuples(topic.read(spark), *columns))
    )


def test_history_merge_and_prediction_fill_are_idempotent(spark, odd):
    merge_args = {"history": create_working_copy(spark, odd, "price_history")}
    merge_args |= {"bars": dataset_path(odd, "raw_bars")}
    assert_same_rows(
        *(
            maintenance.merge_into_history(spark, **merge_args).drop("action")
            for _ in "12"
        )
    )
    fill_args = {"predictions": create_working_copy(spark, odd, "prediction_days")}
    fill_args |= {"forecasts": dataset_path(odd, "forecast_log")}
    assert_same_rows(*(maintenance.fill_predictions(spark, **fill_args) for _ in "12"))


def test_backfill_clears_months_without_bars_and_preserves_out_of_range_partitions(
    spark, tmp_path
):
    paths = {name: f"{tmp_path}/{name}" for name in ("history", "bars")}
    unpartitioned_path = f"{tmp_path}/flat"
    overwrite_table(make.history(spark, {"AAA": [(1.0, 1.0)] * 75}), unpartitioned_path)
    raw_bars = [
        make.make_raw_bar(day_offset, day_offset, 5.0) for day_offset in (8, 9, 70)
    ]
    overwrite_table(make_dataframe(spark, schemas.RAW_BARS, raw_bars), paths["bars"])
    initial_df = maintenance.store_by_month(
        spark, history=unpartitioned_path, output=paths["history"]
    )
    for _ in range(2):
        backfilled_df = maintenance.backfill_months(
            spark, **paths, first_month=202309, last_month=202310
        )
        counts = tuples(backfilled_df.groupBy("month", "close").count())
        assert counts == [(202308, 1.0, 9), (202309, 5.0, 1), (202311, 1.0, 5)]
    new_files = set(backfilled_df.inputFiles()) - set(initial_df.inputFiles())
    assert {Path(file).parent.name for file in new_files} == {"month=202309"}


def test_out_of_order_average_upserts_match_full_recompute(spark, odd, tmp_path):
    bars_df = read_dataset(spark, odd, "raw_bars")
    for batch_filter in (
        "bar_id BETWEEN 500 AND 999",
        "bar_id >= 1000",
        "bar_id < 500",
    ):
        maintenance.upsert_averages(bars_df.filter(batch_filter), str(tmp_path))
    assert maintenance.upsert_averages(bars_df, str(tmp_path)).isEmpty()
    expected_df = averages.cumulative_moving_average(spark, odd)
    assert_same_rows(
        read_table(spark, str(tmp_path)).select(expected_df.columns), expected_df
    )
