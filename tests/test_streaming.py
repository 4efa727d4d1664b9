"""Tests for streaming jobs with late, duplicate and out-of-order input, and across restarts."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, ntile, size, udf

from tests import builders as make
from tests.builders import make_dataframe, tuples
from tests.compare import assert_same_rows, run_sql
from tickerflow import cli, schemas
from tickerflow.queries import sql, streams
from tickerflow.queries.common import DEFAULT_TICKER
from tickerflow.sources import topics
from tickerflow.sources.parquet import ParquetTable
from tickerflow.sources.tables import dataset_path, read_dataset, read_table
from tickerflow.sources.topics import FolderTopic, stream_folder
from tickerflow.streaming import averages, forecasts, history, retention, topic
from tickerflow.streaming.replay import ReplayLog, replay
from tickerflow.streaming.runner import Sink, run_streams


def crashing(sink: Sink) -> Sink:
    """Wrap a sink to fail at the worst point: after writing a batch, before checkpointing it."""

    def handle_and_crash(batch_df):
        sink.handle(batch_df)
        raise RuntimeError("made-up crash")

    return sink._replace(handle=handle_and_crash)


def run_with_crash_and_restart(
    spark, base_dir: Path, job, *input_batches: list
) -> None:
    """Run a job on each input's first batch, crash it on the second, and restart it."""
    inputs = {
        f"{base_dir}/input{i}": batches for i, batches in enumerate(input_batches)
    }

    def append_batch(batch_index: int) -> None:
        for path, batches in inputs.items():
            batches[batch_index].write.mode("append").parquet(path)

    def build_sinks() -> list[Sink]:
        return job(
            *(
                stream_folder(spark, path, batches[0].schema)
                for path, batches in inputs.items()
            )
        )

    append_batch(0)
    run_streams(build_sinks(), f"{base_dir}/checkpoint")
    append_batch(1)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_streams(
            list(map(crashing, build_sinks())),
            f"{base_dir}/checkpoint",
            interval="1 second",
        )
    run_streams(build_sinks(), f"{base_dir}/checkpoint")


def split_into_overlapping_batches(df) -> list:
    key_hash = F.hash(df.columns[0])
    return [df.filter(key_hash > -(2**29)), df.filter(key_hash < 2**29)]


ORDER_INDEPENDENT_JOBS = {
    "daily close": (
        partial(topic.stream_daily_close, default_ticker=DEFAULT_TICKER),
        ["bar_messages"],
        ["dead_letters"],
        streams.STREAM_DAILY_CLOSE_SQL,
    ),
    "moving average": (
        partial(averages.stream_moving_average, default_ticker=DEFAULT_TICKER),
        ["bar_messages"],
        [],
        streams.STREAM_MOVING_AVERAGE_SQL,
    ),
    "activity": (
        topic.stream_topic_activity,
        ["bar_messages"],
        [],
        streams.STREAM_TOPIC_ACTIVITY_SQL,
    ),
    "history": (
        history.stream_history,
        ["raw_bars", "day_quotes"],
        ["quarantine"],
        streams.STREAM_HISTORY_UPSERT_SQL,
    ),
    "outcomes": (
        forecasts.stream_forecast_outcomes,
        ["forecast_log", "raw_bars"],
        ["closes"],
        streams.STREAM_FORECAST_OUTCOMES_SQL,
    ),
}

REJECTED_ROWS_SQL = {
    "dead_letters": f"WITH {sql.MESSAGES} SELECT msg_offset, msg_key, msg_value FROM messages "
    f"WHERE ticker IS NULL OR ({sql.IS_CONSUMABLE}) IS NOT TRUE",
    "quarantine": f"WITH {sql.QUOTES} SELECT 'bar' AS source, bar_id AS source_id FROM raw_bars "
    "WHERE t IS NULL "
    "UNION SELECT 'quote', quote_id FROM day_quotes ANTI JOIN quotes USING (quote_id)",
    "closes": f"WITH {sql.LATEST_BARS} SELECT bar_id, close FROM winners",
}


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_tables_are_unaffected_by_reordering_duplicates_and_crash(
    spark, odd, tmp_path, name
):
    job, inputs, side_tables, expected_sql = ORDER_INDEPENDENT_JOBS[name]
    tables = {table: f"{tmp_path}/{table}" for table in ("output", *side_tables)}
    batches = [
        split_into_overlapping_batches(read_dataset(spark, odd, table))
        for table in inputs
    ]
    run_with_crash_and_restart(spark, tmp_path, partial(job, **tables), *batches)
    for table, path in tables.items():
        expected = run_sql(REJECTED_ROWS_SQL.get(table, expected_sql), odd)
        assert_same_rows(
            read_table(spark, path).select(expected.column_names), expected
        )


def test_quote_forecast_recovers_from_crash(spark, odd, tmp_path):
    tables = {
        "models": dataset_path(odd, "close_models"),
        "output": f"{tmp_path}/output",
    }
    batches = split_into_overlapping_batches(read_dataset(spark, odd, "day_quotes"))
    run_with_crash_and_restart(
        spark, tmp_path, partial(forecasts.stream_quote_forecast, **tables), batches
    )
    expected = run_sql(streams.STREAM_QUOTE_FORECAST_SQL, odd)
    assert_same_rows(read_table(spark, tables["output"]), expected)


def test_retention_does_not_double_count_frozen_days(spark, odd, tmp_path):
    tables = {name: f"{tmp_path}/{name}" for name in ("output", "memory")}
    job = partial(
        retention.stream_retained_average, **tables, default_ticker=DEFAULT_TICKER
    )
    messages = read_dataset(spark, odd, "bar_messages")
    msg_time = col("msg_time")
    batches = [
        messages.filter(msg_time < make.make_timestamp(0.1)),
        messages.filter(msg_time > make.make_timestamp(0.02)),
    ]
    run_with_crash_and_restart(spark, tmp_path, job, batches)
    expected = run_sql(streams.STREAM_MOVING_AVERAGE_RETENTION_SQL, odd)
    assert_same_rows(read_table(spark, tables["output"]), expected)


def test_online_training_processes_each_bar_once(spark, odd, tmp_path):
    tables = {
        "models": dataset_path(odd, "close_models"),
        "output": f"{tmp_path}/output",
    }
    bars = read_dataset(spark, odd, "raw_bars")
    batches = [bars.filter("bar_id < 200"), bars.filter("bar_id > 100")]
    run_with_crash_and_restart(
        spark, tmp_path, partial(forecasts.stream_online_training, **tables), batches
    )
    trained_df = read_table(spark, tables["output"], forecasts.LEARNING_MODELS)
    uninterrupted_df = streams.stream_online_training(spark, odd)
    assert_same_rows(
        forecasts.compute_online_errors(trained_df), uninterrupted_df, tolerance=0
    )


def stream_in_reverse_order(spark, df, arrival_col: str, path: str):
    """Write the rows in three chunks in reverse arrival order, and return a stream over them."""
    bucketed_df = df.withColumn(
        "third", ntile(3).over(Window.orderBy(desc(arrival_col)))
    )
    for bucket in (1, 2, 3):
        bucketed_df.filter(col("third") == bucket).drop("third").write.mode(
            "append"
        ).parquet(path)
    return stream_folder(spark, path, df.schema)


def test_backlog_is_ordered_regardless_of_trigger_size(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "BYTES_PER_TRIGGER", 1)
    bars, messages = (
        stream_in_reverse_order(
            spark, read_dataset(spark, odd, name), arrival_col, f"{tmp_path}/{name}"
        )
        for name, arrival_col in (("raw_bars", "bar_id"), ("bar_messages", "msg_time"))
    )
    tables = {name: f"{tmp_path}/{name}" for name in ("output", "memory")}
    models_path = dataset_path(odd, "close_models")
    trained_path = f"{tmp_path}/learned"
    sinks = retention.stream_retained_average(
        messages, **tables, default_ticker=DEFAULT_TICKER
    )
    sinks += forecasts.stream_online_training(
        bars, models=models_path, output=trained_path
    )
    run_streams(sinks, f"{tmp_path}/checkpoint")
    expected = run_sql(streams.STREAM_MOVING_AVERAGE_RETENTION_SQL, odd)
    assert_same_rows(read_table(spark, tables["output"]), expected)
    errors = forecasts.compute_online_errors(
        read_table(spark, trained_path, forecasts.LEARNING_MODELS)
    )
    assert_same_rows(errors, streams.stream_online_training(spark, odd), tolerance=0)


def test_quarantines_late_bars_but_not_redeliveries(spark, odd, tmp_path):
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("bars", "output", "checkpoint")
    ]
    for ids in ([1, 3], [1, 2, 4]):
        bars = [make.make_raw_bar(bar_id, 170, 10.0, "TWO") for bar_id in ids]
        make_dataframe(spark, schemas.RAW_BARS, bars).write.mode("append").parquet(
            f"{tmp_path}/bars"
        )
        cli.main(
            [
                "stream-online-training",
                "--models",
                dataset_path(odd, "close_models"),
                *path_args,
            ]
        )
    assert tuples(
        read_table(spark, f"{tmp_path}/output-quarantine/late"), "bar_id"
    ) == [(2,)]
    trained_df = read_table(spark, f"{tmp_path}/output", forecasts.LEARNING_MODELS)
    assert tuples(forecasts.compute_online_errors(trained_df), "updates") == [(3,)]


def test_each_response_is_published_exactly_once(spark, odd, tmp_path):
    target = FolderTopic(f"{tmp_path}/topic", "bars")
    job = partial(
        topic.stream_publish_responses, topic=target, quarantine=f"{tmp_path}/aside"
    )
    responses = read_dataset(spark, odd, "bar_responses")
    run_with_crash_and_restart(
        spark, tmp_path, job, split_into_overlapping_batches(responses)
    )
    published = tuples(target.read_with_ids(spark), "message_id")
    assert published == tuples(
        streams.stream_publish_responses(spark, odd), "response_id"
    )
    quarantined = tuples(read_table(spark, f"{tmp_path}/aside"), "response_id")
    assert sorted(published + quarantined) == tuples(responses, "response_id")


def test_published_payload_matches_response_results_array(spark, data_dir):
    valid_sql = f"WITH {sql.RESPONSES} SELECT * FROM responses WHERE {sql.IS_CONSUMABLE} ORDER BY 1"
    expected = [
        (
            row["response_id"],
            row["ticker"],
            len(row["bars"]),
            json.loads(row["body"])["results"],
        )
        for row in run_sql(valid_sql, data_dir).to_pylist()
    ]
    published = tuples(streams.stream_publish_responses(spark, data_dir))
    assert [(*row[:3], json.loads(row[3])) for row in published] == expected


class StreamingAverageHarness:
    """Sends messages to a topic and runs a streaming average command on the new input."""

    def __init__(self, spark, base_dir: Path, *command: str):
        self.spark = spark
        self.folder = base_dir
        self.command = command
        self.table = ParquetTable(spark, f"{base_dir}/output")

    def send(self, *messages: dict) -> list[tuple]:
        """Publish the messages, run the job, and return the rows it upserted."""
        df = make_dataframe(self.spark, schemas.BAR_MESSAGES, list(messages))
        df.write.mode("append").parquet(f"{self.folder}/messages")
        path_args = [
            f"--{name}={self.folder}/{name}"
            for name in ("messages", "output", "checkpoint")
        ]
        cli.main([*self.command, *path_args])
        written_df = self.spark.read.parquet(
            f"{self.table.location}/{self.table.versions()[-1]}"
        )
        return [row[1:] for row in tuples(written_df, "date", "close", "cma")]


def test_correction_rewrites_its_day_and_all_later_days(spark, tmp_path):
    harness = StreamingAverageHarness(spark, tmp_path, "stream-moving-average")
    first = make.message(
        0, [make.bar(0, 10), make.bar(1, 99), make.bar(1, 20), make.bar(2, 60)]
    )
    assert harness.send(first) == [(10, 10), (20, 15), (60, 30)]
    assert harness.send(make.message(1, [{"c": 50, "t": make.day_to_epoch_ms(1)}])) == [
        (50, 30),
        (60, 40),
    ]
    assert harness.send(first, make.message(2, [])) == []


def test_frozen_days_are_evicted_from_state_but_count_toward_average(spark, tmp_path):
    def count_frozen_and_open_days() -> list[tuple]:
        state_df = read_table(spark, f"{tmp_path}/memory")
        return tuples(state_df.select("frozen_count", size("open_days").alias("open")))

    command = (
        "stream-retained-average",
        f"--memory={tmp_path}/memory",
        "--retention-days=2",
    )
    harness = StreamingAverageHarness(spark, tmp_path, *command)
    descending_bars = [make.bar(day, 1) for day in range(9, -1, -1)]
    assert len(harness.send(make.message(0, descending_bars))) == 10
    assert count_frozen_and_open_days() == [(7, 3)]
    late_message = make.message(1, [make.bar(6, 99), make.bar(7, 9)])
    assert harness.send(late_message) == [(9, 2), (1, 17 / 9), (1, 1.8)]
    next_message = make.message(2, [make.bar(day, 1.8) for day in range(10, 400)])
    upserted = harness.send(
        late_message, next_message, make.message(3, [make.bar(9, 99)])
    )
    assert upserted == [pytest.approx((1.8, 1.8))] * 390
    assert count_frozen_and_open_days() == [(397, 3)]


def test_quarantines_out_of_order_bar_for_frozen_day(spark, tmp_path):
    command = (
        "stream-retained-average",
        f"--memory={tmp_path}/memory",
        "--retention-days=2",
    )
    harness = StreamingAverageHarness(
        spark, tmp_path, *command, f"--quarantine={tmp_path}/aside"
    )
    first = make.message(0, [make.bar(0, 2)])
    harness.send(first, make.message(2, [make.bar(9, 2)]))
    late_message = make.message(1, [make.bar(1, 7), make.bar(8, 5)])
    expired_bars = [make.bar(2, 99)]
    assert harness.send(first, late_message, make.message(3, expired_bars)) == [
        (5, 3.5),
        (2, 3),
    ]
    assert tuples(
        read_table(spark, f"{tmp_path}/aside/late"), "msg_offset", "close"
    ) == [(1, 7)]


def test_backlog_is_logged_per_message_with_only_closes_and_timestamps(spark, tmp_path):
    harness = StreamingAverageHarness(
        spark, tmp_path, "stream-retained-average", f"--memory={tmp_path}/memory"
    )
    assert (
        len(harness.send(make.message(0, [make.bar(day, 1) for day in range(50)])))
        == 50
    )
    (logged_row,) = spark.read.parquet(
        f"{tmp_path}/checkpoint/averages-log/rows"
    ).collect()
    assert logged_row.bars[0].asDict() == {"c": 1, "t": make.day_to_epoch_ms(0)}


def process_message_batch(spark, base_dir: Path, *messages: dict) -> None:
    """Run the retained average job on one batch of messages, with two days of retention."""
    df = make_dataframe(spark, schemas.BAR_MESSAGES, list(messages))
    tables = {name: f"{base_dir}/{name}" for name in ("output", "memory")}
    (sink,) = retention.stream_retained_average(
        df, **tables, retention_days=2, default_ticker="KEYLESS"
    )
    sink.handle(sink.rows)


def test_batch_reads_state_once_and_leaks_no_cached_rdds(spark, tmp_path, monkeypatch):
    process_message_batch(spark, tmp_path, make.message(0, [make.bar(0, 1)]))
    rows_read = spark.sparkContext.accumulator(0)
    original_read = ParquetTable.read
    count_rows_udf = udf(lambda _: rows_read.add(1) or True, "boolean")
    monkeypatch.setattr(
        ParquetTable,
        "read",
        lambda table: original_read(table).filter(count_rows_udf("frozen_count")),
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    process_message_batch(spark, tmp_path, make.message(1, [make.bar(1, 3)]))
    assert rows_read.value == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_retention_handles_null_duplicate_and_empty_messages(spark, tmp_path):
    # Synthetic bad input: null time, null key, no bars, infinite close, out-of-range timestamp.
    null_time = make.message(7, [make.bar(0, 2), make.bar(9, 4)], msg_time=None)
    overflow_json = f'[{{"c": 1e999, "t": {make.day_to_epoch_ms(10)}}}, {{"c": 5, "t": {2**62}}}]'.encode()
    too_late = make.message(0, [make.bar(0, 99)])
    process_message_batch(
        spark, tmp_path, null_time, null_time, too_late, make.message(1, overflow_json)
    )
    process_message_batch(spark, tmp_path, make.message(2, []), make.message(3, None))
    same_offset = [make.message(4, [make.bar(11, close)]) for close in (9, 3)]
    process_message_batch(
        spark, tmp_path, *same_offset, make.message(5, [make.bar(0, 6)], ticker=None)
    )
    assert tuples(read_table(spark, f"{tmp_path}/output")) == [
        ("AAA", make.day(0), 2, 2),
        ("AAA", make.day(9), 4, 3),
        ("AAA", make.day(10), None, 3),
        ("AAA", make.day(11), 9, 5),
        ("KEYLESS", make.day(0), 6, 6),
    ]


def test_replay_delivers_every_row_once_in_order(spark, tmp_path):
    batches = []

    def job(stream):
        return [Sink("ids", stream, lambda batch_df: batches.append(tuples(batch_df)))]

    replay(
        job,
        str(tmp_path),
        ReplayLog(spark.range(100).repartition(5), ["id"]),
        batches=4,
    )
    assert len(batches) == 4
    assert sum(batches, []) == [(i,) for i in range(100)]


def test_small_stream_caps_state_partitions_without_changing_session_config(
    spark, tmp_path
):
    spark.range(10).write.parquet(f"{tmp_path}/ids")
    counts = stream_folder(spark, f"{tmp_path}/ids", "id long").groupBy("id").count()
    run_streams([Sink("counts", counts, tuples)], str(tmp_path), max_partitions=2)
    assert (
        spark.read.format("state-metadata")
        .load(f"{tmp_path}/counts")
        .first()
        .numPartitions
        == 2
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert list(tmp_path.glob("counts/state/**/*.changelog"))
