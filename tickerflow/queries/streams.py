"""Queries that replay archived logs through the streaming jobs and return their output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_array_length

from tickerflow.operators.messages import MESSAGE_ORDER
from tickerflow.queries import sql
from tickerflow.queries.common import DEFAULT_TICKER
from tickerflow.sources.tables import dataset_path, read_dataset, read_table
from tickerflow.sources.topics import FolderTopic
from tickerflow.streaming import averages, forecasts, history, retention, topic
from tickerflow.streaming.replay import ReplayLog, replay
from tickerflow.workspace import scratch_folder

_ARRIVAL_ORDER = {
    "bar_messages": MESSAGE_ORDER,
    "bar_responses": ["response_id"],
    "raw_bars": ["bar_id"],
    "day_quotes": ["quote_id"],
    "forecast_log": ["forecast_id"],
}


def stream_publish_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid response once as it arrives, and return the topic's messages."""
    output_topic = FolderTopic(scratch_folder(spark, "topic"), "bars")
    quarantine = scratch_folder(spark, "quarantine")
    job = partial(
        topic.stream_publish_responses, topic=output_topic, quarantine=quarantine
    )
    _replay(spark, data_dir, job, "bar_responses")
    payload = col("msg_value").cast("string")
    return output_topic.read_with_ids(spark).select(
        col("message_id").alias("response_id"),
        col("msg_key").cast("string").alias("ticker"),
        json_array_length(payload).alias("bar_count"),
        payload.alias("payload"),
    )


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last close received per ticker and day, with its message partition and offset."""
    job = partial(
        topic.stream_daily_close,
        dead_letters=scratch_folder(spark, "dead-letters"),
        default_ticker=DEFAULT_TICKER,
    )
    return _final_table(spark, data_dir, job, "bar_messages")


STREAM_DAILY_CLOSE_SQL = f"""
WITH {sql.MESSAGE_BARS}
SELECT ticker, date, c AS close, msg_partition, msg_offset FROM message_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY arrival DESC, pos DESC) = 1
"""


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's closes and cumulative moving average, late corrections included."""
    job = partial(averages.stream_moving_average, default_ticker=DEFAULT_TICKER)
    return _final_table(spark, data_dir, job, "bar_messages")


STREAM_MOVING_AVERAGE_SQL = f"""
SELECT ticker, date, close, avg(close) OVER (PARTITION BY ticker ORDER BY date) AS cma
FROM ({STREAM_DAILY_CLOSE_SQL})
"""


def stream_moving_average_retention(
    spark: SparkSession, data_dir: str, retention_days: int = 30
) -> DataFrame:
    """Compute the cumulative average with bounded state, dropping updates past the retention."""
    job = partial(
        retention.stream_retained_average,
        memory=scratch_folder(spark, "average-memory"),
        retention_days=retention_days,
        default_ticker=DEFAULT_TICKER,
    )
    return _final_table(spark, data_dir, job, "bar_messages")


STREAM_MOVING_AVERAGE_RETENTION_SQL = f"""
WITH {sql.MESSAGE_BARS},
timely AS (
    SELECT * FROM message_bars
    QUALIFY date + 30 >= coalesce(max(date) OVER (
        PARTITION BY ticker ORDER BY arrival
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), date))
SELECT *, avg(close) OVER (PARTITION BY ticker ORDER BY date) AS cma
FROM (SELECT ticker, date, arg_max(c, (arrival, pos)) AS close FROM timely GROUP BY ALL)
"""


def stream_topic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topic traffic by hour and partition to detect producer outages or bursts."""
    return _final_table(spark, data_dir, topic.stream_topic_activity, "bar_messages")


STREAM_TOPIC_ACTIVITY_SQL = """
SELECT date_trunc('hour', make_timestamp(epoch_us(msg_time))) AS window_start, msg_partition,
       count(*) AS messages, count(*) - count(msg_key) AS keyless,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM bar_messages) GROUP BY ALL
"""


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bar and quote streams into the history; a bar replaces the same day's quote."""
    job = partial(
        history.stream_history, quarantine=scratch_folder(spark, "quarantine")
    )
    return _final_table(spark, data_dir, job, "raw_bars", "day_quotes")


STREAM_HISTORY_UPSERT_SQL = f"""
WITH {sql.LATEST_BARS}, {sql.QUOTES}
SELECT {sql.HISTORY_SELECT_LIST}, 'bar' AS source FROM winners
UNION ALL
SELECT {sql.HISTORY_SELECT_LIST}, 'quote' FROM quotes ANTI JOIN winners USING (ticker, date_numeric)
QUALIFY quote_id = max(quote_id) OVER (PARTITION BY ticker, date_numeric)
"""


def stream_quote_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each day's close from its latest quoted open, using the current model."""
    job = partial(
        forecasts.stream_quote_forecast, models=dataset_path(data_dir, "close_models")
    )
    return _final_table(spark, data_dir, job, "day_quotes")


STREAM_QUOTE_FORECAST_SQL = f"""
WITH {sql.QUOTES}, {sql.MODELS},
days AS (
    SELECT ticker, date_numeric, max(quote_id) AS quote_id, arg_max(open, quote_id) AS open,
           model_id
    FROM quotes LEFT JOIN newest USING (ticker) WHERE isfinite(open) GROUP BY ALL)
SELECT days.*, predicted AS prediction
FROM days LEFT JOIN ({sql.zero_state_outputs("days", "quote_id")}) USING (quote_id)
"""


def stream_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast to its day's final close and compute the error."""
    job = partial(
        forecasts.stream_forecast_outcomes, closes=scratch_folder(spark, "closes")
    )
    return _final_table(spark, data_dir, job, "forecast_log", "raw_bars")


STREAM_FORECAST_OUTCOMES_SQL = f"""
WITH {sql.LATEST_BARS}
SELECT DISTINCT forecast_id, ticker, date_numeric, prediction, {sql.FINITE_CLOSE} AS actual,
       prediction - actual AS error
FROM forecast_log LEFT JOIN winners USING (ticker, date_numeric) WHERE isfinite(prediction)
"""


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's online error, scoring every bar before training on it."""
    job = partial(
        forecasts.stream_online_training, models=dataset_path(data_dir, "close_models")
    )
    models = _final_table(
        spark, data_dir, job, "raw_bars", schema=forecasts.LEARNING_MODELS
    )
    return forecasts.compute_online_errors(models)


def _replay(spark: SparkSession, data_dir: str, job, *names: str) -> None:
    logs = [
        ReplayLog(read_dataset(spark, data_dir, name), _ARRIVAL_ORDER[name])
        for name in names
    ]
    replay(job, scratch_folder(spark, "replay"), *logs)


def _final_table(
    spark: SparkSession, data_dir: str, job, *names: str, schema: str | None = None
) -> DataFrame:
    output_path = scratch_folder(spark, "live-table")
    _replay(spark, data_dir, partial(job, output=output_path), *names)
    return read_table(spark, output_path, schema)
