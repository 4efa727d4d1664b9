"""Batch queries that produce and consume topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, array_size, col, octet_length

from tickerflow.operators import messages
from tickerflow.operators.bars import with_bar_day
from tickerflow.plans import moving_average
from tickerflow.queries import sql
from tickerflow.queries.common import DEFAULT_TICKER
from tickerflow.schemas import BAR_FIELDS, MESSAGE_KEY
from tickerflow.sources.tables import dataset_path
from tickerflow.sources.topics import FolderTopic
from tickerflow.workspace import scratch_folder


def publish_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message of ordered daily bars per ticker and read the messages back."""
    published = moving_average.publish_daily_bars(
        spark,
        bars=dataset_path(data_dir, "raw_bars"),
        topic=FolderTopic(scratch_folder(spark, "topic"), "bars"),
    )
    return messages.parse_messages(published).select(
        "ticker",
        array_size("bars").alias("bar_count"),
        array_min("bars.t").alias("first_t"),
        array_max("bars.t").alias("last_t"),
        col("msg_value").cast("string").alias("payload"),
    )


def decode_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's valid messages into one row per bar."""
    deduplicated = _archived_topic(data_dir).read(spark).dropDuplicates(MESSAGE_KEY)
    valid_df = messages.filter_valid_messages(
        messages.parse_messages(deduplicated, DEFAULT_TICKER)
    )
    bars = with_bar_day(messages.decode_bar_messages(valid_df))
    return bars.select(*MESSAGE_KEY, "pos", "ticker", "date", *BAR_FIELDS)


DECODE_BAR_MESSAGES_SQL = f"""
WITH {sql.MESSAGE_BARS}
SELECT msg_partition, msg_offset, pos, ticker, date, o, h, l, c, n, v, t FROM message_bars
"""


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to a dead-letter table and return each with its rejection reason."""
    dead_letters = moving_average.collect_dead_letters(
        spark,
        topic=_archived_topic(data_dir),
        output=scratch_folder(spark, "dead-letters"),
        default_ticker=DEFAULT_TICKER,
    )
    value_bytes = octet_length("msg_value").alias("value_bytes")
    return dead_letters.select(*MESSAGE_KEY, "reason", value_bytes, "deliveries")


MESSAGE_DEAD_LETTERS_SQL = f"""
WITH {sql.MESSAGES}
SELECT msg_partition, msg_offset,
       CASE WHEN ticker IS NULL THEN 'bad_key'
            WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
            WHEN text IS NULL THEN 'bad_encoding'
            WHEN bars IS NULL THEN 'not_array'
            WHEN NOT {sql.IS_CONSUMABLE} THEN 'bad_bar' END AS reason,
       octet_length(msg_value)::INTEGER AS value_bytes, deliveries
FROM messages WHERE reason IS NOT NULL
"""


def first_message_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily closes and their cumulative average from each ticker's first valid message."""
    return moving_average.average_first_messages(
        spark,
        topic=_archived_topic(data_dir),
        output=scratch_folder(spark, "averages"),
        default_ticker=DEFAULT_TICKER,
    )


FIRST_MESSAGE_MOVING_AVERAGE_SQL = f"""
WITH {sql.MESSAGE_BARS}
SELECT ticker, date, arg_max(c, pos) AS close,
       avg(arg_max(c, pos)) OVER (PARTITION BY ticker ORDER BY date) AS cma,
       msg_partition, msg_offset
FROM message_bars WHERE arrival = 1 GROUP BY ticker, date, msg_partition, msg_offset
"""


def moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish watchlist responses and return moving averages from each ticker's first valid message."""
    scratch_dir = scratch_folder(spark, "moving-average")
    cma_df = moving_average.moving_average(
        spark,
        watchlist=dataset_path(data_dir, "watchlist"),
        responses=dataset_path(data_dir, "bar_responses"),
        topic=FolderTopic(f"{scratch_dir}/topic", "bars"),
        output=f"{scratch_dir}/averages",
        quarantine=f"{scratch_dir}/quarantine",
    )
    return cma_df.drop(*MESSAGE_KEY)


MOVING_AVERAGE_JOB_SQL = f"""
WITH {sql.RESPONSES},
firsts AS (
    SELECT ticker, bars FROM responses SEMI JOIN watchlist USING (ticker) WHERE {sql.IS_CONSUMABLE}
    QUALIFY response_id = min(response_id) OVER (PARTITION BY ticker)),
days AS (
    SELECT ticker, {sql.day_of("t")} AS date, arg_max(c, pos) AS close
    FROM (SELECT ticker, {sql.UNNESTED} FROM firsts) GROUP BY ALL)
SELECT *, avg(close) OVER (PARTITION BY ticker ORDER BY date) AS cma FROM days
"""


def _archived_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(dataset_path(data_dir, "bar_messages"))
