"""The message-fed run: bars go through a topic and come out as a cumulative moving average."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tickerflow import schemas
from tickerflow.operators import messages
from tickerflow.operators.averages import cumulative_moving_average
from tickerflow.operators.bars import last_bar_per_day
from tickerflow.operators.responses import inspect_responses, quarantine_rows
from tickerflow.plans.inputs import read_messages, read_responses
from tickerflow.sources.tables import Location, overwrite_table, read_table
from tickerflow.sources.topics import Topic
from tickerflow.workspace import cached


def moving_average(
    spark: SparkSession,
    *,
    watchlist: Location,
    responses: str,
    topic: Topic,
    output: Location,
    quarantine: str,
) -> DataFrame:
    """Publish watchlist responses, then write moving averages from each ticker's first valid message."""
    watchlist_df = read_table(spark, watchlist, schemas.WATCHLIST)
    responses_df = read_responses(spark, responses).join(watchlist_df, "ticker", "semi")
    validated = messages.extract_results(
        inspect_responses(responses_df), isnotnull("bar_count")
    )
    with cached(validated):
        overwrite_table(
            quarantine_rows(validated.filter("results IS NULL")),
            f"{quarantine}/responses",
        )
        topic.publish(messages.encode_response_messages(validated))
    rejected_payload = when(isnotnull("reason"), col("msg_value"))
    messages_df = read_messages(spark, topic, default_ticker=None)
    messages_df = messages_df.withColumn("msg_value", rejected_payload)
    with cached(messages_df):
        overwrite_table(messages.dead_letters(messages_df), f"{quarantine}/messages")
        return overwrite_table(_first_message_averages(messages_df), output)


def publish_daily_bars(spark: SparkSession, *, bars: str, topic: Topic) -> DataFrame:
    """Publish each ticker's daily bars as one message and return the topic's contents."""
    topic.publish(
        messages.encode_bar_messages(read_table(spark, bars, schemas.RAW_BARS))
    )
    return topic.read(spark)


def average_first_messages(
    spark: SparkSession,
    *,
    topic: Topic,
    output: Location,
    default_ticker: str | None = None,
) -> DataFrame:
    """Replay the topic and write the closes and averages from each ticker's first valid message."""
    messages_df = read_messages(spark, topic, default_ticker)
    return overwrite_table(_first_message_averages(messages_df), output)


def collect_dead_letters(
    spark: SparkSession, *, topic: Topic, output: str, default_ticker: str | None = None
) -> DataFrame:
    """Replay the topic and write invalid messages to a dead-letter table with their raw bytes."""
    messages_df = read_messages(spark, topic, default_ticker)
    return overwrite_table(messages.dead_letters(messages_df), output)


def _first_message_averages(messages_df: DataFrame) -> DataFrame:
    bars = messages.decode_bar_messages(
        messages.first_message(messages.filter_valid_messages(messages_df))
    )
    cma_df = cumulative_moving_average(last_bar_per_day(bars, ["pos"]))
    return cma_df.select("ticker", "date", "close", "cma", *schemas.MESSAGE_KEY)
