"""Streaming jobs for the message topic: publishing, daily closes and activity metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, window

from tickerflow.operators import messages as codec
from tickerflow.operators.quality import message_sizes
from tickerflow.operators.responses import (
    inspect_responses,
    is_accepted,
    quarantine_rows,
)
from tickerflow.schemas import MESSAGE_KEY
from tickerflow.sources.topics import Topic
from tickerflow.streaming.runner import Sink, quarantine_sink, table_sink, upsert
from tickerflow.workspace import cached


def stream_publish_responses(
    responses: DataFrame, *, topic: Topic, quarantine: str
) -> list[Sink]:
    """Publish bars from responses that are valid for consumers and quarantine the rest."""

    def publish_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            upsert(
                quarantine_rows(batch_df.filter(isnull("results"))),
                quarantine,
                ["response_id"],
            )
            topic.publish(codec.encode_response_messages(batch_df))

    inspected_df = inspect_responses(responses, codec.CONSUMED_FIELDS)
    return [
        Sink(
            "publish", codec.extract_results(inspected_df, is_accepted()), publish_batch
        )
    ]


def stream_daily_close(
    messages: DataFrame,
    *,
    output: str,
    dead_letters: str,
    default_ticker: str | None = None
) -> list[Sink]:
    """Upsert the latest-arriving close per ticker and date, and dead-letter invalid messages."""
    parsed_df = codec.parse_messages(messages, default_ticker)
    key_cols = ["ticker", "date"]
    closes_df = codec.latest_closes(parsed_df).select(*key_cols, "close", *MESSAGE_KEY)
    return [
        table_sink("closes", closes_df, output, key_cols),
        quarantine_sink(
            "skipped",
            codec.filter_invalid_messages(parsed_df),
            dead_letters,
            MESSAGE_KEY,
        ),
    ]


def stream_topic_activity(messages: DataFrame, *, output: str) -> list[Sink]:
    """Aggregate deduplicated message counts and sizes per partition and UTC hour."""
    hourly_df = (
        message_sizes(messages)
        .dropDuplicates(MESSAGE_KEY)
        .groupBy(
            window("msg_time", "1 hour")["start"].alias("window_start"), "msg_partition"
        )
        .agg(
            count("*").alias("messages"),
            count_if("keyless").alias("keyless"),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )
    return [table_sink("hours", hourly_df, output, ["window_start", "msg_partition"])]
