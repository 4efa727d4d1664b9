"""Encode and decode bar messages. The key is a ticker, the value a JSON bar array, both UTF-8."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    is_valid_utf8,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from tickerflow.functions.numeric import is_finite
from tickerflow.functions.payloads import (
    extract_json_field,
    incomplete_flags,
    parse_bars,
    json_safe_bar,
)
from tickerflow.operators.bars import last_bar_per_day, with_bar_day
from tickerflow.operators.keyed import earliest_per_key, latest_per_key
from tickerflow.schemas import DAY_KEY, MESSAGE_KEY

# Fields that consumers require on every bar in a message.
CONSUMED_FIELDS = ("c", "t")
MESSAGE_ORDER = ["msg_time", *MESSAGE_KEY]
BAR_ORDER = [*MESSAGE_ORDER, "pos"]


def encode_bar_messages(bars: DataFrame) -> DataFrame:
    """Build one message per ticker from each day's last bar with a finite close, in time order.

    The feed is first deduplicated by day, so message size is bounded by the number of days
    regardless of polling frequency. The message id is the highest ``bar_id`` in the message.
    """
    daily = latest_per_key(
        with_bar_day(bars.filter(is_finite("c"))), DAY_KEY, ["bar_id"]
    )
    sorted_bars = sort_array(collect_list(struct("t", json_safe_bar().alias("bar"))))
    series = daily.groupBy("ticker").agg(
        F.max("bar_id").alias("bar_id"), sorted_bars.alias("days")
    )
    return _build_messages(series, "bar_id", to_json(col("days.bar")))


def extract_results(responses: DataFrame, should_publish: Column) -> DataFrame:
    """Extract the full ``results`` array from responses to publish; keep the body of the rest."""
    results = when(should_publish, extract_json_field("body", "results")).alias(
        "results"
    )
    body = when(~should_publish, col("body")).alias("body")
    return responses.select("response_id", "ticker", "status", results, body)


def encode_response_messages(responses: DataFrame) -> DataFrame:
    """Build one message per response with ``results``, using ``response_id`` as the message id."""
    return _build_messages(
        responses.filter(isnotnull("results")), "response_id", col("results")
    )


def parse_messages(messages: DataFrame, default_ticker: str | None = None) -> DataFrame:
    """Parse each message into ``ticker`` and ``bars``, with a rejection ``reason`` if invalid.

    Messages without a key fall back to ``default_ticker``, or get ``bad_key`` if it is not set.
    """
    key = col("msg_key").cast("string")
    text = col("msg_value").cast("string")
    parsed = messages.select(
        "*",
        try_validate_utf8(coalesce(key, lit(default_ticker))).alias("ticker"),
        inline(array(parse_bars(text))),
    )
    reason = (
        when(col("ticker").isNull(), "bad_key")
        .when(coalesce(octet_length("msg_value"), lit(0)) == 0, "no_value")
        .when(~is_valid_utf8(text), "bad_encoding")
        .when(col("bars").isNull(), "not_array")
        .when(
            array_contains(incomplete_flags("bars", CONSUMED_FIELDS), True), "bad_bar"
        )
    )
    return parsed.withColumn("reason", reason).drop("is_json")


def filter_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return valid messages without their raw key and value bytes."""
    return parsed.filter(col("reason").isNull()).select(
        "ticker", *MESSAGE_ORDER, "bars"
    )


def filter_invalid_messages(parsed: DataFrame) -> DataFrame:
    """Return invalid messages with their original bytes and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).drop("ticker", "bars")


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Deduplicate invalid messages and count the ``deliveries`` of each."""
    deliveries = count("*").alias("deliveries")
    return latest_per_key(
        filter_invalid_messages(parsed), MESSAGE_KEY, ["msg_time"], deliveries
    )


def first_message(messages: DataFrame) -> DataFrame:
    """Return the earliest message for each ticker."""
    return earliest_per_key(messages, ["ticker"], MESSAGE_ORDER)


def decode_bar_messages(messages: DataFrame) -> DataFrame:
    """Explode valid messages into one row per bar, with message metadata and array index ``pos``.

    Also supports streaming DataFrames.
    """
    exploded = messages.select(
        "ticker", *MESSAGE_ORDER, posexplode("bars").alias("pos", "bar")
    )
    return exploded.select("ticker", *BAR_ORDER, "bar.*")


def latest_closes(parsed: DataFrame) -> DataFrame:
    """Return the last close received per ticker and day, with its source message metadata."""
    bars = decode_bar_messages(filter_valid_messages(parsed))
    return last_bar_per_day(
        bars.select("ticker", *BAR_ORDER, *CONSUMED_FIELDS), BAR_ORDER
    )


def _build_messages(df: DataFrame, id_column: str, payload: Column) -> DataFrame:
    return df.select(
        lit(id_column.removesuffix("_id")).alias("producer"),
        col(id_column).alias("message_id"),
        col("ticker").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )
