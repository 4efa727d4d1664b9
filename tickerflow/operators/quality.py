"""Data quality checks for invalid bars, missing days, provider mismatches and lost messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    greatest,
    lag,
    lead,
    least,
    lit,
    octet_length,
    posexplode,
    struct,
    try_add,
    when,
)

from tickerflow.functions.dates import (
    epoch_ms_to_date,
    key_to_date,
    lookback_bounds,
    utc_date,
    weekdays_between,
)
from tickerflow.functions.numeric import (
    all_of,
    any_of,
    finite_or_null,
    is_finite,
    is_price,
    relative_change,
)
from tickerflow.operators.averages import ticker_day_window
from tickerflow.operators.bars import with_bar_day
from tickerflow.schemas import BAR_FIELDS, DAY_KEY, MESSAGE_KEY

LATE_AFTER_DAYS = 7
SPIKE_FACTOR = 1.5

_PRICE_FIELDS = ("o", "h", "l", "c")


def bar_quality(bars: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Count deliveries, distinct bars and failures of each quality check per ticker."""
    checks = _bar_quality_checks(late_after_days)
    flagged = bars.withColumns({"date": epoch_ms_to_date("t"), **checks})
    distinct_bars = flagged.groupBy("bar_id", "ticker", "date", *checks).count()
    return distinct_bars.groupBy("ticker").agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("bars"),
        *(count_if(name).alias(name) for name in checks),
        (count("date") - count_distinct("date")).alias("superseded"),
    )


def series_gaps(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find date ranges with missing bars in each watchlist ticker's lookback period.

    Crypto pairs are expected daily and other assets on weekdays. The provider omits the current
    day, so ``as_of`` is treated as present, which also detects stale series.
    """
    first_day, as_of = lookback_bounds("as_of")
    days = (
        with_bar_day(bars).select("ticker", col("date").alias("after_date")).distinct()
    )
    after = col("after_date")
    before = col("before_date")
    observed_days = days.join(watchlist, "ticker").filter(
        (after >= first_day) & (after < as_of)
    )
    next_day = lead(after).over(Window.partitionBy("ticker").orderBy(after))
    gap_days = when(
        col("asset_class") == "crypto", date_diff(before, after) - 1
    ).otherwise(weekdays_between(after, before))
    intervals = observed_days.withColumn("before_date", coalesce(next_day, as_of))
    gaps = intervals.select("ticker", after, before, gap_days.alias("missing_days"))
    return gaps.filter(col("missing_days") > 0)


def reconcile_quotes(daily_quotes: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Compute the relative difference between each day's last quote and the bar provider's bar."""
    bars = daily_bars.select(*DAY_KEY, struct("open", "close").alias("bar"))
    close_diff = relative_change("close", "bar.close")
    status = (
        when(col("bar").isNull(), "no_bar")
        .when(close_diff.isNull(), "unusable")
        .otherwise("compared")
    )
    return daily_quotes.join(bars, DAY_KEY, "left").select(
        "ticker",
        key_to_date("date_numeric").alias("date"),
        finite_or_null("close").alias("quote_close"),
        finite_or_null("bar.close").alias("bar_close"),
        close_diff.alias("close_diff"),
        relative_change("open", "bar.open").alias("open_diff"),
        status.alias("status"),
    )


def detect_price_spikes(daily: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return days whose close is above or below both adjacent closes by more than ``factor``.

    A single outlier distorts min-max scaling for its entire dataset split. Stock splits are not
    flagged, since the new price level persists. ``daily`` must have one row per ticker and day.
    """
    neighbours = {
        "previous_close": lag("close").over(ticker_day_window()),
        "next_close": lead("close").over(ticker_day_window()),
    }
    days = (
        daily.filter(is_finite("close"))
        .select(*DAY_KEY, "close")
        .withColumns(neighbours)
    )
    close = col("close")
    is_in_range = close.between(
        least(*neighbours) / factor, greatest(*neighbours) * factor
    )
    return days.filter(all_of(map(is_price, neighbours)) & ~is_in_range)


def reconcile_topic(topic_days: DataFrame, feed_days: DataFrame) -> DataFrame:
    """Count the days per ticker whose closes match, differ or exist only in the topic or feed."""
    topic, feed = col("topic"), col("feed")
    joined = topic_days.select(*DAY_KEY, struct("close").alias("topic")).join(
        feed_days.select(*DAY_KEY, struct("close").alias("feed")), DAY_KEY, "full"
    )
    return joined.groupBy("ticker").agg(
        count_if(topic == feed).alias("agreeing"),
        count_if(topic != feed).alias("differing"),
        count_if(feed.isNull()).alias("topic_only"),
        count_if(topic.isNull()).alias("feed_only"),
        F.min(when(topic != feed, col("date_numeric"))).alias("first_difference"),
    )


def message_sizes(messages: DataFrame) -> DataFrame:
    """Replace each message's raw bytes with a ``keyless`` flag and the ``value_bytes`` size."""
    return messages.select(
        *MESSAGE_KEY,
        "msg_time",
        col("msg_key").isNull().alias("keyless"),
        coalesce(octet_length("msg_value"), lit(0)).alias("value_bytes"),
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count redelivered, missing and keyless messages per topic partition without sorting.

    Each delivery also emits a marker row for the next offset. A marked offset with no delivery
    starts a gap, unless it follows the last offset. This needs only aggregations, so a topic
    partition of any size is distributed across all tasks.
    """
    offset = col("msg_offset")
    is_delivery = col("step") == 0
    markers = message_sizes(messages).select(
        "*", posexplode(array(offset, try_add(offset, lit(1)))).alias("step", "place")
    )
    offset_stats = markers.groupBy("msg_partition", "place").agg(
        count_if(is_delivery).alias("deliveries"),
        F.max(when(is_delivery, offset)).alias("msg_offset"),
        bool_or(is_delivery & col("keyless")).alias("keyless"),
        F.max(when(is_delivery, col("value_bytes"))).alias("value_bytes"),
    )
    return offset_stats.groupBy("msg_partition").agg(
        F.sum("deliveries").alias("deliveries"),
        count(offset).alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) - count(offset) + 1).alias("missing_offsets"),
        (count_if(offset.isNull()) - 1).alias("gaps"),
        count_if("keyless").alias("keyless"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def _bar_quality_checks(late_after_days: int) -> dict[str, Column]:
    prices = [col(name) for name in _PRICE_FIELDS]
    is_out_of_range = any_of(
        ~col(name).between(col("l"), col("h")) for name in ("o", "c")
    )
    return {
        "incomplete": any_of(col(name).isNull() for name in BAR_FIELDS),
        "non_finite": any_of(~is_finite(value) for value in [*prices, "v"]),
        "non_positive": any_of(is_finite(price) & (price <= 0) for price in prices),
        "out_of_range": all_of(is_finite(price) for price in prices) & is_out_of_range,
        "late": date_diff(utc_date("received_at"), epoch_ms_to_date("t"))
        > late_after_days,
    }
