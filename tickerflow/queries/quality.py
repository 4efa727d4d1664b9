"""Data quality queries for monitoring the feeds."""

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import hindsight, quality, sketches
from tickerflow.operators.history import last_row_per_day
from tickerflow.operators.messages import (
    decode_bar_messages,
    parse_messages,
    latest_closes,
    filter_valid_messages,
)
from tickerflow.operators.quotes import last_quote_per_day
from tickerflow.queries import sql
from tickerflow.queries.common import DEFAULT_TICKER, read_latest_daily_bars
from tickerflow.sources.tables import read_dataset


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, incomplete, invalid, late and superseded bars per ticker."""
    return quality.bar_quality(read_dataset(spark, data_dir, "raw_bars"))


BAR_QUALITY_REPORT_SQL = f"""
WITH bars AS (SELECT *, [o, h, l, c] AS prices, count(*) AS copies FROM raw_bars GROUP BY ALL)
SELECT ticker, sum(copies)::BIGINT AS deliveries, count(*) AS bars,
       count(*) FILTER (list_count([o, h, l, c, n, v, t]) < 7) AS incomplete,
       count(*) FILTER (len([x FOR x IN [o, h, l, c, v] IF NOT isfinite(x)]) > 0) AS non_finite,
       count(*) FILTER (len([x FOR x IN prices IF isfinite(x) AND x <= 0]) > 0) AS non_positive,
       count(*) FILTER (len([x FOR x IN prices IF isfinite(x)]) = 4
                        AND (least(o, c) < l OR greatest(o, c) > h)) AS out_of_range,
       count(*) FILTER ({sql.day_of("epoch_ms(received_at)")} - {sql.day_of("t")} > 7) AS late,
       count(*) FILTER (t IS NOT NULL AND bar_id < last_id) AS superseded
FROM (SELECT *, max(bar_id) OVER (PARTITION BY ticker, {sql.day_of("t")}) AS last_id FROM bars)
GROUP BY ticker
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges to backfill for each watchlist ticker."""
    bars = read_dataset(spark, data_dir, "raw_bars")
    return quality.series_gaps(bars, read_dataset(spark, data_dir, "watchlist"))


SERIES_GAPS_SQL = f"""
WITH {sql.BARS},
present AS (
    SELECT ticker, asset_class, date FROM bars JOIN watchlist USING (ticker)
    WHERE date BETWEEN {sql.LOOKBACK_START} AND as_of
    UNION SELECT ticker, asset_class, as_of FROM watchlist)
SELECT ticker, date AS after_date, before_date,
       len([d FOR d IN range(1, before_date - date)
            IF asset_class = 'crypto' OR isodow(date + d::INTEGER) <= 5])::INTEGER AS missing_days
FROM (SELECT *, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS before_date FROM present)
WHERE missing_days > 0
"""


def quote_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's last quote with its final bar to measure quote accuracy."""
    quotes = last_quote_per_day(read_dataset(spark, data_dir, "day_quotes"))
    return quality.reconcile_quotes(quotes, read_latest_daily_bars(spark, data_dir))


QUOTE_BAR_RECONCILIATION_SQL = f"""
WITH {sql.LATEST_BARS}, {sql.QUOTES}
SELECT ticker, date, CASE WHEN isfinite(q.close) THEN q.close END AS quote_close,
       CASE WHEN isfinite(w.close) THEN w.close END AS bar_close,
       CASE WHEN bar_close > 0 THEN quote_close / bar_close - 1 END AS close_diff,
       CASE WHEN isfinite(q.open) AND isfinite(w.open) AND w.open > 0 THEN q.open / w.open - 1 END
           AS open_diff,
       CASE WHEN bar_id IS NULL THEN 'no_bar' WHEN close_diff IS NULL THEN 'unusable'
            ELSE 'compared' END AS status
FROM quotes q LEFT JOIN winners w USING (ticker, date)
QUALIFY quote_id = max(quote_id) OVER (PARTITION BY ticker, date)
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, redeliveries and null-key messages per topic partition."""
    return quality.audit_offsets(read_dataset(spark, data_dir, "bar_messages"))


TOPIC_OFFSET_AUDIT_SQL = """
WITH messages AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1
                  AS skipped
    FROM (SELECT *, count(*) AS copies FROM bar_messages GROUP BY ALL))
SELECT msg_partition, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
       count(*) - count(msg_key) AS keyless,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM messages GROUP BY msg_partition
"""


def topic_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily closes consumed from the topic with those in the bar feed."""
    parsed = parse_messages(
        read_dataset(spark, data_dir, "bar_messages"), DEFAULT_TICKER
    )
    return quality.reconcile_topic(
        latest_closes(parsed), read_latest_daily_bars(spark, data_dir)
    )


TOPIC_FEED_RECONCILIATION_SQL = f"""
WITH {sql.LATEST_BARS}, {sql.MESSAGE_BARS},
consumed AS (SELECT ticker, date, arg_max(c, (arrival, pos)) AS c FROM message_bars GROUP BY ALL)
SELECT ticker, count(*) FILTER (c = close) AS agreeing, count(*) FILTER (differs) AS differing,
       count(*) FILTER (bar_id IS NULL) AS topic_only, count(*) FILTER (c IS NULL) AS feed_only,
       min(date_numeric) FILTER (differs) AS first_difference
FROM (SELECT *, bar_id IS NOT NULL AND c IS NOT NULL AND c IS DISTINCT FROM close AS differs
      FROM consumed FULL JOIN winners USING (ticker, date))
GROUP BY ticker
"""


def history_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-day price spikes in the history that would distort a model's scaler."""
    return quality.detect_price_spikes(
        last_row_per_day(read_dataset(spark, data_dir, "price_history"))
    )


HISTORY_PRICE_SPIKES_SQL = f"""
WITH days AS (
    SELECT ticker, date_numeric, close FROM price_history
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, date_numeric))
SELECT *, lag(close) OVER ({sql.BY_DAY}) AS previous_close,
       lead(close) OVER ({sql.BY_DAY}) AS next_close
FROM days WHERE isfinite(close)
QUALIFY previous_close > 0 AND next_close > 0
    AND (close > greatest(previous_close, next_close) * 1.5
         OR close < least(previous_close, next_close) / 1.5)
"""


def retention_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's revisions that the streaming average misses for each retention period."""
    parsed = parse_messages(
        read_dataset(spark, data_dir, "bar_messages"), DEFAULT_TICKER
    )
    return hindsight.count_missed_revisions(
        decode_bar_messages(filter_valid_messages(parsed))
    )


RETENTION_TRADEOFF_SQL = f"""
WITH {sql.MESSAGE_BARS},
closes AS (SELECT ticker, date, arrival, arg_max(c, pos) AS c FROM message_bars GROUP BY ALL),
revisions AS (
    SELECT max(date) OVER (PARTITION BY ticker ORDER BY arrival
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - date AS days_behind
    FROM closes
    QUALIFY coalesce(c <> lag(c) OVER (PARTITION BY ticker, date ORDER BY arrival),
                     days_behind > 0))
SELECT retention_days, count(*) AS revisions,
       count(*) FILTER (days_behind > retention_days) AS missed,
       missed / count(*) AS missed_share
FROM (SELECT *, unnest([1, 7, 30, 90, 365]) AS retention_days FROM revisions)
GROUP BY retention_days
"""


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct tickers and ticker-days, per month and cumulatively."""
    return sketches.feed_coverage(read_dataset(spark, data_dir, "raw_bars"))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tickers that account for at least 1% of a month's deliveries."""
    return sketches.find_heavy_hitters(read_dataset(spark, data_dir, "raw_bars"))
