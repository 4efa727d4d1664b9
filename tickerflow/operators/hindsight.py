"""Point-in-time summaries of the bar feed, and revisions missed under each retention period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from tickerflow.functions.numeric import finite_or_null
from tickerflow.operators.bars import distinct_in_days, with_bar_day
from tickerflow.operators.joins import join_salted
from tickerflow.operators.messages import MESSAGE_ORDER
from tickerflow.operators.ordering import OrderedGroups, over_ordered_groups
from tickerflow.workspace import materialize

RETENTION_DAYS = (1, 7, 30, 90, 365)

# Closes below this magnitude are summed as decimals, so retracting one leaves no rounding error.
_EXACT_VALUE_LIMIT = 1e15


def summarize_feed_as_of_forecast(
    forecast_log: DataFrame, bars: DataFrame
) -> DataFrame:
    """Summarize the bars received for each forecast's ticker as of its issue time.

    Each day uses the bar with the highest ``bar_id`` received so far. ``known_days`` counts these
    bars, ``cma`` is the mean of their finite closes, and ``revised_days`` counts those superseded
    later. ``last_date`` and ``open`` (null unless finite) come from the latest day.

    Forecasts are never joined to bars. Each change to a day's latest bar emits a delta to the
    ticker's totals, and one running sum over deltas and forecasts in time order gives the result.
    """
    dated = with_bar_day(bars).select(
        "ticker", "date", "received_at", "bar_id", "o", "c"
    )
    day_keys = ["ticker", "date"]
    order_by = ["received_at", "bar_id"]
    deltas = over_ordered_groups(
        dated, day_keys, order_by, _latest_bar_deltas, distinct_in_days
    )
    issued_at = col("issued_at").alias("moment")
    forecasts = forecast_log.select(
        "forecast_id", "ticker", "date_numeric", issued_at
    ).distinct()
    delta_cols = deltas.drop("ticker", "moment", "winner").columns

    def sum_deltas(events: DataFrame, groups: OrderedGroups) -> DataFrame:
        increments = {name: coalesce(name, lit(0)) for name in delta_cols}
        running_totals = groups.scan(events, increments, peak=col("winner"))
        close_sum = col("exact_sum").cast("double") + col("rough_sum")
        return running_totals.filter(col("forecast_id").isNotNull()).select(
            "forecast_id",
            "ticker",
            "date_numeric",
            col("days").alias("known_days"),
            col("peak.date").alias("last_date"),
            finite_or_null("peak.o").alias("open"),
            try_divide(close_sum, "closes").alias("cma"),
            col("revised").alias("revised_days"),
        )

    # Bars have a null forecast_id, so they sort before forecasts with the same timestamp.
    events = materialize(
        deltas.unionByName(forecasts, allowMissingColumns=True), "timeline"
    )
    return over_ordered_groups(
        events, ["ticker"], ["moment", "forecast_id", "winner"], sum_deltas
    )


def count_missed_revisions(
    bars: DataFrame, retentions: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Count the revisions in a topic that the streaming average ignores, per retention period.

    A message's close is a revision if it differs from the previous close for that day, or if it is
    the day's first and arrives after a message with a newer day. It is ignored if an earlier
    message for the ticker had a day that is newer by more than the retention period. ``bars``
    contains decoded messages.
    """
    day_keys = ["ticker", "day"]
    message = col("message")
    closes = with_bar_day(bars).select(
        "ticker",
        unix_date("date").alias("day"),
        struct(*MESSAGE_ORDER).alias("message"),
        "pos",
        "c",
    )
    closes = closes.groupBy(*day_keys, message).agg(max_by("c", "pos").alias("c"))
    closes = materialize(closes, "message-closes")
    lagged_closes = over_ordered_groups(
        closes, day_keys, ["message"], lambda df, groups: groups.scan(df, {}, col("c"))
    )

    def get_cutoff(retention: int) -> Column:
        newest_first = Window.partitionBy("ticker").orderBy(desc("day"))
        beyond_retention = newest_first.rangeBetween(
            Window.unboundedPreceding, -retention - 1
        )
        return F.min(F.min(message)).over(beyond_retention)

    periods = array(
        *(
            struct(lit(n).alias("retention_days"), get_cutoff(n).alias("end"))
            for n in retentions
        )
    )
    cutoffs = closes.groupBy(day_keys).agg(
        get_cutoff(0).alias("passed"), periods.alias("periods")
    )
    is_revision = coalesce(col("c") != col("previous"), message > col("passed"))
    totals = (
        join_salted(lagged_closes, cutoffs, day_keys, ["message"])
        .filter(is_revision)
        .select(message, inline("periods"))
        .groupBy("retention_days")
        .agg(
            count("*").alias("revisions"),
            count_if(message > col("end")).alias("missed"),
        )
    )
    return totals.withColumn("missed_share", col("missed") / col("revisions"))


def _latest_bar_deltas(bars: DataFrame, days: OrderedGroups) -> DataFrame:
    """Return the delta to the ticker's totals for each bar that was its day's latest on arrival."""
    latest = days.scan(bars, {}, peak=col("bar_id")).filter(
        col("bar_id") == col("peak")
    )
    latest = days.scan(latest.drop("peak"), {}, neighbour=struct("c"))

    def get_contribution(close: Column) -> dict[str, Column]:
        is_exact = F.abs(close) < _EXACT_VALUE_LIMIT
        return {
            "closes": close.isNotNull().cast("int"),
            "exact_sum": when(is_exact, close).otherwise(0).cast("decimal(32, 15)"),
            "rough_sum": when(~is_exact, close).otherwise(0),
        }

    new = get_contribution(finite_or_null("c"))
    old = get_contribution(finite_or_null("previous.c"))
    is_first, is_last = (isnull(name).cast("int") for name in ("previous", "following"))
    return latest.select(
        "ticker",
        col("received_at").alias("moment"),
        struct("date", "bar_id", "o").alias("winner"),
        is_first.alias("days"),
        (is_first - is_last).alias("revised"),
        *((new[name] - old[name]).alias(name) for name in new),
    )
