"""Transform raw feed bars into one history row per ticker and UTC day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
)

from tickerflow.functions.dates import (
    LOOKBACK_YEARS,
    MILLIS_PER_DAY,
    date_key,
    epoch_ms_to_date,
    key_to_date,
    key_to_month,
    lookback_bounds,
    month_start_ms,
)
from tickerflow.functions.numeric import all_of, finite_or_null, is_finite
from tickerflow.operators.joins import join_lookup
from tickerflow.operators.keyed import latest_per_key
from tickerflow.operators.ordering import OrderedGroups, over_ordered_groups
from tickerflow.schemas import BAR_FIELDS, DAY_KEY, PRICE_COLUMNS

_VALUE_FIELDS = [name for name in BAR_FIELDS if name != "t"]


def with_bar_day(bars: DataFrame) -> DataFrame:
    """Drop bars with a null timestamp and add the UTC day as ``date`` and ``date_numeric``."""
    dated = bars.filter(col("t").isNotNull()).withColumn("date", epoch_ms_to_date("t"))
    return dated.withColumn("date_numeric", date_key("date"))


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Return timestamped bars with their columns renamed to match the history schema."""
    return with_bar_day(bars).withColumnsRenamed(BAR_FIELDS)


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Drop redelivered bars. The key includes the ticker to allow hash aggregation."""
    return bars.dropDuplicates(["bar_id", "ticker"])


def distinct_in_days(dated: DataFrame) -> DataFrame:
    """Deduplicate bars, avoiding a shuffle if they are already partitioned by ticker and date."""
    return dated.dropDuplicates(["ticker", "date", "bar_id"])


def filter_lookback(
    df: DataFrame, watchlist: DataFrame, years: int = LOOKBACK_YEARS
) -> DataFrame:
    """Keep rows of watchlist tickers within the lookback period ending on their ``as_of`` date."""
    joined = join_lookup(
        df, watchlist.select("ticker", "as_of"), ["ticker"], df.columns
    )
    return joined.filter(col("date").between(*lookback_bounds("as_of", years))).drop(
        "as_of"
    )


def prefilter_lookback_range(
    bars: DataFrame, watchlist: DataFrame, years: int = LOOKBACK_YEARS
) -> DataFrame:
    """Filter bars to the range spanning all lookback periods, with predicate pushdown on ``t``."""
    start, end = map(unix_date, lookback_bounds("as_of", years))
    first, last = (day or 0 for day in watchlist.agg(F.min(start), F.max(end)).first())
    return bars.filter(
        col("t").between(first * MILLIS_PER_DAY, (last + 1) * MILLIS_PER_DAY - 1)
    )


def filter_month_range(bars: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Filter bars to an inclusive UTC month range (yyyyMM), with predicate pushdown on ``t``."""
    start = month_start_ms(first_month)
    end = month_start_ms(last_month, months_later=1)
    return bars.filter((col("t") >= start) & (col("t") < end))


def last_bar_per_day(
    bars: DataFrame, order_by: Sequence[str] = ("bar_id",), count_versions: bool = False
) -> DataFrame:
    """Return the last bar received for each ticker and UTC day, with history column names.

    That bar is selected even if it has an earlier timestamp or null fields. The entire record is
    kept; values from different bars are never combined.
    """
    version_aggs = (
        [count_distinct(*order_by).alias("versions")] if count_versions else []
    )
    latest = latest_per_key(
        normalize_bars(bars).drop("date"), DAY_KEY, order_by, *version_aggs
    )
    return latest.withColumn("date", key_to_date("date_numeric"))


def build_bar_versions(bars: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each daily bar, collapsing consecutive identical values."""
    dated = with_bar_day(bars).select(
        "ticker", "date", "bar_id", "received_at", *_VALUE_FIELDS
    )
    day_keys = ["ticker", "date"]
    return over_ordered_groups(
        dated, day_keys, ["bar_id"], _number_versions, distinct_in_days
    )


def roll_up_months(daily_bars: DataFrame) -> DataFrame:
    """Aggregate days with finite OHLC prices by month. Expects one row per ticker and day."""
    valid_bars = daily_bars.filter(all_of(is_finite(name) for name in PRICE_COLUMNS))
    return valid_bars.groupBy(
        "ticker", key_to_month("date_numeric").alias("month")
    ).agg(
        count("*").cast("int").alias("days"),
        min_by("open", "date_numeric").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "date_numeric").alias("close"),
        coalesce(F.sum("num_of_trans"), lit(0)).alias("num_of_trans"),
        coalesce(F.sum(finite_or_null("trading_volume")), lit(0.0)).alias(
            "trading_volume"
        ),
    )


def _number_versions(bars: DataFrame, days: OrderedGroups) -> DataFrame:
    values = struct(*_VALUE_FIELDS)
    arrivals = days.scan(bars, {"arrival": lit(1)}, neighbour=values)
    changes = arrivals.filter(~col("previous").eqNullSafe(values)).drop(
        "previous", "following"
    )
    versions = days.scan(changes, {"version": lit(1)}, struct("arrival", "received_at"))
    next_arrival = coalesce("following.arrival", col("arrival_total") + 1)
    return versions.select(
        "ticker",
        "date",
        col("version").cast("int"),
        *_VALUE_FIELDS,
        col("bar_id").alias("from_bar_id"),
        col("received_at").alias("valid_from"),
        col("following.received_at").alias("valid_to"),
        (next_arrival - col("arrival")).alias("arrivals"),
    )
