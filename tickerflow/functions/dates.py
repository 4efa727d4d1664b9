"""Date expressions that are independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    least,
    lit,
    make_date,
    pmod,
    substring,
    unix_date,
    unix_millis,
    when,
    year,
)

from tickerflow.functions.numeric import ColumnOrName, as_column, integer_divide

MILLIS_PER_DAY = 86_400_000
LOOKBACK_YEARS = 2

_ISO_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# 1970-01-01 was a Thursday.
_EPOCH_DAYS_AFTER_MONDAY = 3


def epoch_ms_to_date(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date, rounding down so that -1 maps to 1969-12-31."""
    return date_from_unix_date(
        floor(as_column(millis) / MILLIS_PER_DAY).try_cast("int")
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_ms_to_date(unix_millis(timestamp))


def parse_iso_date_prefix(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, or return null if invalid.

    Any time or offset is deliberately ignored: midnight in Tokyo is the previous day in UTC.
    """
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(_ISO_DATE_PATTERN), prefix.try_cast("date"))


def month_key(date: ColumnOrName) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return year(date) * 100 + F.month(date)


def date_key(date: ColumnOrName) -> Column:
    """Convert a date or ISO date string to a yyyyMMdd integer key."""
    return month_key(date).cast("long") * 100 + dayofmonth(date)


def key_to_month(key: ColumnOrName) -> Column:
    """Extract the yyyyMM part of a yyyyMMdd integer key."""
    return integer_divide(key, 100).cast("int")


def key_to_date(key: ColumnOrName) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return make_date(
        integer_divide(key, 10_000), key_to_month(key) % 100, as_column(key) % 100
    )


def month_start_ms(month: int, months_later: int = 0) -> Column:
    """Return the UTC start of a yyyyMM month, offset by ``months_later``, in epoch milliseconds."""
    first_day = add_months(lit(datetime.date(*divmod(month, 100), 1)), months_later)
    return unix_date(first_day).cast("long") * MILLIS_PER_DAY


def lookback_bounds(
    as_of: ColumnOrName, years: int = LOOKBACK_YEARS
) -> tuple[Column, Column]:
    """Return the start and end dates of a lookback of ``years`` years ending on ``as_of``.

    A start date of 29 February is clamped to the 28th in non-leap years.
    """
    return add_months(as_of, -12 * years), as_column(as_of)


def weekdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return (_weekdays_before(end) - _weekdays_before(date_add(start, 1))).cast("int")


def _weekdays_before(date: ColumnOrName) -> Column:
    days = unix_date(date) + _EPOCH_DAYS_AFTER_MONDAY
    return floor(days / 7) * 5 + least(pmod(days, lit(7)), lit(5))
