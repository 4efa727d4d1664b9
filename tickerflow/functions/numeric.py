"""Validity checks and math helpers for prices that may be null, NaN, infinite, zero or negative."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, col, lit, sqrt, try_divide, when

ColumnOrName = Column | str

# Errors below this threshold, in price units, are floating-point noise.
NEGLIGIBLE_ERROR = 1e-9


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_price(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive, and therefore safe to use in ratios."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def integer_divide(value: ColumnOrName, divisor: int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", as_column(value), lit(divisor))


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1`` if ``new`` is finite and ``old`` is a valid price, else null."""
    return when(is_finite(new) & is_price(old), try_divide(new, old) - 1)


def mean_squared_error(error: Column) -> Column:
    """Aggregate function: return the mean squared error (MSE), ignoring nulls."""
    return avg(error * error)


def root_mean_squared_error(error: Column) -> Column:
    """Aggregate function: return the root mean squared error (RMSE), ignoring nulls."""
    return sqrt(mean_squared_error(error))


def zero_if_negligible(error: Column) -> Column:
    """Replace errors below ``NEGLIGIBLE_ERROR`` with exactly 0."""
    return when(error < NEGLIGIBLE_ERROR, 0.0).otherwise(error)
