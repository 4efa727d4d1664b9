"""Standard and min-max scaling as column expressions, so that they can be fitted per group.

The ``pyspark.ml`` scalers cannot be fitted per key, use the sample standard deviation and map a
constant column to 0.5. These use the population standard deviation and map it to exactly 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop, struct, when

from tickerflow.functions.numeric import ColumnOrName, as_column


def is_constant(value: ColumnOrName) -> Column:
    """Aggregate function: return whether all values are equal."""
    return F.min(value) == F.max(value)


def feature_moments(value: ColumnOrName, prefix: str) -> list[Column]:
    """Return ``<prefix>_mean`` and ``<prefix>_std`` aggregates, exact for constant columns."""
    double_col = as_column(value).cast("double")
    all_equal = is_constant(double_col)
    return [
        when(all_equal, F.min(double_col))
        .otherwise(avg(double_col))
        .alias(f"{prefix}_mean"),
        when(all_equal, 0.0).otherwise(stddev_pop(double_col)).alias(f"{prefix}_std"),
    ]


def target_range(value: ColumnOrName, prefix: str) -> list[Column]:
    """Return ``<prefix>_min`` and ``<prefix>_max`` aggregates."""
    return [F.min(value).alias(f"{prefix}_min"), F.max(value).alias(f"{prefix}_max")]


def standardize(
    value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName
) -> Column:
    """Return ``(value - mean) / stddev``, treating a zero standard deviation as 1."""
    stddev = as_column(stddev)
    return (as_column(value) - as_column(mean)) / when(stddev == 0, 1.0).otherwise(
        stddev
    )


def minmax_scale(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Return ``(value - low) / (high - low)`` without clipping, treating a zero range as 1."""
    return standardize(value, low, as_column(high) - as_column(low))


def inverse_minmax(
    scaled: ColumnOrName, low: ColumnOrName, high: ColumnOrName
) -> Column:
    """Return ``scaled * (high - low) + low`` without clipping."""
    return as_column(scaled) * (as_column(high) - as_column(low)) + as_column(low)


def fit_scaler(condition: Column | None = None) -> Column:
    """Aggregate function: fit a scaler struct on all rows, or on those matching ``condition``."""
    date_col, open_col, close_col = (
        col(name) if condition is None else when(condition, col(name))
        for name in ("date_numeric", "open", "close")
    )
    return struct(
        *feature_moments(date_col, "date"),
        *feature_moments(open_col, "open"),
        *target_range(close_col, "close"),
    )


def scale_date(
    date_numeric: ColumnOrName = "date_numeric", scaler: str = "scaler"
) -> Column:
    """Standardize the numeric date, the network's first input feature."""
    return standardize(date_numeric, f"{scaler}.date_mean", f"{scaler}.date_std")


def scale_open(price: ColumnOrName = "open", scaler: str = "scaler") -> Column:
    """Standardize the open price, the network's second input feature."""
    return standardize(price, f"{scaler}.open_mean", f"{scaler}.open_std")


def scale_close(price: ColumnOrName = "close", scaler: str = "scaler") -> Column:
    """Min-max scale the close price, the network's target."""
    return minmax_scale(price, f"{scaler}.close_min", f"{scaler}.close_max")


def unscale_close(scaled: ColumnOrName, scaler: str = "scaler") -> Column:
    """Convert a scaled close back to price units."""
    return inverse_minmax(scaled, f"{scaler}.close_min", f"{scaler}.close_max")
