"""Model evaluation on train/test splits: error metrics, simple baselines and feature drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tickerflow.functions.numeric import mean_squared_error, root_mean_squared_error
from tickerflow.functions.scaling import (
    feature_moments,
    is_constant,
    standardize,
    target_range,
)
from tickerflow.operators.features import (
    TICKER,
    is_train,
    join_summary,
    split_counts,
    summarize_series,
)
from tickerflow.operators.ordering import OrderedGroups, over_ordered_groups

MIN_REGRESSION_ROWS = 10
# Above this correlation, the features are too collinear to determine the coefficients.
MAX_FEATURE_CORRELATION = 0.9999


def compute_regression_error(
    df: DataFrame, keys: Sequence[str], error: Column, *aggregates: Column
) -> DataFrame:
    """Compute ``row_count``, ``mse``, ``rmse`` and any additional aggregates per group."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        mean_squared_error(error).alias("mse"),
        root_mean_squared_error(error).alias("rmse"),
        *aggregates,
    )


def rmse_by_split(error: Column) -> list[Column]:
    """Return aggregate expressions for ``train_rmse`` and ``test_rmse``."""
    return [
        root_mean_squared_error(when(is_train(), error)).alias("train_rmse"),
        root_mean_squared_error(when(~is_train(), error)).alias("test_rmse"),
    ]


def compute_baseline_error(split_df: DataFrame) -> DataFrame:
    """Compute the error of a naive close-equals-open baseline, in price units and scaled."""
    close_range = (F.max("close") - F.min("close")).alias("close_range")
    error = col("open") - col("close")
    metrics = compute_regression_error(
        split_df, ["ticker", "split"], error, close_range
    )
    scaled_rmse = standardize("rmse", lit(0.0), "close_range")
    return metrics.withColumn("scaled_rmse", scaled_rmse).drop("close_range")


def evaluate_linear_models(split_df: DataFrame) -> DataFrame:
    """Regress close on date and open using each ticker's train rows, and evaluate both splits.

    Fitting needs only covariances. Residuals are computed in a second pass, since deriving them
    from those covariances would lose half their significant digits on a near-perfect fit.
    """
    eligible = split_df.filter(col("train_rows") >= MIN_REGRESSION_ROWS)
    models = _fit_linear_models(eligible.filter(is_train()))
    residual = (
        (col("close") - col("close_mean"))
        - col("date_coef") * (col("date_numeric") - col("date_mean"))
        - col("open_coef") * (col("open") - col("open_mean"))
    )
    model_aggs = [
        F.max(name).alias(name) for name in ("train_rows", "date_coef", "open_coef")
    ]
    fitted = join_summary(eligible, models)
    return fitted.groupBy("ticker").agg(*model_aggs, *rmse_by_split(residual))


def feature_drift(split_df: DataFrame) -> DataFrame:
    """Measure distribution drift between each ticker's train and test prices."""
    train_stats = summarize_series(
        split_df.filter(is_train()),
        TICKER,
        *feature_moments("open", "open"),
        *target_range("open", "open"),
        *target_range("close", "close"),
    )

    def out_of_range_fraction(price: str) -> Column:
        in_range = col(price).between(col(f"{price}_min"), col(f"{price}_max"))
        return (count_if(~in_range) / count("*")).alias(f"{price}_outside")

    shift = try_divide(avg(col("open") - col("open_mean")), F.max("open_std"))
    drift_metrics = (
        join_summary(split_df.filter(~is_train()), train_stats)
        .groupBy("ticker")
        .agg(
            shift.alias("open_shift"),
            out_of_range_fraction("open"),
            out_of_range_fraction("close"),
        )
    )
    return drift_metrics.join(_ks_distance(split_df), "ticker")


def _fit_linear_models(train_df: DataFrame) -> DataFrame:
    date = col("date_numeric").cast("double")
    price = col("open")
    close = col("close")
    date_var = var_pop(date)
    open_var = var_pop(price)
    cov = covar_pop(date, price)
    date_y_cov = covar_pop(date, close)
    open_y_cov = covar_pop(price, close)
    is_solvable = (
        ~is_constant(date)
        & ~is_constant(price)
        & (F.abs(cov) <= MAX_FEATURE_CORRELATION * sqrt(date_var * open_var))
    )
    determinant = when(is_solvable, date_var * open_var - cov * cov)
    return summarize_series(
        train_df,
        TICKER,
        avg(date).alias("date_mean"),
        avg(price).alias("open_mean"),
        avg(close).alias("close_mean"),
        try_divide(date_y_cov * open_var - open_y_cov * cov, determinant).alias(
            "date_coef"
        ),
        try_divide(open_y_cov * date_var - date_y_cov * cov, determinant).alias(
            "open_coef"
        ),
    )


def _ks_distance(split_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each ticker's train and test open prices."""

    def count_by_price(df: DataFrame) -> DataFrame:
        return split_counts(df, ["ticker", "open"])

    def diff_cdfs(prices: DataFrame, groups: OrderedGroups) -> DataFrame:
        running = groups.scan(
            prices, {"train": col("train_rows"), "test": col("test_rows")}
        )
        cdf_diff = try_divide("train", "train_total") - try_divide("test", "test_total")
        return running.select("ticker", F.abs(cdf_diff).alias("apart"))

    diffs = over_ordered_groups(
        split_df, TICKER, ["open"], diff_cdfs, merge_ties=count_by_price
    )
    return diffs.groupBy("ticker").agg(F.max("apart").alias("ks_distance"))
