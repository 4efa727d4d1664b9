"""Evaluation and inference for trained models: per-split errors, backtests and close forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct

from tickerflow.functions.numeric import (
    is_finite,
    root_mean_squared_error,
    zero_if_negligible,
)
from tickerflow.functions.scaling import feature_moments
from tickerflow.models.registry import (
    NETWORK_COLUMNS,
    join_model_as_of,
    zero_recurrent_weights,
)
from tickerflow.models.scoring import RESET, score_close_models, score_days
from tickerflow.operators.evaluation import compute_regression_error, rmse_by_split
from tickerflow.operators.features import (
    TICKER,
    are_series_short,
    is_train,
    order_series,
)
from tickerflow.operators.predictions import attach_latest_open
from tickerflow.schemas import DAY_KEY


def score_splits(
    split_df: DataFrame, models: DataFrame, state: str, *extra_cols: str
) -> DataFrame:
    """Score each split from zero state, selecting only the required columns and ``extra_cols``."""
    input_df = split_df.select(
        "ticker", "split", "pos", "date_numeric", "open", *extra_cols
    )
    return score_close_models(input_df, models, state, restart_on=["split"])


def scaled_errors(split_df: DataFrame, models: DataFrame, state: str) -> DataFrame:
    """Compute each ticker's ``train_rmse`` and ``test_rmse`` in its model's scaled units."""
    model_params_df = models.select("ticker", "scaler", "weights")
    scored_df = score_splits(split_df, model_params_df, state, "close")
    return scored_df.groupBy("ticker").agg(
        *rmse_by_split(col("output") - col("target"))
    )


def errors_by_split(split_df: DataFrame, models: DataFrame, state: str) -> DataFrame:
    """Compute scaled error metrics, with one row per ticker, saved model and split."""
    scored_df = score_splits(split_df, models, state, "close")
    group_cols = ["ticker", "split", "state", "model_id"]
    with_state_df = scored_df.withColumn("state", lit(state))
    return compute_regression_error(
        with_state_df, group_cols, col("output") - col("target")
    )


def backtest(
    split_df: DataFrame,
    models: DataFrame,
    state: str = RESET,
    keys: Sequence[str] = TICKER,
) -> DataFrame:
    """Return the ``actual`` and ``predicted`` close for every test row that has a model."""
    test_df = split_df.filter(~is_train()).select(
        *keys, "pos", "row_id", "date_numeric", "open", "close"
    )
    return score_close_models(test_df, models, state, keys).withColumnRenamed(
        "close", "actual"
    )


def evaluate_test_errors(
    split_df: DataFrame, models: DataFrame, keys: Sequence[str] = TICKER
) -> DataFrame:
    """Compute test RMSE in price units per series and hidden size, along with two baselines.

    The ``naive_rmse`` baseline predicts the day's open, and ``mean_rmse`` the mean training close.
    """
    means_df = (
        split_df.filter(is_train())
        .groupBy(*keys)
        .agg(feature_moments("close", "close")[0])
    )
    model_params_df = models.select(*keys, "hidden", "train_rows", "scaler", "weights")
    scored_df = backtest(
        split_df, model_params_df.join(means_df, list(keys)), keys=keys
    )
    prediction_cols = {
        "model_rmse": "predicted",
        "naive_rmse": "open",
        "mean_rmse": "close_mean",
    }
    rmse_exprs = [
        zero_if_negligible(root_mean_squared_error(col(column) - col("actual"))).alias(
            metric
        )
        for metric, column in prediction_cols.items()
    ]
    test_row_count = count("*").alias("test_rows")
    return scored_df.groupBy(*keys, "hidden", "train_rows").agg(
        test_row_count, *rmse_exprs
    )


def score_as_of(history_df: DataFrame, valid_models: DataFrame) -> DataFrame:
    """Add ``predicted`` to every row with a finite open, using its point-in-time model, if any."""
    columns = ["row_id", *DAY_KEY, "close"]
    ordered_df = order_series(
        history_df.filter(is_finite("open")).select(*columns, "open")
    )
    # Salting splits only very long series. The rest stay co-located until packed into segments.
    salt_cols = [] if are_series_short(ordered_df) else ["salt"]
    joined_df = join_model_as_of(ordered_df, valid_models, salt_cols).drop(
        "series_rows", "salt"
    )
    models = zero_recurrent_weights(valid_models.select(NETWORK_COLUMNS))
    scored_df = score_close_models(
        joined_df, models, keys=["ticker", "model_id"], keep_unscored=True
    )
    return scored_df.select(*columns, "model_id", "predicted")


def forecast_close(
    days_df: DataFrame,
    history_df: DataFrame,
    models: DataFrame,
    state: str = RESET,
    refit_input_scaler: bool = False,
) -> DataFrame:
    """Add the ticker's latest ``open`` and the resulting ``prediction`` to each distinct day.

    With ``refit_input_scaler``, a ticker's forecast days are standardized using their own
    statistics, like a separate split. A single day then scales to (0, 0) for any date and open.
    """
    input_df = attach_latest_open(days_df, history_df, may_repeat=False).drop(
        "open_date_numeric"
    )
    if refit_input_scaler:
        moments = [
            *feature_moments("date_numeric", "date"),
            *feature_moments("open", "open"),
        ]
        stats_df = input_df.groupBy("ticker").agg(struct(*moments).alias("own"))
        scaler = struct("own.*", "scaler.close_min", "scaler.close_max").alias("scaler")
        models = models.join(stats_df, "ticker").select(
            *models.drop("scaler").columns, scaler
        )
    return score_days(input_df, models, state)
