"""Model lifecycle jobs: training, forecasting, warm starting, promotion and retraining."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tickerflow import schemas
from tickerflow.functions.numeric import is_finite, root_mean_squared_error
from tickerflow.functions.scaling import scale_open
from tickerflow.models import registry
from tickerflow.models.forecasting import (
    backtest,
    forecast_close,
    scaled_errors,
    score_splits,
)
from tickerflow.models.scoring import RESET
from tickerflow.models.training import Training, continue_training, fit_close_models
from tickerflow.operators.evaluation import rmse_by_split
from tickerflow.operators.features import is_train, split_history
from tickerflow.plans.inputs import (
    iter_ticker_batches,
    read_days_to_predict,
    read_history,
)
from tickerflow.plans.maintenance import merge_into_history
from tickerflow.sources.parquet import ParquetTable
from tickerflow.sources.tables import Location, overwrite_table, read_table
from tickerflow.workspace import materialize

FITTED_MODELS = f"{schemas.CLOSE_MODELS}, train_rows bigint"
# Approximate number of training tasks per core between writes to the model table.
TASKS_PER_CORE_AND_WRITE = 8


@dataclass(frozen=True)
class DegradationThresholds:
    """Thresholds for detecting model degradation on the most ``recent`` fraction of ticker rows.

    A model is flagged for drift if more than ``drift_share`` of the recent opens are over
    ``drift_deviations`` standard deviations from the training mean. It is flagged for error if its
    RMSE on the recent rows exceeds ``error_growth`` times its RMSE on the earlier rows.
    """

    recent: float = 0.1
    drift_deviations: float = 3.0
    drift_share: float = 0.5
    error_growth: float = 2.0


def fit_models(
    spark: SparkSession,
    *,
    history: Location,
    models: str,
    training: Training = Training(),
) -> DataFrame:
    """Train and save a model for each ticker that is not yet in the model table."""
    table = ParquetTable(spark, models, FITTED_MODELS)
    pending = read_history(spark, history).join(table.read_or_empty(), "ticker", "anti")
    config = training.sized_for(pending)
    cores = spark.sparkContext.defaultParallelism
    num_batches = math.ceil(config.tasks / (cores * TASKS_PER_CORE_AND_WRITE))
    for batch in iter_ticker_batches(pending, num_batches):
        fitted = fit_close_models(split_history(batch), config.share(1 / num_batches))
        table.append(registry.assign_new_versions(fitted, table.read_or_empty()))
    return table.read()


def forecast_from_saved(
    spark: SparkSession,
    *,
    history: Location,
    models: str,
    predictions: Location,
    report: str,
    sizes: Sequence[int] = registry.STANDARD_SIZES,
) -> DataFrame:
    """Populate the prediction table using each ticker's current model and latest finite open.

    Each row also records the ``open`` and ``model_id`` used for its prediction. Unusable models
    are listed in ``report``.
    """
    saved_models = read_table(spark, models, schemas.CLOSE_MODELS)
    overwrite_table(registry.unusable_models(saved_models, sizes), report)
    forecasts = forecast_close(
        read_days_to_predict(spark, predictions),
        read_history(spark, history).filter(is_finite("open")),
        registry.current_models(saved_models, sizes).select(registry.NETWORK_COLUMNS),
    )
    output_df = forecasts.select(*schemas.PREDICTION_COLUMNS, "open", "model_id")
    return overwrite_table(output_df, predictions)


def promote_models(
    spark: SparkSession,
    *,
    history: Location,
    models: str,
    current: str,
    sizes: Sequence[int] = registry.STANDARD_SIZES,
) -> DataFrame:
    """Backtest each valid saved model on its test split and promote the best one per ticker."""
    validated = registry.validate_models(
        read_table(spark, models, schemas.CLOSE_MODELS), sizes
    )
    valid_models = validated.filter(col("fault").isNull()).select(
        registry.NETWORK_COLUMNS
    )
    scored = backtest(split_history(read_history(spark, history)), valid_models)
    metrics = _price_errors(scored, "model_id", "test_rmse")
    evaluated = validated.select("model_id", "ticker", "fault").join(
        metrics, "model_id", "left"
    )
    statuses = registry.assign_version_status(materialize(evaluated, "model-tests"))
    promoted = statuses.filter(col("status") == "promoted")
    overwrite_table(validated.join(promoted, "model_id", "semi").drop("fault"), current)
    return statuses


def warm_start(
    spark: SparkSession, *, history: Location, models: str, epochs: int = 5
) -> DataFrame:
    """Continue training each ticker's current model and append the result as a new version.

    Returns the scaled train RMSE before and after training, and the test RMSE after training, for
    each parent ``model_id``.
    """
    history_df = read_history(spark, history)
    split_df = split_history(history_df)
    table = ParquetTable(spark, models, schemas.CLOSE_MODELS)
    saved_models = table.read()
    parents = registry.current_models(saved_models).withColumnRenamed(
        "model_id", "parent_id"
    )
    train_df = split_df.filter(is_train())
    trained = continue_training(
        train_df, parents.drop("trained_at"), Training(epochs).sized_for(history_df)
    )
    new_versions = table.append(
        registry.assign_new_versions(
            trained.drop("moments", "squared_error"), saved_models
        )
    )
    metrics_before = scaled_errors(train_df, parents, RESET).select(
        "ticker", "train_rmse"
    )
    metrics_after = scaled_errors(split_df, new_versions, RESET)
    return (
        new_versions.select("ticker", col("parent_id").alias("model_id"), "updates")
        .join(metrics_before.withColumnRenamed("train_rmse", "rmse_before"), "ticker")
        .join(metrics_after.withColumnRenamed("train_rmse", "rmse_after"), "ticker")
    )


def retrain_degraded(
    spark: SparkSession,
    *,
    history: Location,
    bars: str,
    models: str,
    report: str,
    training: Training = Training(),
    degradation: DegradationThresholds = DegradationThresholds(),
) -> DataFrame:
    """Run the daily model cycle: upsert new bars, retrain degraded models and promote better ones.

    Candidates are trained with the recent rows held out. A candidate is appended to the model table
    only if it outperforms the current model on that holdout; otherwise it is rolled back. Each
    ticker's decision is written to ``report``.
    """
    merge_into_history(spark, history=history, bars=bars)
    history_df = read_history(spark, history)
    split_df = split_history(history_df, degradation.recent)
    table = ParquetTable(spark, models, schemas.CLOSE_MODELS)
    saved_models = table.read()
    current = registry.current_models(
        saved_models, [*registry.STANDARD_SIZES, training.hidden]
    )
    health = materialize(model_health(split_df, current, degradation), "model-health")
    retrain_df = split_df.join(
        health.filter(col("reason").isNotNull()), "ticker", "semi"
    )
    candidates = materialize(
        fit_close_models(retrain_df, training.sized_for(history_df)), "candidates"
    )
    scored = backtest(retrain_df, candidates.select("ticker", "scaler", "weights"))
    metrics = health.join(
        _price_errors(scored, "ticker", "candidate_rmse"), "ticker", "left"
    )
    decision = (
        when(col("reason").isNull(), "kept")
        .when(col("candidate_rmse").isNull(), "too_short")
        .when(col("candidate_rmse") >= col("recent_rmse"), "rolled_back")
        .otherwise("promoted")
    )
    report_df = overwrite_table(metrics.withColumn("decision", decision), report)
    promoted = candidates.join(
        report_df.filter(col("decision") == "promoted"), "ticker", "semi"
    )
    table.append(registry.assign_new_versions(promoted, saved_models))
    return report_df


def model_health(
    split_df: DataFrame, current: DataFrame, thresholds: DegradationThresholds
) -> DataFrame:
    """Compute drift and price RMSE for each ticker's model, with the ``reason`` to retrain, if any."""
    models = current.select(
        *registry.NETWORK_COLUMNS, col("scaler").alias("trained_on")
    )
    is_outlier = F.abs(scale_open(scaler="trained_on")) > thresholds.drift_deviations
    earlier_rmse, recent_rmse = rmse_by_split(col("predicted") - col("close"))
    metrics = (
        score_splits(split_df, models, RESET, "close")
        .groupBy("ticker", "model_id")
        .agg(
            avg(when(~is_train(), is_outlier.cast("double"))).alias("drift_share"),
            earlier_rmse.alias("earlier_rmse"),
            recent_rmse.alias("recent_rmse"),
        )
    )
    reason = (
        when(col("model_id").isNull(), "no_model")
        .when(col("drift_share") > thresholds.drift_share, "drift")
        .when(
            col("recent_rmse") > col("earlier_rmse") * thresholds.error_growth, "error"
        )
    )
    tickers = split_df.select("ticker").distinct()
    return tickers.join(metrics, "ticker", "left").withColumn("reason", reason)


def _price_errors(scored: DataFrame, group_col: str, output_col: str) -> DataFrame:
    rmse = root_mean_squared_error(col("predicted") - col("actual"))
    return scored.groupBy(group_col).agg(rmse.alias(output_col))
