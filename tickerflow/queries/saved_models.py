"""Queries that score, compare and update the saved models."""

from pyspark.sql import DataFrame, SparkSession

from tickerflow.models import forecasting, registry
from tickerflow.models.scoring import CARRY, RESET
from tickerflow.plans import model_cycle
from tickerflow.queries import sql
from tickerflow.queries.common import read_train_test_split, create_working_copy
from tickerflow.schemas import DAY_KEY
from tickerflow.sources.tables import dataset_path, read_dataset
from tickerflow.workspace import scratch_folder


def score_models_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every history row with the current model, running each split as one sequence."""
    splits = read_train_test_split(spark, data_dir)
    models = _current_networks(spark, data_dir)
    scored = forecasting.score_splits(splits, models, CARRY, "row_id")
    return scored.select("row_id", "ticker", "split", "model_id", "output")


def backtest_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted test-set closes from the current models, without retraining."""
    scored = forecasting.backtest(
        read_train_test_split(spark, data_dir), _current_networks(spark, data_dir)
    )
    return scored.select("row_id", *DAY_KEY, "model_id", "actual", "predicted")


BACKTEST_STORED_MODELS_SQL = f"""
WITH {sql.SPLITS}, {sql.MODELS},
tests AS (SELECT * FROM splits JOIN newest USING (ticker) WHERE split = 'test')
SELECT row_id, ticker, date_numeric, model_id, close AS actual, predicted
FROM ({sql.zero_state_outputs("tests", "row_id, ticker, date_numeric, close")})
"""


def model_error_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current model's train and test error, both row by row and as a sequence."""
    splits = read_train_test_split(spark, data_dir)
    models = _current_networks(spark, data_dir)
    stateless_errors = forecasting.errors_by_split(splits, models, RESET)
    return stateless_errors.unionByName(
        forecasting.errors_by_split(splits, models, CARRY)
    )


def forecast_from_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a stored copy of the prediction table from the current models and latest opens."""
    forecasts = model_cycle.forecast_from_saved(
        spark,
        history=dataset_path(data_dir, "price_history"),
        models=dataset_path(data_dir, "close_models"),
        predictions=create_working_copy(spark, data_dir, "prediction_days"),
        report=scratch_folder(spark, "unusable-models"),
    )
    return forecasts.select(
        "ticker", "date", "date_numeric", "open", "model_id", "prediction"
    )


FORECAST_FROM_STORED_MODELS_SQL = f"""
WITH {sql.MODELS},
opens AS (
    SELECT ticker, arg_max(open, (date_numeric, row_id)) AS open
    FROM price_history WHERE isfinite(open) GROUP BY ticker),
days AS (
    SELECT DISTINCT ticker, date_numeric, open, model_id
    FROM prediction_days LEFT JOIN opens USING (ticker) LEFT JOIN newest USING (ticker))
SELECT ticker, {sql.DATE} AS date, date_numeric, open, days.model_id, predicted AS prediction
FROM days LEFT JOIN ({sql.zero_state_outputs("days", "ticker, date_numeric")})
    USING (ticker, date_numeric)
"""


def point_in_time_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each history row with the model current as of its date, avoiding look-ahead bias."""
    valid_models = registry.filter_valid_models(
        read_dataset(spark, data_dir, "close_models")
    )
    return forecasting.score_as_of(
        read_dataset(spark, data_dir, "price_history"), valid_models
    )


POINT_IN_TIME_SCORING_SQL = f"""
WITH {sql.MODELS},
assigned AS (
    SELECT row_id, p.ticker, date_numeric, open, close,
           arg_max(model_id, (trained_at, model_id)) AS model_id
    FROM price_history p
    LEFT JOIN usable u ON p.ticker = u.ticker AND epoch_us(trained_at) < epoch_us({sql.DATE})
    WHERE isfinite(open) GROUP BY ALL)
SELECT row_id, ticker, date_numeric, close, assigned.model_id, predicted
FROM assigned LEFT JOIN ({sql.zero_state_outputs("assigned", "row_id")}) USING (row_id)
"""


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model's test error and status, and store promoted models as current."""
    return model_cycle.promote_models(
        spark,
        history=dataset_path(data_dir, "price_history"),
        models=dataset_path(data_dir, "close_models"),
        current=scratch_folder(spark, "current-models"),
    )


MODEL_PROMOTION_SQL = f"""
WITH {sql.SPLITS}, {sql.MODELS},
tests AS (SELECT splits.*, model_id FROM splits JOIN usable USING (ticker) WHERE split = 'test'),
errors AS (
    SELECT model_id, ticker, sqrt(avg((predicted - close) ** 2)) AS test_rmse
    FROM ({sql.zero_state_outputs("tests", "row_id, ticker, close")}) GROUP BY ALL),
tied AS (
    SELECT * FROM errors
    QUALIFY test_rmse <= min(test_rmse) OVER (PARTITION BY ticker) * (1 + 1e-12))
SELECT model_id, ticker, test_rmse,
       CASE WHEN model_id NOT IN (SELECT model_id FROM usable) THEN 'broken'
            WHEN test_rmse IS NULL THEN 'untested'
            WHEN model_id IN (SELECT max(model_id) FROM tied GROUP BY ticker) THEN 'promoted'
            ELSE 'retired' END AS status
FROM close_models LEFT JOIN errors USING (model_id, ticker)
"""


def warm_start_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train current models five more epochs, save new versions and report before/after errors."""
    report = model_cycle.warm_start(
        spark,
        history=dataset_path(data_dir, "price_history"),
        models=create_working_copy(spark, data_dir, "close_models"),
    )
    return report.select(
        "ticker", "model_id", "updates", "rmse_before", "rmse_after", "test_rmse"
    )


def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's model health after new bars, and whether retraining replaced it."""
    return model_cycle.retrain_degraded(
        spark,
        history=create_working_copy(spark, data_dir, "price_history"),
        bars=dataset_path(data_dir, "raw_bars"),
        models=create_working_copy(spark, data_dir, "close_models"),
        report=scratch_folder(spark, "model-decisions"),
    )


def _current_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    saved_models = read_dataset(spark, data_dir, "close_models")
    return registry.current_models(saved_models).select(registry.NETWORK_COLUMNS)
