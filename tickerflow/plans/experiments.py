"""Jobs for alternative ways to train and evaluate close forecasts on the stored history."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number

from tickerflow import schemas
from tickerflow.functions.numeric import integer_divide
from tickerflow.models import direction, pooled, sequence
from tickerflow.models.forecasting import evaluate_test_errors, scaled_errors
from tickerflow.models.registry import assign_new_versions
from tickerflow.models.scoring import CARRY
from tickerflow.models.training import Training, fit_close_models
from tickerflow.operators.features import (
    chronological_split,
    is_train,
    order_series,
    scale_on_train,
    select_features,
    split_after,
    split_history,
)
from tickerflow.plans.inputs import read_history
from tickerflow.sources.parquet import ParquetTable
from tickerflow.sources.tables import Location, overwrite_table
from tickerflow.workspace import materialize

# Shorter series leave too few rows to evaluate a model.
MIN_SERIES_ROWS = 20
VALIDATION_SIZE = 0.2
# Each series is divided into this many equal periods; each walk-forward fold tests on one.
PERIODS = 10


def walk_forward(
    spark: SparkSession,
    *,
    history: Location,
    folds: int = 3,
    training: Training = Training(),
) -> DataFrame:
    """Run walk-forward validation on the last ``folds`` periods, retraining on all prior rows."""
    if not 1 <= folds < PERIODS:
        raise ValueError(f"There can be 1 to {PERIODS - 1} folds.")
    rows = materialize(
        order_series(select_features(read_history(spark, history))), "ordered"
    )
    series_length = col("series_rows")
    test_period = col("fold") + (PERIODS - folds)
    fold_rows = (
        rows.filter(series_length >= MIN_SERIES_ROWS)
        .withColumn("fold", explode(F.sequence(lit(1), lit(folds))))
        .filter(col("pos") < integer_divide(series_length * test_period, PERIODS))
    )
    split = split_after(
        fold_rows, integer_divide(series_length * (test_period - 1), PERIODS)
    )
    keys = ["ticker", "fold"]
    models = fit_close_models(split, training.sized_for(split.filter(is_train())), keys)
    return evaluate_test_errors(split, models, keys).drop("hidden")


def search_hidden_size(
    spark: SparkSession,
    *,
    history: Location,
    models: str,
    sizes: Sequence[int] = (8, 16, 32),
    training: Training = Training(),
) -> DataFrame:
    """Select each ticker's hidden size by validation RMSE and save the best models.

    Validation uses the last training rows; the test set is held out. Ties go to the smaller size.
    """
    rows = read_history(spark, history)
    train = split_history(rows).filter(
        is_train() & (col("series_rows") >= MIN_SERIES_ROWS)
    )
    train_series = train.withColumn("series_rows", col("train_rows"))
    split = chronological_split(train_series, VALIDATION_SIZE)
    fitted = [
        fit_close_models(split, config)
        for config in training.sized_for_each(sizes, rows)
    ]
    candidates = materialize(reduce(DataFrame.unionByName, fitted), "size-candidates")
    by_rmse = Window.partitionBy("ticker").orderBy("model_rmse", "hidden")
    errors = evaluate_test_errors(split, candidates).drop("naive_rmse")
    ranked = materialize(
        errors.withColumn("chosen", row_number().over(by_rmse) == 1), "sizes"
    )
    _replace_models(
        candidates.join(ranked.filter("chosen"), ["ticker", "hidden"], "semi"), models
    )
    column_renames = {"test_rows": "validation_rows", "model_rmse": "validation_rmse"}
    return ranked.withColumnsRenamed(column_renames)


def train_sequences(
    spark: SparkSession,
    *,
    history: Location,
    models: str,
    training: Training = Training(sequence.EPOCHS),
) -> DataFrame:
    """Train and save a stateful sequence model for each ticker, and report its errors."""
    rows = read_history(spark, history)
    split = split_history(rows)
    saved = _replace_models(
        sequence.fit_sequence_models(split, training.sized_for(rows)), models
    )
    return saved.join(scaled_errors(split, saved, CARRY), "ticker")


def train_pooled(
    spark: SparkSession,
    *,
    history: Location,
    weights: str,
    pooling: pooled.PooledTrainingConfig = pooled.PooledTrainingConfig(),
) -> DataFrame:
    """Train one network on the training rows of all tickers, and score every row with it.

    One checkpoint row per completed epoch is written to ``weights`` so interrupted runs can resume.
    """
    scaled = scale_on_train(split_history(read_history(spark, history)))
    checkpoints = ParquetTable(spark, weights, pooled.EPOCH_SCHEMA)
    fitted = pooled.fit_pooled_model(scaled.filter(is_train()), checkpoints, pooling)
    return pooled.score_pooled(scaled, fitted).select(
        "row_id",
        *schemas.DAY_KEY,
        "split",
        col("close_scaled").alias("target"),
        "output",
    )


def classify_direction(
    spark: SparkSession, *, history: Location, model: str
) -> DataFrame:
    """Train and save a classifier for whether a day closes higher, then score the test set."""
    split = split_history(read_history(spark, history))
    examples = materialize(direction.direction_examples(split), "direction-examples")
    fitted = direction.fit_direction_model(examples.filter(is_train()))
    overwrite_table(fitted.as_table(spark), model)
    test = examples.filter(~is_train())
    return test.select(
        "row_id", *schemas.DAY_KEY, "up", fitted.probability().alias("probability")
    )


def _replace_models(models: DataFrame, location: str) -> DataFrame:
    table = ParquetTable(models.sparkSession, location, schemas.CLOSE_MODELS)
    return table.overwrite(assign_new_versions(models, table.read_or_empty()))
