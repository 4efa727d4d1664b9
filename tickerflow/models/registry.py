"""Model registry: validation, versioning and promotion of saved models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    col,
    concat,
    current_timestamp,
    date_add,
    floor,
    lead,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from tickerflow.functions.dates import date_key, utc_date
from tickerflow.functions.numeric import is_finite
from tickerflow.models import lstm
from tickerflow.operators.history import join_periods
from tickerflow.operators.keyed import latest_per_key, with_next_ids
from tickerflow.schemas import MODEL_COLUMNS, SCALER_FIELDS

# Hidden sizes allowed for saved models, unless a job overrides them.
STANDARD_SIZES = (lstm.HIDDEN,)
# Model columns required for scoring.
NETWORK_COLUMNS = ["ticker", "model_id", "scaler", "weights"]
# Relative tolerance within which two errors count as a tie.
TIE_TOLERANCE = 1e-12

_MAX_DATE_KEY = 99_999_999


def validate_models(
    models: DataFrame, sizes: Sequence[int] = STANDARD_SIZES
) -> DataFrame:
    """Add a ``fault`` column with each model's first failed check, or null if it is valid."""
    scaler_values = array(*(f"scaler.{name}" for name in SCALER_FIELDS))
    failure_reason = (
        when(col("weights").isNull(), "no_weights")
        .when(~size("weights").isin(*map(lstm.weight_count, sizes)), "wrong_size")
        .when(~_all_finite(col("weights")), "bad_weight")
        .when(~_all_finite(scaler_values), "bad_scaler")
    )
    return models.withColumn("fault", failure_reason)


def filter_valid_models(
    models: DataFrame, sizes: Sequence[int] = STANDARD_SIZES
) -> DataFrame:
    """Return the models that pass validation."""
    return validate_models(models, sizes).filter(col("fault").isNull()).drop("fault")


def unusable_models(
    models: DataFrame, sizes: Sequence[int] = STANDARD_SIZES
) -> DataFrame:
    """Return a report of the models that fail validation."""
    invalid_models = validate_models(models, sizes).filter(col("fault").isNotNull())
    return invalid_models.select("model_id", "ticker", "trained_at", "fault")


def current_models(
    models: DataFrame, sizes: Sequence[int] = STANDARD_SIZES
) -> DataFrame:
    """Return the latest valid model for each ticker."""
    return latest_per_key(filter_valid_models(models, sizes), ["ticker"], ["model_id"])


def zero_recurrent_weights(models: DataFrame) -> DataFrame:
    """Zero out the recurrent weights, which are unused when scoring from zero state.

    They make up most of a model's weights, and zeros compress to almost nothing in a shuffle.
    """
    num_weights = size("weights")
    # Mirrors ``lstm.hidden_units`` and ``lstm.unpack_weights``.
    hidden = floor((sqrt(16 * num_weights + 273) - 17) / 8).cast("int")
    num_input_weights = 4 * hidden * lstm.INPUTS
    num_recurrent_weights = 4 * hidden * hidden
    weights = concat(
        F.slice("weights", 1, num_input_weights),
        array_repeat(lit(0.0), num_recurrent_weights),
        F.slice("weights", num_input_weights + num_recurrent_weights + 1, num_weights),
    )
    return models.withColumn("weights", weights)


def join_model_as_of(
    df: DataFrame, valid_models: DataFrame, salt_cols: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Add the ``model_id`` of the latest model trained before each row's UTC day, or null."""
    valid_from = date_key(date_add(utc_date("trained_at"), 1))
    versions_df = valid_models.groupBy("ticker", valid_from.alias("_from")).agg(
        F.max(struct("trained_at", "model_id"))["model_id"].alias("model_id")
    )
    version_window = Window.partitionBy("ticker").orderBy("_from")
    valid_until = lead("_from", default=_MAX_DATE_KEY).over(version_window)
    return join_periods(df, versions_df.withColumn("_until", valid_until), salt_cols)


def assign_version_status(metrics_df: DataFrame) -> DataFrame:
    """Assign a ``status`` to rows of ``model_id``, ``ticker``, ``fault`` and ``test_rmse``.

    For each ticker, the model with the lowest test RMSE is promoted, with ties going to the latest
    version. The others are marked broken, untested or retired.
    """
    test_rmse = col("test_rmse")
    min_rmse_df = metrics_df.groupBy("ticker").agg(F.min(test_rmse).alias("lowest"))
    best_df = (
        metrics_df.join(min_rmse_df, "ticker")
        .filter(test_rmse <= col("lowest") * (1 + TIE_TOLERANCE))
        .groupBy("ticker")
        .agg(F.max("model_id").alias("best"))
    )
    status = (
        when(col("fault").isNotNull(), "broken")
        .when(test_rmse.isNull(), "untested")
        .when(col("model_id") == col("best"), "promoted")
        .otherwise("retired")
    )
    joined_df = metrics_df.join(best_df, "ticker", "left")
    return joined_df.select("model_id", "ticker", test_rmse, status.alias("status"))


def assign_new_versions(new_models: DataFrame, existing_models: DataFrame) -> DataFrame:
    """Assign each new model a ``trained_at`` timestamp and an id above all existing ids."""
    versioned_df = with_next_ids(new_models, "model_id", existing_models)
    extra_cols = [name for name in new_models.columns if name not in MODEL_COLUMNS]
    return versioned_df.withColumn("trained_at", current_timestamp()).select(
        *MODEL_COLUMNS, *extra_cols
    )


def _all_finite(values: Column) -> Column:
    # When the value is absent, array_contains returns null if and only if the array has a null.
    no_nulls = array_contains(values, float("inf")).isNotNull()
    return no_nulls & is_finite(array_min(values)) & is_finite(array_max(values))
