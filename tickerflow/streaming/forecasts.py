"""Streaming forecast jobs: quote scoring, evaluation against new bars, and online training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, sqrt

from tickerflow import schemas
from tickerflow.functions.numeric import is_finite
from tickerflow.models.registry import NETWORK_COLUMNS, current_models
from tickerflow.models.scoring import score_days
from tickerflow.models.training import Training, continue_training
from tickerflow.operators.bars import deduplicate_bars, normalize_bars
from tickerflow.operators.features import is_usable, order_series
from tickerflow.operators.joins import join_salted
from tickerflow.operators.keyed import latest_per_key
from tickerflow.operators.outcomes import with_outcome
from tickerflow.operators.predictions import distinct_forecasts
from tickerflow.operators.quotes import last_quote_per_day
from tickerflow.schemas import DAY_KEY
from tickerflow.sources.parquet import ParquetTable
from tickerflow.sources.tables import read_table
from tickerflow.streaming.runner import Sink, quarantine_late_rows, upsert
from tickerflow.workspace import cached, materialize

CLOSES = f"{schemas.DAYS}, bar_id bigint, close double"
OUTCOMES = f"forecast_id bigint, {schemas.DAYS}, prediction double, actual double, error double"
LEARNING_MODELS = (
    f"{schemas.CLOSE_MODELS}, moments array<double>, updates bigint, squared_error double, "
    "last_bar_id bigint"
)

_CLOSE_COLUMNS = [*DAY_KEY, "bar_id", "close"]
_FORECAST_COLUMNS = ["forecast_id", *DAY_KEY, "prediction"]


def stream_quote_forecast(quotes: DataFrame, *, models: str, output: str) -> list[Sink]:
    """Forecast each day's close from its latest quoted open, using the current model.

    Models are loaded when the job starts; a restart picks up newer ones.
    """
    saved_models = read_table(quotes.sparkSession, models, schemas.CLOSE_MODELS)
    networks = materialize(
        current_models(saved_models).select(NETWORK_COLUMNS), "current-networks"
    )

    def score_batch(batch: DataFrame) -> None:
        scored = score_days(batch, networks)
        upsert(scored.select(*batch.columns, "model_id", "prediction"), output, DAY_KEY)

    latest_quotes = last_quote_per_day(quotes.filter(is_finite("open")))
    return [
        Sink(
            "forecasts", latest_quotes.select(*DAY_KEY, "quote_id", "open"), score_batch
        )
    ]


def stream_forecast_outcomes(
    forecasts: DataFrame, bars: DataFrame, *, output: str, closes: str
) -> list[Sink]:
    """Join each forecast to its day's close and compute the error, regardless of arrival order.

    A stream-stream join would match each forecast with every version of its bar. Instead, the
    ``closes`` table stores the latest close per day, and each batch upserts outcomes for its own
    forecasts and for earlier forecasts of the days that received a bar.
    """

    def upsert_outcomes(batch: DataFrame) -> None:
        close_table = ParquetTable(batch.sparkSession, closes, CLOSES)
        outcome_table = ParquetTable(batch.sparkSession, output, OUTCOMES)
        day_filter = _batch_days_filter(batch)
        new_closes = batch.filter(col("bar_id").isNotNull()).select(_CLOSE_COLUMNS)
        batch_keys = batch.select(*DAY_KEY).distinct()
        stored_closes = (
            close_table.read_or_empty()
            .filter(day_filter)
            .join(batch_keys, DAY_KEY, "semi")
        )
        latest_closes = latest_per_key(
            new_closes.unionByName(stored_closes), DAY_KEY, ["bar_id"]
        )
        actuals = close_table.upsert(latest_closes, DAY_KEY)
        stored_outcomes = (
            outcome_table.read_or_empty()
            .filter(day_filter)
            .join(actuals, DAY_KEY, "semi")
        )
        to_evaluate = batch.select(_FORECAST_COLUMNS).unionByName(
            stored_outcomes.select(_FORECAST_COLUMNS)
        )
        outcomes = with_outcome(distinct_forecasts(to_evaluate), actuals)
        updates = outcomes.select(*_FORECAST_COLUMNS, "actual", "error")
        outcome_table.upsert(updates, ["forecast_id"])

    events = forecasts.select(_FORECAST_COLUMNS).unionByName(
        normalize_bars(bars).select(_CLOSE_COLUMNS), allowMissingColumns=True
    )
    return [Sink("outcomes", events, upsert_outcomes)]


def stream_online_training(
    bars: DataFrame, *, models: str, output: str, quarantine: str | None = None
) -> list[Sink]:
    """Evaluate, then update, each ticker's model on every bar received since it was trained.

    The ``output`` table starts as a copy of the current models and holds all state: the weights,
    optimizer moments, cumulative error and last trained bar id. That id makes reprocessing a batch
    or bar idempotent. A new bar that arrives after a higher id was processed is out of order and
    is written to ``late`` under ``quarantine``, which defaults to a path next to ``output``.
    """
    spark = bars.sparkSession
    model_table = ParquetTable(spark, output, LEARNING_MODELS)
    if not model_table.versions():
        model_table.overwrite(
            current_models(read_table(spark, models, schemas.CLOSE_MODELS))
        )

    def train_batch(batch: DataFrame) -> None:
        table = ParquetTable(batch.sparkSession, output, LEARNING_MODELS)
        model_state = table.read()
        is_new = coalesce(col("bar_id") > col("last_bar_id"), lit(True))
        progress = model_state.select("ticker", "trained_at", "last_bar_id")
        candidates = join_salted(batch, progress, ["ticker"], ["bar_id"])
        candidates = materialize(
            candidates.filter(col("received_at") > col("trained_at")), "due-bars"
        )
        late_bars = candidates.filter(~is_new).select(batch.columns)
        quarantine_late_rows(
            candidates, late_bars, ["bar_id"], quarantine or f"{output}-quarantine"
        )
        new_bars = candidates.filter(is_new).select("bar_id", *DAY_KEY, "open", "close")
        with cached(deduplicate_bars(new_bars)) as training_bars:
            last_bar_ids = training_bars.groupBy("ticker").agg(
                F.max("bar_id").alias("last_bar_id")
            )
            models_to_train = model_state.drop("last_bar_id").join(
                last_bar_ids, "ticker"
            )
            ordered = order_series(training_bars, ["bar_id"])
            table.upsert(
                continue_training(ordered, models_to_train, Training(epochs=1)),
                ["ticker"],
            )

    examples = normalize_bars(bars).filter(is_usable())
    columns = ["bar_id", *DAY_KEY, "open", "close", "received_at"]
    return [Sink("learning", examples.select(columns), train_batch, needs_order=True)]


def compute_online_errors(online_models: DataFrame) -> DataFrame:
    """Return the out-of-sample RMSE of each model with at least one online update."""
    rmse = sqrt(col("squared_error") / col("updates")).alias("rmse")
    return online_models.filter(col("updates") > 0).select(
        "ticker", "model_id", "updates", rmse
    )


def _batch_days_filter(batch: DataFrame) -> Column:
    """Build a predicate on the batch's days so that scans can skip the files of other days.

    The collected list is bounded by the number of calendar days.
    """
    days = batch.agg(collect_set("date_numeric")).first()[0]
    return expr(f"date_numeric IN ({', '.join(map(str, days)) or 'NULL'})")
