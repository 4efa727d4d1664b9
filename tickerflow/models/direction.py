"""A single classifier for all tickers that predicts, at the open, whether the close is higher."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    lit,
    tanh,
)

from tickerflow.functions.numeric import finite_or_null, relative_change
from tickerflow.operators.averages import ticker_day_window
from tickerflow.operators.history import last_row_per_day
from tickerflow.operators.joins import join_salted
from tickerflow.schemas import DAY_KEY

FEATURES = ("opening_gap", "last_move", "stretch", "up_tilt")
RECENT_DAYS = 20
# Lower bound on a ticker's mean absolute intraday return, which is used to normalize price changes.
MIN_TYPICAL_MOVE = 0.002
PENALTY = 0.001

_DIGITS = 6


@dataclass(frozen=True)
class DirectionModel:
    """A logistic regression on ``FEATURES``. The untrained default always predicts 0.5."""

    intercept: float = 0.0
    coefficients: tuple[float, ...] = (0.0,) * len(FEATURES)

    def probability(self) -> Column:
        """Return the predicted probability that a row's close is above its open."""
        terms = (
            col(name) * weight for name, weight in zip(FEATURES, self.coefficients)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with the intercept and one coefficient per feature."""
        values = map(lit, (self.intercept, *self.coefficients))
        return (
            spark.range(1, numPartitions=1).select(*values).toDF("intercept", *FEATURES)
        )


def direction_examples(split_df: DataFrame) -> DataFrame:
    """Build each row's ``up`` label and its features, which use only its open and prior days.

    History is deduplicated to one row per ticker and day before windowing, so a duplicated day
    cannot leak its own close into its features.
    """
    lookback_window = ticker_day_window().rowsBetween(-RECENT_DAYS, -1)
    intraday_return = relative_change("close", "open")
    is_up = col("close") > col("open")
    lagged_df = last_row_per_day(
        split_df.select(*DAY_KEY, "row_id", "open", "close")
    ).select(
        *DAY_KEY,
        lag("close").over(ticker_day_window()).alias("last_close"),
        lag(intraday_return).over(ticker_day_window()).alias("last_move"),
        avg("close").over(lookback_window).alias("mean_close"),
        avg(F.abs(intraday_return)).over(lookback_window).alias("typical_move"),
        avg(is_up.cast("double") - 0.5).over(lookback_window).alias("up_tilt"),
    )
    return join_salted(split_df, lagged_df, DAY_KEY, ["row_id"]).select(
        "row_id",
        *DAY_KEY,
        "split",
        is_up.alias("up"),
        _normalize_change(relative_change("open", "last_close")).alias("opening_gap"),
        _normalize_change(col("last_move")).alias("last_move"),
        _normalize_change(
            relative_change("open", "mean_close") / RECENT_DAYS**0.5
        ).alias("stretch"),
        coalesce("up_tilt", lit(0.0)).alias("up_tilt"),
    )


def fit_direction_model(examples_df: DataFrame) -> DirectionModel:
    """Fit a distributed logistic regression. It uses no randomness, so it needs no seed."""
    if examples_df.isEmpty():
        return DirectionModel()
    train_df = examples_df.select(
        array_to_vector(array(*FEATURES)), col("up").cast("double")
    )
    estimator = LogisticRegression(regParam=PENALTY, family="binomial")
    model = estimator.fit(train_df.toDF("features", "label"))
    # Round for reproducibility: the last digits depend on task completion order.
    coefficients = model.coefficients.toArray().round(_DIGITS).tolist()
    return DirectionModel(round(model.intercept, _DIGITS), tuple(coefficients))


def _normalize_change(change: Column) -> Column:
    """Divide a relative change by ``typical_move``, then apply tanh to dampen bad ticks."""
    normalized = change / greatest("typical_move", lit(MIN_TYPICAL_MOVE))
    return coalesce(finite_or_null(tanh(normalized)), lit(0.0))
