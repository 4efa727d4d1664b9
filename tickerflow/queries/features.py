"""Queries for feature preparation, feature drift and baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerflow.functions.dates import key_to_date
from tickerflow.functions.scaling import unscale_close
from tickerflow.operators import evaluation, features, history, predictions
from tickerflow.queries import sql
from tickerflow.queries.common import read_train_test_split
from tickerflow.sources.tables import overwrite_table, read_dataset
from tickerflow.workspace import scratch_folder

_SCALED_COLUMNS = ["row_id", "ticker", "split", "date_z", "open_z", "close_scaled"]

_STATISTICS = f"""{sql.SPLITS},
statistics AS (
    SELECT ticker, split, count(*) AS row_count,
           avg(date_numeric) AS date_mean, stddev_pop(date_numeric - 20000000) AS date_std,
           CASE WHEN min(open) = max(open) THEN min(open) ELSE avg(open) END AS open_mean,
           CASE WHEN min(open) = max(open) THEN 0 ELSE stddev_pop(open) END AS open_std,
           min(close) AS close_min, max(close) AS close_max
    FROM splits GROUP BY ticker, split)"""

_SCALED = """(date_numeric - date_mean) / coalesce(nullif(date_std, 0), 1) AS date_z,
       (open - open_mean) / coalesce(nullif(open_std, 0), 1) AS open_z,
       (close - close_min) / coalesce(nullif(close_max - close_min, 0), 1) AS close_scaled"""


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest history row, which is the starting point for its forecast."""
    history_df = read_dataset(spark, data_dir, "price_history")
    latest = history.latest_bar(history_df)
    return latest.select(*history_df.columns, history.from_quote().alias("from_quote"))


LATEST_BAR_SQL = f"""
SELECT *, unix_timestamp = 0 AS from_quote FROM price_history
QUALIFY row_number() OVER ({sql.BY_DAY} DESC, row_id DESC) = 1
"""


def attach_latest_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row of the prediction table to its ticker's latest open."""
    days = read_dataset(spark, data_dir, "prediction_days").select(
        "ticker", key_to_date("date_numeric").alias("date"), "date_numeric"
    )
    return predictions.attach_latest_open(
        days, read_dataset(spark, data_dir, "price_history")
    )


ATTACH_LATEST_OPEN_SQL = f"""
SELECT ticker, {sql.DATE} AS date, date_numeric, open, open_date_numeric
FROM prediction_days
LEFT JOIN (SELECT ticker, open, date_numeric AS open_date_numeric FROM ({LATEST_BAR_SQL}))
    USING (ticker)
"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticker's features and target chronologically, marking the last 30% as test."""
    return read_train_test_split(spark, data_dir).select(
        "row_id",
        "ticker",
        col("pos").cast("int"),
        "split",
        "date_numeric",
        "open",
        "close",
    )


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {sql.SPLITS} SELECT row_id, ticker, pos, split, date_numeric, open, close FROM splits
"""


def split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's row count, feature means and standard deviations, and close range."""
    scalers = features.fit_scalers(
        read_train_test_split(spark, data_dir), ["ticker", "split"]
    )
    return scalers.select("ticker", "split", "row_count", "scaler.*")


SPLIT_STATISTICS_SQL = f"WITH {_STATISTICS} SELECT * FROM statistics"


def scale_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each split by its own statistics and inverse-transform the close to price units."""
    scaled = features.scale_per_split(read_train_test_split(spark, data_dir))
    return scaled.select(
        *_SCALED_COLUMNS, unscale_close("close_scaled").alias("close_back")
    )


SCALE_PER_SPLIT_SQL = f"""
WITH {_STATISTICS}
SELECT row_id, ticker, split, {_SCALED}, close AS close_back
FROM splits JOIN statistics USING (ticker, split)
"""


def scale_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scalers on the train split, save them for later scoring and apply them to both splits."""
    split_df = read_train_test_split(spark, data_dir)
    fitted = features.fit_scalers(split_df.filter(features.is_train()), ["ticker"])
    scalers = overwrite_table(fitted, scratch_folder(spark, "scalers"))
    return features.apply_scalers(split_df, scalers).select(_SCALED_COLUMNS)


SCALE_ON_TRAIN_SQL = f"""
WITH {_STATISTICS}
SELECT row_id, ticker, splits.split, {_SCALED}
FROM splits JOIN statistics USING (ticker) WHERE statistics.split = 'train'
"""


def naive_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's error for a naive baseline that uses the open as the predicted close."""
    return evaluation.compute_baseline_error(read_train_test_split(spark, data_dir))


NAIVE_BASELINE_ERROR_SQL = f"""
WITH {sql.SPLITS}
SELECT ticker, split, count(*) AS row_count, avg((open - close) ** 2) AS mse, sqrt(mse) AS rmse,
       rmse / coalesce(nullif(max(close) - min(close), 0), 1) AS scaled_rmse
FROM splits GROUP BY ticker, split
"""


def linear_close_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a least-squares linear regression per ticker on the network's features."""
    return evaluation.evaluate_linear_models(read_train_test_split(spark, data_dir))


LINEAR_CLOSE_BASELINE_SQL = f"""
WITH {sql.SPLITS},
centred AS (
    SELECT ticker, split,
           date_numeric - avg(date_numeric) FILTER (split = 'train') OVER series AS x,
           open - avg(open) FILTER (split = 'train') OVER series AS y,
           close - avg(close) FILTER (split = 'train') OVER series AS z
    FROM splits WINDOW series AS (PARTITION BY ticker)),
planes AS (
    SELECT ticker, count(*) AS train_rows,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) AND abs(corr(x, y)) <= 0.9999
                THEN sum(x * x) * sum(y * y) - sum(x * y) ** 2 END AS determinant,
           (sum(x * z) * sum(y * y) - sum(y * z) * sum(x * y)) / determinant AS date_coef,
           (sum(y * z) * sum(x * x) - sum(x * z) * sum(x * y)) / determinant AS open_coef
    FROM centred WHERE split = 'train' GROUP BY ticker HAVING count(*) >= 10)
SELECT ticker, train_rows, date_coef, open_coef,
       sqrt(avg((z - date_coef * x - open_coef * y) ** 2) FILTER (split = 'train')) AS train_rmse,
       sqrt(avg((z - date_coef * x - open_coef * y) ** 2) FILTER (split = 'test')) AS test_rmse
FROM centred JOIN planes USING (ticker) GROUP BY ALL
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each ticker's recent prices have drifted from the training distribution."""
    return evaluation.feature_drift(read_train_test_split(spark, data_dir))


FEATURE_DRIFT_SQL = f"""
WITH {sql.SPLITS},
train AS (
    SELECT ticker, avg(open) AS mean, stddev_pop(open) AS deviation, min(open) AS open_min,
           max(open) AS open_max, min(close) AS close_min, max(close) AS close_max
    FROM splits WHERE split = 'train' GROUP BY ticker),
shares AS (
    SELECT *, count_if(split = 'train') OVER below / count_if(split = 'train') OVER series
              - count_if(split = 'test') OVER below / count_if(split = 'test') OVER series AS apart
    FROM splits
    WINDOW series AS (PARTITION BY ticker), below AS (PARTITION BY ticker ORDER BY open))
SELECT ticker,
       avg((open - mean) / deviation) FILTER (split = 'test' AND open_min < open_max) AS open_shift,
       avg((open NOT BETWEEN open_min AND open_max)::INTEGER) FILTER (split = 'test')
           AS open_outside,
       avg((close NOT BETWEEN close_min AND close_max)::INTEGER) FILTER (split = 'test')
           AS close_outside,
       max(abs(apart)) AS ks_distance
FROM shares JOIN train USING (ticker) GROUP BY ticker
"""
