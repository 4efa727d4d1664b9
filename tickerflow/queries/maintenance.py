"""Table maintenance queries for new bars, corrections and stock splits."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerflow.operators.bars import build_bar_versions
from tickerflow.operators.history import adjust_for_splits, diff_reload
from tickerflow.operators.quotes import stock_splits
from tickerflow.plans import maintenance
from tickerflow.queries import sql
from tickerflow.queries.common import read_latest_daily_bars, create_working_copy
from tickerflow.schemas import DAY_KEY, PRICE_COLUMNS
from tickerflow.sources.tables import dataset_path, read_dataset
from tickerflow.workspace import scratch_folder

LAST_REFRESH = datetime(2024, 2, 1, tzinfo=UTC)


def prediction_table_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a working copy of the prediction table with the latest forecasts and return it."""
    return maintenance.fill_predictions(
        spark,
        predictions=create_working_copy(spark, data_dir, "prediction_days"),
        forecasts=dataset_path(data_dir, "forecast_log"),
    )


PREDICTION_TABLE_FILL_SQL = f"""
SELECT {sql.DATE} AS date, date_numeric, arg_max(f.prediction, forecast_id) AS prediction, ticker,
       max(forecast_id) AS forecast_id
FROM prediction_days
LEFT JOIN (SELECT * FROM forecast_log WHERE isfinite(prediction)) f USING (ticker, date_numeric)
GROUP BY ticker, date_numeric
"""


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bar feed into a working copy of the price history and return the result."""
    return maintenance.merge_into_history(
        spark,
        history=create_working_copy(spark, data_dir, "price_history"),
        bars=dataset_path(data_dir, "raw_bars"),
    )


HISTORY_UPSERT_SQL = f"""
WITH {sql.LATEST_BARS}
SELECT {sql.HISTORY_SELECT_LIST}, 'replaced' AS action
FROM winners SEMI JOIN price_history USING (ticker, date_numeric)
UNION ALL
SELECT {sql.HISTORY_SELECT_LIST}, 'inserted' FROM winners ANTI JOIN price_history USING (ticker, date_numeric)
UNION ALL
SELECT {sql.HISTORY_SELECT_LIST}, 'kept' FROM price_history ANTI JOIN winners USING (ticker, date_numeric)
QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, date_numeric)
"""


def history_month_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: int = 202310,
    last_month: int = 202312,
) -> DataFrame:
    """Return the month-partitioned history after backfilling a month range from the bar feed."""
    path = scratch_folder(spark, "monthly-history")
    maintenance.store_by_month(
        spark, history=dataset_path(data_dir, "price_history"), output=path
    )
    return maintenance.backfill_months(
        spark,
        history=path,
        bars=dataset_path(data_dir, "raw_bars"),
        first_month=first_month,
        last_month=last_month,
    )


HISTORY_MONTH_BACKFILL_SQL = f"""
WITH {sql.LATEST_BARS}
SELECT {sql.HISTORY_SELECT_LIST}, {sql.MONTH} AS month FROM winners WHERE month BETWEEN 202310 AND 202312
UNION ALL
SELECT {sql.HISTORY_SELECT_LIST}, {sql.MONTH} AS month FROM price_history
WHERE month NOT BETWEEN 202310 AND 202312
"""


def moving_average_refresh(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Build moving averages as of ``last_refresh``, upsert later bars and return rewritten rows."""
    bars = read_dataset(spark, data_dir, "raw_bars")
    is_before_refresh = col("received_at") < last_refresh
    path = scratch_folder(spark, "averages")
    maintenance.upsert_averages(bars.filter(is_before_refresh), path)
    updated = maintenance.upsert_averages(bars.filter(~is_before_refresh), path)
    return updated.select("ticker", "date", "close", "old_cma", "cma")


MOVING_AVERAGE_REFRESH_SQL = f"""
WITH {sql.LATEST_BARS},
earlier AS (
    SELECT * FROM bars WHERE epoch(received_at) < {int(LAST_REFRESH.timestamp())}
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, date)),
stored AS (
    SELECT ticker, date, bar_id AS old_bar_id,
           avg({sql.FINITE_CLOSE}) OVER ({sql.BY_DAY}) AS old_cma
    FROM earlier)
SELECT ticker, date, {sql.FINITE_CLOSE} AS close, old_cma,
       avg({sql.FINITE_CLOSE}) OVER ({sql.BY_DAY}) AS cma
FROM winners LEFT JOIN stored USING (ticker, date)
QUALIFY bool_or(bar_id IS DISTINCT FROM old_bar_id) OVER ({sql.BY_DAY})
"""


def split_adjust_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the history for subsequent stock splits so it is consistent with newly fetched bars."""
    adjusted = adjust_for_splits(
        read_dataset(spark, data_dir, "price_history"),
        stock_splits(read_dataset(spark, data_dir, "day_quotes")),
    )
    return adjusted.select(
        "row_id", *DAY_KEY, "factor", *PRICE_COLUMNS, "trading_volume"
    )


SPLIT_ADJUST_HISTORY_SQL = f"""
WITH {sql.QUOTES},
ratios AS (
    SELECT ticker, date_numeric, arg_max(stock_splits, quote_id) AS ratio
    FROM quotes WHERE isfinite(stock_splits) AND stock_splits > 0 GROUP BY ALL)
SELECT row_id, ticker, date_numeric, factor, open / factor AS open, high / factor AS high,
       low / factor AS low, close / factor AS close, trading_volume * factor AS trading_volume
FROM (SELECT *, coalesce((SELECT product(ratio) FROM ratios r
                          WHERE r.ticker = p.ticker AND r.date_numeric > p.date_numeric), 1)
                    AS factor
      FROM price_history p)
"""


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily bar (SCD Type 2) to support point-in-time reruns."""
    return build_bar_versions(read_dataset(spark, data_dir, "raw_bars"))


BAR_VERSION_HISTORY_SQL = f"""
WITH arrivals AS (
    SELECT DISTINCT *, {sql.day_of("t")} AS date, {{o: o, h: h, l: l, c: c, n: n, v: v}} AS bar
    FROM raw_bars WHERE t IS NOT NULL),
flagged AS (
    SELECT *, bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY ticker, date ORDER BY bar_id)
                  AS differs
    FROM arrivals),
numbered AS (
    SELECT *, (count_if(differs) OVER (PARTITION BY ticker, date ORDER BY bar_id))::INTEGER
                  AS version
    FROM flagged)
SELECT ticker, date, version, o, h, l, c, n, v, min(bar_id) AS from_bar_id,
       make_timestamp(epoch_us(arg_min(received_at, bar_id))) AS valid_from,
       lead(valid_from) OVER (PARTITION BY ticker, date ORDER BY version) AS valid_to,
       count(*) AS arrivals
FROM numbered GROUP BY ticker, date, version, o, h, l, c, n, v
"""


def history_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history rows that a full reload from the bar feed would add, remove or change."""
    history_df = read_dataset(spark, data_dir, "price_history")
    return diff_reload(history_df, read_latest_daily_bars(spark, data_dir))


HISTORY_RELOAD_DIFF_SQL = f"""
WITH {sql.LATEST_BARS},
stored AS (
    SELECT * FROM price_history
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, date_numeric))
SELECT ticker, date_numeric,
       CASE WHEN row_id IS NULL THEN 'added' WHEN bar_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           CASE WHEN s.open IS DISTINCT FROM w.open THEN 'open' END,
           CASE WHEN s.high IS DISTINCT FROM w.high THEN 'high' END,
           CASE WHEN s.low IS DISTINCT FROM w.low THEN 'low' END,
           CASE WHEN s.close IS DISTINCT FROM w.close THEN 'close' END,
           CASE WHEN s.num_of_trans IS DISTINCT FROM w.num_of_trans THEN 'num_of_trans' END,
           CASE WHEN s.trading_volume IS DISTINCT FROM w.trading_volume THEN 'trading_volume' END)
       END AS changed_columns,
       s.close AS old_close, w.close AS new_close
FROM stored s FULL JOIN winners w USING (ticker, date_numeric)
WHERE changed_columns IS DISTINCT FROM ''
"""
