"""Market-wide queries: monthly bars, risk metrics, top movers, correlations and clusters."""

from pyspark.sql import DataFrame, SparkSession

from tickerflow.functions.dates import key_to_month
from tickerflow.models.clusters import cluster_profiles, move_profiles
from tickerflow.operators import correlation, market
from tickerflow.operators.bars import roll_up_months
from tickerflow.operators.history import filter_valid_price_days
from tickerflow.operators.sketches import approx_percentiles
from tickerflow.queries import sql
from tickerflow.queries.common import read_latest_daily_bars, read_daily_closes
from tickerflow.sources.tables import read_dataset

_CORRELATIONS = f"""{sql.MOVES},
correlations AS (
    SELECT a.ticker, b.ticker AS peer, count(*)::INTEGER AS common_days,
           corr(a.move, b.move) AS correlation
    FROM moves a JOIN moves b ON a.date_numeric = b.date_numeric AND a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 60 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))"""


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's daily bars into monthly bars."""
    return roll_up_months(read_latest_daily_bars(spark, data_dir))


MONTHLY_BARS_SQL = f"""
WITH {sql.LATEST_BARS}
SELECT ticker, {sql.MONTH} AS month, count(*)::INTEGER AS days, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       coalesce(sum(num_of_trans), 0)::BIGINT AS num_of_trans,
       coalesce(sum(trading_volume) FILTER (isfinite(trading_volume)), 0) AS trading_volume
FROM winners WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
GROUP BY ticker, month
"""


def return_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's total return, volatility and maximum drawdown over its history."""
    return market.with_intraday_return(read_daily_closes(spark, data_dir))


RETURN_RISK_SUMMARY_SQL = f"""
WITH {sql.CLOSES}
SELECT ticker, count(*) AS days,
       arg_max(close, date_numeric) / arg_min(close, date_numeric) - 1 AS total_return,
       stddev_pop(close / earlier - 1) AS volatility, max(1 - close / peak) AS max_drawdown
FROM (SELECT *, lag(close) OVER ({sql.BY_DAY}) AS earlier, max(close) OVER ({sql.BY_DAY}) AS peak
      FROM closes)
GROUP BY ticker
"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers by open-to-close return."""
    return market.top_movers(_daily_moves(spark, data_dir))


DAILY_TOP_MOVERS_SQL = f"""
WITH {sql.MOVES}
SELECT date_numeric, CASE WHEN move > 0 THEN 'gain' ELSE 'loss' END AS side,
       CAST(row_number() OVER (PARTITION BY date_numeric, side ORDER BY abs(move) DESC, ticker)
            AS INTEGER) AS rank,
       ticker, open, close, move
FROM moves WHERE move <> 0 QUALIFY rank <= 10
"""


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most correlated peers by open-to-close return."""
    return correlation.find_top_correlated_peers(_daily_moves(spark, data_dir))


CORRELATED_PEERS_SQL = f"""
WITH {_CORRELATIONS}
SELECT ticker,
       (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 11) DESC, peer))::INTEGER
           AS rank,
       peer, common_days, correlation
FROM correlations QUALIFY rank <= 5
"""


def correlated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strongly correlated tickers to help traders avoid redundant exposure."""
    return correlation.cluster_by_correlation(_daily_moves(spark, data_dir))


CORRELATED_GROUPS_SQL = f"""
WITH RECURSIVE {_CORRELATIONS},
linked AS (SELECT ticker, peer FROM correlations WHERE correlation >= 0.8),
reach(ticker, member) AS (
    SELECT DISTINCT ticker, ticker FROM moves
    UNION SELECT reach.ticker, peer FROM reach JOIN linked ON linked.ticker = member)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.ticker = reach.ticker) AS links
FROM reach GROUP BY ticker
"""


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into five clusters by return profile, as candidates for a shared model."""
    returns = market.with_move(read_dataset(spark, data_dir, "price_history"))
    return cluster_profiles(move_profiles(returns))


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 1st, 50th and 99th percentiles of open-to-close returns for each month."""
    returns = market.with_move(read_latest_daily_bars(spark, data_dir))
    with_month = returns.withColumn("month", key_to_month("date_numeric"))
    return approx_percentiles(
        with_month, "month", "move", (1, 50, 99), count_as="moves"
    )


def _daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_dataset(spark, data_dir, "price_history")
    return market.with_move(filter_valid_price_days(history, "open", "close"))
