"""Write-audit-publish for the daily load, so that a failed fetch cannot delete existing history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tickerflow import schemas
from tickerflow.functions.dates import key_to_date, lookback_bounds
from tickerflow.operators.history import from_quote
from tickerflow.operators.joins import join_lookup
from tickerflow.plans.price_etl import load_history
from tickerflow.schemas import DAY_KEY, HISTORY_COLUMNS
from tickerflow.sources.parquet import ParquetTable
from tickerflow.sources.tables import Location, overwrite_table, read_table
from tickerflow.workspace import materialize


@dataclass(frozen=True)
class Publication:
    """The published ``folder``, readable by any Parquet reader, and the per-ticker ``audits``."""

    folder: str
    audits: DataFrame


class AuditFailed(RuntimeError):
    """Some tickers failed the audit and kept their existing rows. The rest were still published."""

    def __init__(self, tickers: int, result: Publication):
        super().__init__(f"{tickers} tickers failed their audit. See {result.folder}.")
        self.publication = result


def publish_audited_history(
    spark: SparkSession,
    *,
    watchlist: Location,
    responses: str,
    quotes: str,
    history: str,
    audits: Location,
    quarantine: str,
) -> Publication:
    """Load a new price history and publish it for the tickers that pass the data loss audit.

    Tickers that fail keep all their published rows, and tickers not on the watchlist are removed.
    The overwrite is atomic and idempotent. Each watchlist ticker's audit result is written to
    ``audits``. If any ticker failed, ``AuditFailed`` is raised after publishing.
    """
    watchlist_df = read_table(spark, watchlist, schemas.WATCHLIST)
    table = ParquetTable(spark, history, schemas.HISTORY)
    published = table.read_or_empty()
    staged = materialize(
        load_history(spark, watchlist_df, responses, quotes, quarantine), "load"
    )
    audits_df = overwrite_table(audit_load(published, staged, watchlist_df), audits)
    passed = col("audit") == "passed"
    new_df = with_audit(staged, audits_df)
    existing_df = with_audit(published, audits_df)
    table.overwrite(
        new_df.filter(passed).union(existing_df.filter(~passed)).drop("audit")
    )
    result = Publication(table.current_folder(), audits_df)
    if failed_count := audits_df.filter(~passed).count():
        raise AuditFailed(failed_count, result)
    return result


def audit_load(
    published: DataFrame, staged: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return each watchlist ticker's ``audit``: no_bars, lost_days (within lookback) or passed."""

    def select_bar_keys(history: DataFrame, is_new: bool) -> DataFrame:
        return history.filter(~from_quote()).select(
            *DAY_KEY, lit(is_new).alias("is_new")
        )

    all_keys = select_bar_keys(published, False).union(select_bar_keys(staged, True))
    days = all_keys.groupBy(*DAY_KEY).agg(bool_or("is_new").alias("is_new"))
    is_missing = ~col("is_new") & key_to_date("date_numeric").between(
        *lookback_bounds("as_of")
    )
    status = (
        when(count_if("is_new") == 0, "no_bars")
        .when(bool_or(is_missing), "lost_days")
        .otherwise("passed")
    )
    return (
        watchlist.join(days, "ticker", "left")
        .groupBy("ticker")
        .agg(status.alias("audit"))
    )


def with_audit(history: DataFrame, audits: DataFrame) -> DataFrame:
    """Filter the history to audited tickers and add each ticker's ``audit`` status."""
    joined = join_lookup(history, audits, ["ticker"], HISTORY_COLUMNS)
    return joined.select(*HISTORY_COLUMNS, "audit")
