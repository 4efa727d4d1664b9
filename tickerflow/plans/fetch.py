"""Ingest provider data into the landing tables read by the daily load."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    current_timestamp,
    explode,
    inline,
    lit,
    min_by,
    when,
)
from pyspark.sql.types import StructType

from tickerflow import schemas
from tickerflow.operators.keyed import latest_per_key, with_next_ids
from tickerflow.operators.quotes import with_quote_day
from tickerflow.operators.responses import inspect_responses, is_accepted
from tickerflow.plans.inputs import iter_ticker_batches
from tickerflow.sources.parquet import ParquetTable
from tickerflow.sources.providers import (
    Provider,
    bar_request,
    bar_requests,
    outcome,
    read_daily_bars,
    read_latest_quotes,
)
from tickerflow.sources.tables import Location, overwrite_table, read_table
from tickerflow.workspace import materialize

LANDED_RESPONSES = f"{schemas.BAR_RESPONSES}, request string, outcome string, bar_count int, http_status int"
ATTEMPTS = "response_id bigint, request string, attempt int, source_id bigint, status string, body string"
MAX_RETRIES = 3
# The bar provider marks currency pairs with this prefix.
CRYPTO_PREFIX = "X:"
# Responses are written in batches of this size, so an interrupted run repeats at most one batch.
REQUESTS_PER_WRITE = 100_000


class AccessRefused(RuntimeError):
    """Raised when a provider rejects every request as unauthorised, e.g. for an invalid API key."""


def watch_tickers(
    spark: SparkSession,
    *,
    watchlist: str,
    tickers: Sequence[str] = (),
    horizon_days: int = 1,
    as_of: str | None = None,
) -> DataFrame:
    """Upsert ``tickers`` into the watchlist and set ``as_of`` (default: today) on every row."""
    table = ParquetTable(spark, watchlist, schemas.WATCHLIST)
    symbols = array_distinct(lit(list(tickers)).cast("array<string>"))
    asset_class = when(col("ticker").startswith(CRYPTO_PREFIX), "crypto").otherwise(
        "stock"
    )
    updates = (
        spark.range(1)
        .select(explode(symbols).alias("ticker"))
        .withColumns({"asset_class": asset_class, "horizon_days": lit(horizon_days)})
    )
    unmatched = table.read_or_empty().join(updates, "ticker", "anti")
    as_of_date = lit(date.fromisoformat(as_of) if as_of else date.today())
    merged = unmatched.unionByName(updates, allowMissingColumns=True)
    return table.overwrite(merged.withColumn("as_of", as_of_date))


def fetch_daily_bars(
    spark: SparkSession,
    *,
    watchlist: Location,
    provider: Provider,
    responses: str,
    requests_per_landing: int = REQUESTS_PER_WRITE,
    retry_errors: bool = False,
) -> DataFrame:
    """Fetch two years of daily bars for every watchlist ticker and land the raw responses.

    Rejected requests are stored as errors with their status and body. A request is retried only if
    it got no response, was unauthorised or, with ``retry_errors``, returned any error. If a whole
    batch is unauthorised, it is stored and ``AccessRefused`` is raised. Returns the latest
    landed row for each request.
    """
    landing = ParquetTable(spark, responses, LANDED_RESPONSES)
    requests = bar_requests(read_table(spark, watchlist, schemas.WATCHLIST))
    terminal = ["ok"] if retry_errors else ["ok", "error"]
    completed = landing.read_or_empty().filter(
        col("outcome").isin(terminal) & ~_is_unauthorised()
    )
    pending = requests.join(completed, "request", "anti")
    for batch in iter_ticker_batches(
        pending, math.ceil(pending.count() / requests_per_landing)
    ):
        _check_authorization(
            _append_to_landing(landing, read_daily_bars(batch, provider), "response_id")
        )
    landed = landing.read().join(requests, "request", "semi")
    return latest_per_key(landed, ["request"], ["response_id"])


def refresh_from_providers(
    spark: SparkSession,
    *,
    watchlist: Location,
    bar_provider: Provider,
    quote_provider: Provider,
    responses: str,
    quotes: str,
    retry_errors: bool = False,
) -> DataFrame:
    """Ingest bars and the current quote for every watchlist ticker, and report the outcomes.

    Quotes change during the day, so every run polls them again and appends them to the log.
    """
    bars = fetch_daily_bars(
        spark,
        watchlist=watchlist,
        provider=bar_provider,
        responses=responses,
        retry_errors=retry_errors,
    )
    watchlist_df = read_table(spark, watchlist, schemas.WATCHLIST)
    fetched = materialize(
        read_latest_quotes(watchlist_df, quote_provider), "quote-answers"
    )
    _check_authorization(fetched)
    quotes_df = fetched.select("ticker", inline("quotes"))
    landed = _append_to_landing(
        ParquetTable(spark, quotes, schemas.DAY_QUOTES), quotes_df, "quote_id"
    )
    latest_quotes = latest_per_key(
        with_quote_day(landed), ["ticker"], ["date", "quote_id"]
    )
    status = fetched.selectExpr(
        "ticker", "outcome AS quote_outcome", "http_status AS quote_status"
    )
    return (
        bars.select("ticker", "start_date", "end_date", "outcome", "bar_count")
        .join(status, "ticker")
        .join(
            latest_quotes.select("ticker", "quote_date", "open", "close"),
            "ticker",
            "left",
        )
    )


def refetch_broken_responses(
    spark: SparkSession,
    *,
    responses: str,
    provider: Provider,
    quarantine: str,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Refetch each landed response that fails validation, up to ``max_retries`` times.

    Valid responses are upserted into ``responses`` immediately, so a restart does not refetch
    them. Under ``quarantine``, ``attempts`` logs every invalid body with its status, and
    ``unrepaired`` lists the requests that still fail. Returns every response after the repair,
    with its ``first_status``, the ``request`` and number of ``retries``, and the final ``status``.
    """
    landing = ParquetTable(spark, responses, LANDED_RESPONSES)
    attempts = ParquetTable(spark, f"{quarantine}/attempts", ATTEMPTS)
    request_columns = ["response_id", "ticker", "start_date", "end_date", "request"]

    def log_attempts(df: DataFrame) -> None:
        log = df.withColumn("body", when(~is_accepted(), col("body")))
        # Only saved responses have a source id.
        source_id = (
            log.source_id if "source_id" in log.columns else lit(None).cast("long")
        )
        attempts.append(
            log.withColumn("source_id", source_id).to(StructType.fromDDL(ATTEMPTS))
        )

    initial_attempt = {"request": bar_request(), "attempt": lit(0)}
    invalid = (
        inspect_responses(landing.read())
        .filter(~is_accepted())
        .withColumns(initial_attempt)
    )
    invalid = materialize(invalid.drop("bars"), "broken-responses")
    log_attempts(invalid.join(attempts.read_or_empty(), "response_id", "anti"))
    for attempt in range(1, max_retries + 1):
        if invalid.isEmpty():
            break
        retried = provider.answer(
            invalid.select(*request_columns, lit(attempt).alias("attempt"))
        )
        retried = materialize(
            inspect_responses(retried).drop("bars"), "retried-responses"
        )
        log_attempts(retried)
        fetch_metadata = {
            "outcome": outcome("bar_count"),
            "fetched_at": current_timestamp(),
        }
        repaired = retried.filter(is_accepted()).withColumns(fetch_metadata)
        landing.upsert(
            repaired.to(StructType.fromDDL(LANDED_RESPONSES)), ["response_id"]
        )
        invalid = retried.filter(~is_accepted())
    overwrite_table(
        invalid.select(*request_columns, "status"), f"{quarantine}/unrepaired"
    )
    return _build_repair_report(landing.read(), attempts.read())


def _build_repair_report(responses: DataFrame, attempts: DataFrame) -> DataFrame:
    attempt_summary = attempts.groupBy("response_id", "request").agg(
        min_by("status", "attempt").alias("first_status"),
        F.max("attempt").alias("retries"),
        F.max(when(is_accepted(), col("source_id"))).alias("source_id"),
    )
    final_responses = inspect_responses(
        responses.select("response_id", "ticker", "body")
    )
    return final_responses.join(attempt_summary, "response_id", "left").select(
        "response_id",
        "ticker",
        coalesce("first_status", "status").alias("first_status"),
        "request",
        coalesce("retries", lit(0)).alias("retries"),
        "source_id",
        "status",
        "body",
    )


def _is_unauthorised() -> Column:
    return coalesce(col("http_status").isin(401, 403), lit(False))


def _check_authorization(responses: DataFrame) -> None:
    if responses.agg(bool_and(_is_unauthorised())).first()[0]:
        sample = responses.first()
        raise AccessRefused(
            f"All requests were refused ({sample.http_status}): {sample.body}"
        )


def _append_to_landing(
    landing: ParquetTable, df: DataFrame, id_column: str
) -> DataFrame:
    with_ids = with_next_ids(df, id_column, landing.read_or_empty())
    return landing.append(with_ids.withColumn("fetched_at", current_timestamp()))
