"""Price providers. Executors fetch the responses for a DataFrame of requests in parallel."""

import http.client
import importlib
import json
import logging
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, format_string, inline, lit, when

from tickerflow.functions.dates import lookback_bounds
from tickerflow.functions.payloads import parse_records
from tickerflow.operators.keyed import latest_per_key
from tickerflow.operators.ordering import OrderedGroups, over_ordered_groups
from tickerflow.operators.responses import inspect_responses
from tickerflow.sources.tables import read_table
from tickerflow.workspace import materialize

# Request path templates. The bar provider omits the current day; the quote provider includes it.
BAR_REQUEST = "/v2/aggs/ticker/%s/range/1/day/%s/%s?adjusted=true&sort=asc"
QUOTE_REQUEST = "/quotes/%s/history?period=1d"
KEY_PARAMETER = "apiKey"
QUOTE_PACKAGE = "yfinance"

# Maps the quote provider's field names to column names and types.
QUOTE_FIELDS = {
    "Date": ("quote_date", "string"),
    "Open": ("open", "double"),
    "High": ("high", "double"),
    "Low": ("low", "double"),
    "Close": ("close", "double"),
    "Volume": ("volume", "bigint"),
    "Dividends": ("dividends", "double"),
    "Stock Splits": ("stock_splits", "double"),
}

_TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)
_RESPONSES_PER_BATCH = 256
# Saved bar responses are keyed by response_id, and saved quote responses by answer_id.
_SAVED_RESPONSE_SCHEMA = (
    "response_id bigint, answer_id bigint, ticker string, http_status int, body string"
)

_log = logging.getLogger(__name__)


class ProviderResponse(NamedTuple):
    """A provider's HTTP status and body. Both are None if no response was received."""

    http_status: int | None = None
    body: str | None = None


@dataclass(frozen=True)
class WebProvider:
    """A provider backed by an ``http(s):`` endpoint or a ``file:`` tree of response files.

    ``connections`` caps the number of concurrent requests to respect the provider's rate limit.
    """

    address: str
    access_key: str | None = field(default=None, repr=False)
    connections: int = 8
    attempts: int = 4
    timeout_seconds: float = 30.0
    first_pause_seconds: float = 1.0

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch each ``request`` and add the response's ``http_status`` and ``body``."""
        return _fetch_responses(requests, "request", self.fetch, self.connections)

    def url(self, request: str) -> str:
        """Build the full request URL. The access key is added only here and is never stored."""
        path, _, query = request.rpartition("?")
        url = self.address.rstrip("/") + urllib.parse.quote(path, safe="/:")
        if self.address.startswith("file:"):
            return url
        key_param = (
            urllib.parse.urlencode({KEY_PARAMETER: self.access_key})
            if self.access_key
            else ""
        )
        return f"{url}?{query}&{key_param}".rstrip("&")

    def fetch(self, request: str) -> ProviderResponse:
        """Send a request, retrying transient failures with exponential backoff.

        Neither transient failures nor HTTP errors are raised.
        """
        response = ProviderResponse()
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                response = self._ask(request)
                is_retryable = response.http_status in _TRANSIENT_STATUSES
            except (OSError, ValueError, http.client.HTTPException) as error:
                _log.warning("No answer to %s: %s", request, type(error).__name__)
                is_retryable = not self.address.startswith("file:")
            if not is_retryable:
                break
        return response

    def _ask(self, request: str) -> ProviderResponse:
        try:
            with urllib.request.urlopen(
                self.url(request), timeout=self.timeout_seconds
            ) as response:
                return ProviderResponse(200, response.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as error:
            _log.warning("%s was refused with status %s.", request, error.code)
            body = error.read().decode("utf-8", "replace")
            # Redact the access key: an error body may echo it, and it must not be stored.
            return ProviderResponse(
                error.code, body.replace(self.access_key or "***", "***")
            )


@dataclass(frozen=True)
class SavedProvider:
    """A provider backed by a table of saved bar or quote responses, for offline runs."""

    address: str

    def answer(self, requests: DataFrame) -> DataFrame:
        """Join a saved response and its id to each request by ticker, ignoring what was requested.

        An initial request gets the latest response. A retry gets the response ``attempt``
        positions after its saved ``response_id``, or nulls if there is none.
        """
        saved = read_table(
            requests.sparkSession, self.address, _SAVED_RESPONSE_SCHEMA
        ).select(
            coalesce("response_id", "answer_id").alias("source_id"),
            "ticker",
            *ProviderResponse._fields,
        )
        if "attempt" not in requests.columns:
            return requests.join(
                latest_per_key(saved, ["ticker"], ["source_id"]), "ticker", "left"
            )

        def add_row_number(df: DataFrame, groups: OrderedGroups) -> DataFrame:
            return groups.scan(df, {"place": lit(1)}).drop("place_total")

        ids = saved.select("ticker", "source_id")
        positions = materialize(
            over_ordered_groups(ids, ["ticker"], ["source_id"], add_row_number),
            "places",
        )
        original_positions = positions.selectExpr("source_id AS response_id", "place")
        return (
            requests.join(original_positions, "response_id", "left")
            .withColumn("place", col("place") + col("attempt"))
            .join(
                positions.join(saved.drop("ticker"), "source_id"),
                ["ticker", "place"],
                "left",
            )
            .drop("place")
        )


@dataclass(frozen=True)
class YFinanceProvider:
    """A quote provider that requires the optional ``yfinance`` package on the executors."""

    connections: int = 8

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add each ticker's current-day quote as a ``body`` in the web provider's format."""
        return _fetch_responses(requests, "ticker", self.fetch, self.connections)

    def fetch(self, ticker: str) -> ProviderResponse:
        """Fetch one ticker's quote. Raises only if the package is missing."""
        yfinance = importlib.import_module(QUOTE_PACKAGE)
        try:
            history = yfinance.Ticker(ticker).history(period="1d")
        except Exception as error:
            _log.warning("No quote for %s: %s", ticker, type(error).__name__)
            return ProviderResponse()
        quotes = history.assign(
            Date=[day.isoformat() for day in history.index]
        ).replace({math.nan: None})
        return ProviderResponse(body=json.dumps({"rows": quotes.to_dict("records")}))


Provider = WebProvider | SavedProvider | YFinanceProvider


def open_provider(address: str, access_key: str | None = None) -> Provider:
    """Return the provider for an HTTP(S) URL, the quote package name or a saved responses path."""
    if address.startswith(("http://", "https://")):
        return WebProvider(address, access_key)
    return YFinanceProvider() if address == QUOTE_PACKAGE else SavedProvider(address)


def bar_request() -> Column:
    """Build the daily bars request path from ``ticker``, ``start_date`` and ``end_date``."""
    date_bounds = (col(name).cast("string") for name in ("start_date", "end_date"))
    return format_string(BAR_REQUEST, "ticker", *date_bounds)


def bar_requests(watchlist: DataFrame) -> DataFrame:
    """Build one daily bars request per watchlist ticker, covering its lookback period."""
    start, end = lookback_bounds("as_of")
    periods = watchlist.select(
        "ticker", start.alias("start_date"), end.alias("end_date")
    )
    return periods.withColumn("request", bar_request())


def outcome(content_column: str) -> Column:
    """Classify a response as ok (``content_column`` is not null), error or no_answer."""
    return (
        when(col("http_status") >= 400, "error")
        .when(col("body").isNull(), "no_answer")
        .when(col(content_column).isNotNull(), "ok")
        .otherwise("error")
    )


def read_daily_bars(requests: DataFrame, provider: Provider) -> DataFrame:
    """Fetch daily bars and add each request's ``outcome``, ``bar_count``, status and raw body."""
    responses = inspect_responses(provider.answer(requests))
    responses = responses.withColumn("outcome", outcome("bar_count"))
    return responses.select(
        *requests.columns, "outcome", "bar_count", *ProviderResponse._fields
    )


def read_latest_quotes(watchlist: DataFrame, provider: Provider) -> DataFrame:
    """Fetch each watchlist ticker's ``quotes``, with the ``outcome``, status and raw body.

    A response is a JSON object whose ``rows`` are objects with the ``QUOTE_FIELDS``. Missing or
    mistyped fields are parsed as null.
    """
    requests = watchlist.select(
        "ticker", format_string(QUOTE_REQUEST, "ticker").alias("request")
    )
    field_types = {name: data_type for name, (_, data_type) in QUOTE_FIELDS.items()}
    quote_schema = ", ".join(" ".join(column) for column in QUOTE_FIELDS.values())
    parsed = inline(array(parse_records("body", field_types, "rows", "quotes")))
    responses = (
        provider.answer(requests)
        .select("*", parsed)
        .withColumn("outcome", outcome("quotes"))
    )
    quotes = when(
        col("outcome") == "ok", col("quotes").cast(f"array<struct<{quote_schema}>>")
    )
    return responses.select(
        "ticker", "outcome", quotes.alias("quotes"), *ProviderResponse._fields
    )


def _fetch_responses(
    requests: DataFrame,
    column: str,
    fetch: Callable[[str], ProviderResponse],
    connections: int,
) -> DataFrame:
    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                statuses, bodies = zip(*map(fetch, chunk[column].to_pylist()))
                chunk = chunk.append_column(
                    "http_status", pa.array(statuses, pa.int32())
                )
                yield chunk.append_column("body", pa.array(bodies, pa.string()))

    response_columns = {
        "http_status": lit(None).cast("int"),
        "body": lit(None).cast("string"),
    }
    schema = requests.withColumns(response_columns).schema
    return requests.repartition(connections).mapInArrow(fetch_partition, schema)
