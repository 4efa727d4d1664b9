"""Builders for synthetic test rows matching the table schemas. Omitted columns default to null."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerflow import schemas
from tickerflow.functions.dates import MILLIS_PER_DAY

FIRST_DAY = date(2023, 8, 23)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = rows.select(*columns) if columns else rows
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def day(day_offset: int) -> date:
    return FIRST_DAY + timedelta(day_offset)


def key(day_offset: int) -> int:
    return int(day(day_offset).strftime("%Y%m%d"))


def day_to_epoch_ms(day_offset: int) -> int:
    return (day(day_offset) - date(1970, 1, 1)).days * MILLIS_PER_DAY


def make_timestamp(day_offset: float) -> datetime:
    return datetime.combine(FIRST_DAY, datetime.min.time(), UTC) + timedelta(day_offset)


def bar(day_offset: int, close: float | None, **overrides) -> dict:
    """Build a complete OHLCV bar dated ``day_offset`` days after ``FIRST_DAY``."""
    prices = {"o": 9.5, "h": 99.0, "l": 1.0, "c": close}
    return prices | {"n": 7, "v": 1e3, "t": day_to_epoch_ms(day_offset)} | overrides


def make_raw_bar(
    bar_id: int, day_offset: int, close: float | None, ticker="AAA", **overrides
) -> dict:
    metadata = {
        "bar_id": bar_id,
        "ticker": ticker,
        "received_at": make_timestamp(day_offset + 1),
    }
    return metadata | bar(day_offset, close) | overrides


def make_response(response_id: int, body: list | str | None, ticker="AAA") -> dict:
    payload = json.dumps({"results": body}) if isinstance(body, list) else body
    metadata = {
        "start_date": day(0),
        "end_date": day(9),
        "fetched_at": make_timestamp(9),
    }
    return {"response_id": response_id, "ticker": ticker, "body": payload} | metadata


def quote(
    quote_id: int, day_offset: int, price: float | None, ticker="AAA", **overrides
) -> dict:
    timestamps = {
        "quote_date": f"{day(day_offset)}T00:00:00+09:00",
        "fetched_at": make_timestamp(day_offset),
    }
    prices = dict.fromkeys(schemas.PRICE_COLUMNS, price)
    return {"quote_id": quote_id, "ticker": ticker} | timestamps | prices | overrides


def message(
    offset: int, value: list | bytes | None, ticker: str | None = "AAA", **overrides
) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": "bars",
        "msg_time": make_timestamp(offset / 100),
        "msg_key": ticker and ticker.encode(),
        "msg_value": json.dumps(value).encode() if isinstance(value, list) else value,
    } | overrides


def make_history_rows(prices_by_ticker: dict[str, list[tuple]]) -> list[dict]:
    """Build price history rows for consecutive days from each ticker's (open, close) pairs."""
    rows = [
        {
            "ticker": ticker,
            "date_numeric": key(day_offset),
            "unix_timestamp": day_to_epoch_ms(day_offset),
        }
        | {"open": open_price, "close": close_price}
        for ticker, prices in prices_by_ticker.items()
        for day_offset, (open_price, close_price) in enumerate(prices)
    ]
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def history(spark: SparkSession, prices_by_ticker: dict[str, list[tuple]]) -> DataFrame:
    return make_dataframe(
        spark, schemas.PRICE_HISTORY, make_history_rows(prices_by_ticker)
    )
