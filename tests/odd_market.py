"""A small market dataset of edge cases. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests import builders as make
from tickerflow import schemas
from tickerflow.sources.tables import dataset_path

TICKERS = ["AAA", "aaa", "AAA ", "B/Ä.Z", "X:QUVORAUSD", "😀", "ｚ"]
DAYS = 191
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
EDGE_CASE_FIELDS = [
    {"c": "12"},
    {"c": None},
    {"t": 1.7e12},
    {"n": 3.0},
    {"o": [1]},
    {"v": "NaN"},
]
EDGE_CASE_ARRAYS = [
    "",
    " ",
    "null",
    "[]",
    "[null]",
    "[7]",
    "[[]]",
    "[{",
    '[{"c":1,"t":2}]x',
    "{}",
    "<p>",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "29/02/2024",
    " 2024-02-01",
    "2024-2-1 00:00",
    "2024-02-05 x",
]


def write(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each dataset as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in schemas.DATASETS.items():
        pq.write_table(
            make.make_arrow_table(schema, rows_by_table.get(name, [])),
            dataset_path(data_dir, name),
        )
    return str(data_dir)


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "watchlist": _make_watchlist(),
        "bar_responses": _make_responses(rng),
        "raw_bars": _duplicate_and_shuffle(rng, _make_raw_bars(rng)),
        "day_quotes": _duplicate_and_shuffle(rng, _make_quotes(rng)),
        "bar_messages": _duplicate_and_shuffle(rng, _make_messages(rng)),
        "price_history": _make_history(rng),
        "prediction_days": _duplicate_and_shuffle(rng, _make_prediction_days(rng)),
        "close_models": _make_models(rng),
        "forecast_log": _duplicate_and_shuffle(rng, _make_forecasts(rng)),
        "quote_responses": _make_quote_responses(),
    }


def _duplicate_and_shuffle(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_price(rng: random.Random, valid_price: float | None = None) -> float | None:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_NUMBERS)
    return rng.choice([9.5, 10.0, 10.25, 12.0]) if valid_price is None else valid_price


def _random_ticker(rng: random.Random) -> str:
    return rng.choice([*TICKERS, *["X:QUVORAUSD"] * 3])


def _random_bars_json(rng: random.Random) -> str:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_ARRAYS)
    first_day = rng.randrange(-600, DAYS)
    day_offsets = rng.choices(
        range(first_day, first_day + 60, 10), k=rng.randrange(1, 6)
    )
    bars = [
        make.bar(day_offset, rng.randrange(1, 40), extra={"c": "x"})
        for day_offset in day_offsets
    ]
    if rng.random() < 0.25:
        rng.choice(bars).update(rng.choice(EDGE_CASE_FIELDS))
    return json.dumps(bars, indent=rng.choice([None, 1]))


def _make_watchlist() -> list[dict]:
    entries = zip(
        [*TICKERS[:5], "NO PRICES"],
        ["stock", None, "Crypto", "stock", "crypto", "stock"],
        [190, 186, 190, 129, 190, 190],
        [1, None, 0, -2, 4, 2],
    )
    return [
        {
            "ticker": ticker,
            "asset_class": asset_class,
            "as_of": make.day(day),
            "horizon_days": horizon,
        }
        for ticker, asset_class, day, horizon in entries
    ]


def _make_responses(rng: random.Random) -> list[dict]:
    bodies = [
        None,
        *EDGE_CASE_ARRAYS,
        '{"Results":[]}',
        '{"results":[]} {}',
        "{'results':[]}",
    ]
    bodies += [
        f'{{"ticker":"?",\n"results": {_random_bars_json(rng)}}}' for _ in range(150)
    ]
    rng.shuffle(bodies)
    return [
        make.make_response(3 * index, body, _random_ticker(rng))
        for index, body in enumerate(bodies)
    ]


def _make_raw_bars(rng: random.Random) -> list[dict]:
    rows = []
    for bar_id in range(-5, 1500):
        day_offset = rng.choice([rng.randrange(DAYS), rng.randrange(150, DAYS), 170])
        start_ms = make.day_to_epoch_ms(day_offset)
        edge_case_time = rng.choice([None, -1, start_ms // 1000, start_ms + 86_399_999])
        fields = {name: _random_price(rng, 10.0) for name in "ohlv"} | {
            "n": rng.choice([7] * 9 + [None]),
            "t": edge_case_time if rng.random() < 0.1 else start_ms,
            "received_at": make.make_timestamp(
                rng.choice([day_offset + 1, day_offset + 8, 162])
            ),
        }
        rows.append(
            make.make_raw_bar(
                bar_id, day_offset, _random_price(rng), _random_ticker(rng), **fields
            )
        )
    return rows


def _make_quotes(rng: random.Random) -> list[dict]:
    rows = []
    for quote_id in range(200):
        split_ratio = rng.choice([0.0] * 9 + [2.0])
        fields = {
            "open": _random_price(rng),
            "stock_splits": _random_price(rng, split_ratio),
        }
        if rng.random() < 0.2:
            fields["quote_date"] = rng.choice(EDGE_CASE_DATES)
        day_offset = rng.randrange(100, DAYS + 2)
        rows.append(
            make.quote(
                quote_id, day_offset, _random_price(rng), _random_ticker(rng), **fields
            )
        )
    return rows


def _make_quote_responses() -> list[dict]:
    quote = {"Date": "2024-02-29T00:00:00+09:00", "Open": 5, "Close": "6", "close": 7}
    responses = [
        ("AAA", 200, '{"rows":[{"Date":"2024-02-01","Open":1,"Close":1}]}'),
        (
            "AAA",
            None,
            json.dumps({"rows": [quote, None, quote | {"Date": "2024-02-28"}]}),
        ),
        ("aaa", 403, json.dumps({"rows": [quote]})),
        ("AAA ", 200, json.dumps({"rows": [quote]})[:-1]),
        ("B/Ä.Z", 200, '{"rows":[{"Date":20240229,"Open":2.5,"Close":3}]}'),
        ("X:QUVORAUSD", 503, None),
    ]
    return [
        {"answer_id": index, "ticker": ticker, "http_status": status, "body": body}
        for index, (ticker, status, body) in enumerate(responses)
    ]


def _make_messages(rng: random.Random) -> list[dict]:
    rows = []
    for offset in rng.sample(range(300), 200):
        invalid_payloads = [None, b'[{"c":1,"t":2,"x":"\xff"}]']
        payload = rng.choice([_random_bars_json(rng).encode()] * 18 + invalid_payloads)
        fields = {
            "msg_partition": rng.choice([0, 0, 0, 5]),
            "msg_time": make.make_timestamp(rng.randrange(60) / 96),
            "msg_key": rng.choice(
                [_random_ticker(rng).encode()] * 12 + [None, None, b"\xff", b""]
            ),
        }
        rows.append(make.message(offset, payload, **fields))
    return rows


def _make_history(rng: random.Random) -> list[dict]:
    market_returns = [rng.gauss(0, 0.02) for _ in range(130)]
    series = {
        "FLAT": [(10.1, 10.1)] * 70,
        "ONE": [(5.0, 6.0)],
        "TWO": [(5.0, 6.0), (6.0, 4.0)],
    }
    series |= {"VOID": [(None, 1.0), (math.nan, 1.0)]}
    for index, ticker in enumerate(TICKERS):
        opens = [
            round(12 + 2 * math.sin(day / 9 + index), 1)
            for day in range(130 - 8 * index)
        ]
        series[ticker] = [
            (
                _random_price(rng, price),
                _random_price(
                    rng, price * (1 + market_return + rng.gauss(0, 0.004 * index))
                ),
            )
            for price, market_return in zip(opens, market_returns)
        ]
    rows = make.make_history_rows(series)
    duplicates = rng.choices([row for row in rows if row["ticker"] in TICKERS], k=12)
    rows += [
        row | {"unix_timestamp": 0, "close": _random_price(rng, row["open"])}
        for row in duplicates
    ]
    return [
        row | {"row_id": 7 * index}
        for index, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _make_prediction_days(rng: random.Random) -> list[dict]:
    return [
        {
            "ticker": ticker,
            "date": str(make.day(day_offset)),
            "date_numeric": make.key(day_offset),
        }
        | {"prediction": rng.choice(["NULL", "", None, "12.5"])}
        for ticker in [*TICKERS, "FLAT", "ONE", "TWO", "VOID", "NO PRICES"]
        for day_offset in range(160, 160 + rng.choice([1, 1, 3]))
    ]


def _make_models(rng: random.Random) -> list[dict]:
    scaler = dict(zip(schemas.SCALER_FIELDS, [20231000.0, 120.0, 12.0, 1.5, 9.0, 15.0]))
    edge_cases = [
        {"weights": None},
        {"weights": [0.1] * 393, "hidden": 8},
        {"weights": [0.1] * 1296 + [None]},
        {"weights": [math.nan] + [0.1] * 1296},
        {"scaler": None},
        {"scaler": scaler | {"open_std": None}},
        {"scaler": scaler | {"close_max": math.inf}},
        {"scaler": scaler | {"open_std": 0.0, "close_max": 9.0}},
        {"weights": [0.05] * 1297, "ticker": "TWO"},
        {"weights": [0.05] * 1297, "ticker": "TWO"},
    ]
    return [
        {
            "model_id": model_id,
            "ticker": rng.choice([*TICKERS[:5], "FLAT", "ONE", "NO PRICES"]),
            "trained_at": make.make_timestamp(rng.choice([20, 20.5, 60, 165])),
            "hidden": 16,
            "scaler": scaler,
            "weights": [rng.uniform(-0.4, 0.4) for _ in range(1297)],
        }
        | overrides
        for model_id, overrides in enumerate([{}] * 20 + edge_cases)
    ]


def _make_forecasts(rng: random.Random) -> list[dict]:
    rows = []
    for forecast_id in range(400):
        day_offset = rng.choice([rng.randrange(150, DAYS + 5), 160, 170])
        issued_at = make.make_timestamp(day_offset + rng.choice([-1, 0.999, 1]))
        rows.append(
            {
                "forecast_id": forecast_id,
                "ticker": _random_ticker(rng),
                "date_numeric": make.key(day_offset),
            }
            | {"prediction": _random_price(rng), "issued_at": issued_at}
        )
    return rows
