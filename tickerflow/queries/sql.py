"""Shared SQL expressions and CTEs for the DuckDB queries."""

from tickerflow.queries.common import DEFAULT_TICKER
from tickerflow.schemas import (
    BAR_FIELDS,
    HISTORY_COLUMNS,
    INTEGER_BAR_FIELDS,
    SCALER_FIELDS,
)


def day_of(millis: str) -> str:
    """Build SQL that converts epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor({millis} / 86400000)::INTEGER)"


def key_of(date: str) -> str:
    """Build SQL that converts a date to a yyyyMMdd integer key."""
    return f"strftime({date}, '%Y%m%d')::BIGINT"


def json_bars(json_expr: str, path: str) -> str:
    """Build SQL that parses a JSON array into bar structs, with null for mistyped fields."""
    fields = []
    for name in BAR_FIELDS:
        dtype = "BIGINT" if name in INTEGER_BAR_FIELDS else "DOUBLE"
        type_check = f"json_type(e, '$.{name}') IN ('BIGINT', 'UBIGINT', '{dtype}')"
        fields.append(
            f"{name}: CASE WHEN {type_check} THEN TRY_CAST((e ->> '$.{name}') AS {dtype}) END"
        )
    return f"[{{{', '.join(fields)}}} FOR e IN json_extract({json_expr}, '{path}[*]')]"


def zero_state_outputs(table: str, key_columns: str) -> str:
    """Build SQL for each row's zero-state LSTM ``output`` and ``predicted``, by ``model_id``."""

    def gate_params(offset: int) -> str:
        return (
            f"(weights[2 * (unit + {offset}) + 1], weights[2 * (unit + {offset}) + 2], "
            f"weights[unit + {offset} + 1153] + weights[unit + {offset} + 1217])"
        )

    return f"""
    SELECT {key_columns}, model_id,
           any_value(output_bias) + sum(output_weight / (1 + exp(-(o[1] * x + o[2] * y + o[3])))
               * tanh(tanh(g[1] * x + g[2] * y + g[3]) / (1 + exp(-(i[1] * x + i[2] * y + i[3])))))
               AS output,
           output * any_value(scaler.close_max - scaler.close_min) + any_value(scaler.close_min)
               AS predicted
    FROM (
        SELECT *,
               (date_numeric - scaler.date_mean) / coalesce(nullif(scaler.date_std, 0), 1) AS x,
               (open - scaler.open_mean) / coalesce(nullif(scaler.open_std, 0), 1) AS y
        FROM {table} JOIN (
            SELECT model_id, scaler, list_value{gate_params(0)} AS i, list_value{gate_params(32)} AS g,
                   list_value{gate_params(48)} AS o, weights[1281 + unit] AS output_weight,
                   weights[1297] AS output_bias
            FROM (SELECT *, unnest(range(16)) AS unit FROM usable)) USING (model_id))
    GROUP BY {key_columns}, model_id"""


HISTORY_SELECT_LIST = ", ".join(HISTORY_COLUMNS)
HISTORY_ALIASES = ", ".join(
    f"{field} AS {column}" for field, column in BAR_FIELDS.items()
)
DATE = "strptime(date_numeric::VARCHAR, '%Y%m%d')::DATE"
MONTH = "(date_numeric // 100)::INTEGER"
LOOKBACK_START = "(as_of - INTERVAL 2 YEAR)::DATE"
BY_DAY = "PARTITION BY ticker ORDER BY date_numeric"
FINITE_CLOSE = "CASE WHEN isfinite(close) THEN close END"

BARS = f"""bars AS (
    SELECT DISTINCT bar_id, ticker, {HISTORY_ALIASES}, received_at,
           {day_of("t")} AS date, {key_of(day_of("t"))} AS date_numeric
    FROM raw_bars WHERE t IS NOT NULL)"""

LATEST_BARS = f"""{BARS},
winners AS (
    SELECT * FROM bars QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, date))"""

QUOTES = f"""quotes AS (
    SELECT DISTINCT *, {key_of("date")} AS date_numeric,
           0::BIGINT AS num_of_trans, 0::DOUBLE AS trading_volume, 0::BIGINT AS unix_timestamp
    FROM (SELECT *, TRY_CAST(left(quote_date, 10) AS DATE) AS date FROM day_quotes
          WHERE regexp_matches(quote_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
    WHERE date IS NOT NULL)"""

RESPONSES = f"""responses AS (
    SELECT response_id, ticker, body, json_type(document) AS kind,
           CASE WHEN json_type(document, '$.results') = 'ARRAY'
                THEN {json_bars("document", "$.results")} END AS bars
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM bar_responses))"""

IS_INCOMPLETE = " OR ".join(f"b.{name} IS NULL" for name in BAR_FIELDS)
IS_CONSUMABLE = "len([b FOR b IN bars IF b.c IS NULL OR b.t IS NULL]) = 0"
UNNESTED = "(generate_subscripts(bars, 1) - 1)::INTEGER AS pos, unnest(bars, recursive := true)"

RESPONSE_BARS = f"""{RESPONSES},
response_bars AS (
    SELECT *, {day_of("t")} AS date
    FROM (SELECT response_id, ticker, {UNNESTED} FROM responses
          WHERE len([b FOR b IN bars IF {IS_INCOMPLETE}]) = 0))"""

MESSAGES = f"""messages AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN {json_bars("document", "$")} END AS bars
    FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS document
          FROM (SELECT *, try(decode(msg_value)) AS text,
                       CASE WHEN msg_key IS NULL THEN '{DEFAULT_TICKER}'
                            ELSE try(decode(msg_key)) END AS ticker
                FROM (SELECT *, count(*) AS deliveries FROM bar_messages GROUP BY ALL))))"""

MESSAGE_BARS = f"""{MESSAGES},
consumable AS (
    SELECT ticker, msg_partition, msg_offset, bars,
           row_number() OVER (PARTITION BY ticker ORDER BY msg_time, msg_partition, msg_offset)
               AS arrival
    FROM messages WHERE ticker IS NOT NULL AND {IS_CONSUMABLE}),
message_bars AS (
    SELECT *, {day_of("t")} AS date
    FROM (SELECT * EXCLUDE (bars), {UNNESTED} FROM consumable))"""

CLOSES = """closes AS (
    SELECT ticker, date_numeric, arg_max(close, row_id) AS close
    FROM price_history WHERE isfinite(close) AND close > 0 GROUP BY ALL)"""

MOVES = """moves AS (
    SELECT ticker, date_numeric, open, close, close / open - 1 AS move
    FROM price_history WHERE isfinite(open) AND isfinite(close) AND open > 0 AND close > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, date_numeric))"""

SPLITS = f"""splits AS (
    SELECT row_id, ticker, date_numeric, open, close,
           (row_number() OVER ({BY_DAY}, row_id) - 1)::INTEGER AS pos,
           CASE WHEN pos < count(*) OVER (PARTITION BY ticker) * 7 // 10
                THEN 'train' ELSE 'test' END AS split
    FROM price_history WHERE isfinite(open) AND isfinite(close))"""

MODELS = f"""usable AS (
    SELECT * FROM close_models
    WHERE len(weights) = 1297 AND len([w FOR w IN weights IF isfinite(w)]) = 1297
      AND {" AND ".join(f"isfinite(scaler.{name})" for name in SCALER_FIELDS)}),
newest AS (SELECT ticker, max(model_id) AS model_id FROM usable GROUP BY ticker)"""
