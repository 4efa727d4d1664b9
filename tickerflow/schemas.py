"""Schemas and key columns of the tables that the jobs read and write."""

DAY_KEY = ["ticker", "date_numeric"]
MESSAGE_KEY = ["msg_partition", "msg_offset"]

# Maps the bar provider's field names to history column names.
BAR_FIELDS = {
    "o": "open",
    "h": "high",
    "l": "low",
    "c": "close",
    "n": "num_of_trans",
    "v": "trading_volume",
    "t": "unix_timestamp",
}
INTEGER_BAR_FIELDS = ("n", "t")

PRICE_COLUMNS = ["open", "high", "low", "close"]
HISTORY_COLUMNS = [*BAR_FIELDS.values(), *DAY_KEY]
PREDICTION_COLUMNS = ["date", "date_numeric", "prediction", "ticker"]
SCALER_FIELDS = [
    "date_mean",
    "date_std",
    "open_mean",
    "open_std",
    "close_min",
    "close_max",
]
MODEL_COLUMNS = ["model_id", "ticker", "trained_at", "hidden", "scaler", "weights"]

BAR = "o double, h double, l double, c double, n bigint, v double, t bigint"
SCALER = "struct<" + ", ".join(f"{field} double" for field in SCALER_FIELDS) + ">"
DAYS = "ticker string, date_numeric bigint"
HISTORY = (
    "open double, high double, low double, close double, num_of_trans bigint, "
    f"trading_volume double, unix_timestamp bigint, {DAYS}"
)

WATCHLIST = "ticker string, asset_class string, as_of date, horizon_days int"
BAR_RESPONSES = (
    "response_id bigint, ticker string, start_date date, end_date date, fetched_at timestamp, "
    "body string"
)
RAW_BARS = f"bar_id bigint, ticker string, {BAR}, received_at timestamp"
DAY_QUOTES = (
    "quote_id bigint, ticker string, quote_date string, open double, high double, low double, "
    "close double, volume bigint, dividends double, stock_splits double, fetched_at timestamp"
)
QUOTE_RESPONSES = "answer_id bigint, ticker string, fetched_at timestamp, http_status int, body string"
BAR_MESSAGES = (
    "msg_offset bigint, msg_partition int, topic string, msg_time timestamp, msg_key binary, "
    "msg_value binary"
)
PRICE_HISTORY = f"row_id bigint, {HISTORY}"
PREDICTION_DAYS = "date string, date_numeric bigint, prediction string, ticker string"
CLOSE_MODELS = (
    f"model_id bigint, ticker string, trained_at timestamp, hidden int, scaler {SCALER}, "
    "weights array<double>"
)
FORECAST_LOG = f"forecast_id bigint, {DAYS}, prediction double, issued_at timestamp"

DATASETS = {
    "watchlist": WATCHLIST,
    "bar_responses": BAR_RESPONSES,
    "raw_bars": RAW_BARS,
    "day_quotes": DAY_QUOTES,
    "quote_responses": QUOTE_RESPONSES,
    "bar_messages": BAR_MESSAGES,
    "price_history": PRICE_HISTORY,
    "prediction_days": PREDICTION_DAYS,
    "close_models": CLOSE_MODELS,
    "forecast_log": FORECAST_LOG,
}
