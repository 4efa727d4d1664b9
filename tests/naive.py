"""Naive reference implementation of the model that processes one row and ticker at a time."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tickerflow.sources.tables import dataset_path


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(dataset_path(data_dir, name))


def group_by_ticker(history: pd.DataFrame) -> dict[str, pd.DataFrame]:
    valid_rows = history[np.isfinite(history.open) & np.isfinite(history.close)]
    return dict(
        list(valid_rows.sort_values(["date_numeric", "row_id"]).groupby("ticker"))
    )


def splits(rows: pd.DataFrame) -> dict[str, pd.DataFrame]:
    train_size = len(rows) - math.ceil(0.3 * len(rows))
    return {"train": rows.iloc[:train_size], "test": rows.iloc[train_size:]}


def scaler(rows: pd.DataFrame) -> dict[str, float]:
    is_constant = rows.open.nunique() == 1
    return {
        "date_mean": rows.date_numeric.mean(),
        "date_std": rows.date_numeric.std(ddof=0),
        "open_mean": rows.open.iloc[0] if is_constant else rows.open.mean(),
        "open_std": 0.0 if is_constant else rows.open.std(ddof=0),
        "close_min": rows.close.min(),
        "close_max": rows.close.max(),
    }


def examples(rows: pd.DataFrame, stats: dict[str, float]) -> np.ndarray:
    return np.column_stack(
        [
            (rows.date_numeric - stats["date_mean"]) / (stats["date_std"] or 1),
            (rows.open - stats["open_mean"]) / (stats["open_std"] or 1),
            (rows.close - stats["close_min"])
            / (stats["close_max"] - stats["close_min"] or 1),
        ]
    )


def prices(scaled: np.ndarray, stats: dict[str, float]) -> np.ndarray:
    return scaled * (stats["close_max"] - stats["close_min"]) + stats["close_min"]


def current_models(data_dir: str) -> dict[str, dict]:
    latest_models = {}
    saved_models = pq.read_table(dataset_path(data_dir, "close_models"))
    for model in saved_models.sort_by("model_id").to_pylist():
        params = [*(model["weights"] or []), *(model["scaler"] or {}).values()]
        if len(params) == 1297 + 6 and np.isfinite(np.array(params, float)).all():
            latest_models[model["ticker"]] = model | {
                "weights": np.array(model["weights"])
            }
    return latest_models


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def unpack_weights(weights: np.ndarray) -> list[np.ndarray]:
    hidden_size = next(
        h for h in range(1, 99) if 4 * h * (h + 4) + h + 1 == len(weights)
    )
    w, u, *vectors = np.split(
        weights, np.cumsum([8, 4 * hidden_size, 4, 4, 1]) * hidden_size
    )
    return [w.reshape(-1, 2), u.reshape(-1, hidden_size), *vectors]


def outputs(weights: np.ndarray, rows: np.ndarray, carry: bool = False) -> np.ndarray:
    w, u, b1, b2, w_out, b_out = unpack_weights(np.asarray(weights))
    h = c = np.zeros(len(w_out))
    predictions = []
    for x in rows[:, :2]:
        if not carry:
            h = c = np.zeros(len(w_out))
        i, f, g, o = (w @ x + u @ h + b1 + b2).reshape(4, -1)
        c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
        h = sigmoid(o) * np.tanh(c)
        predictions.append(w_out @ h + b_out[0])
    return np.array(predictions)


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def error(weights: np.ndarray, rows: np.ndarray, carry: bool = False) -> float:
    return rmse(outputs(weights, rows, carry) - rows[:, 2])


def row_gradient(weights: np.ndarray, row: np.ndarray) -> tuple[float, np.ndarray]:
    """Return one row's prediction error and squared-error gradient, starting from zero state."""
    w, _, b1, b2, w_out, b_out = unpack_weights(weights)
    i, f, g, o = (w @ row[:2] + b1 + b2).reshape(4, -1)
    i, g, o = sigmoid(i), np.tanh(g), sigmoid(o)
    t = np.tanh(i * g)
    err = w_out @ (o * t) + b_out[0] - row[2]
    dc = 2 * err * w_out * o * (1 - t * t)
    dz = np.concatenate(
        [
            dc * g * i * (1 - i),
            0 * f,
            dc * i * (1 - g * g),
            2 * err * w_out * t * o * (1 - o),
        ]
    )
    grads = [
        np.outer(dz, row[:2]).ravel(),
        np.zeros(dz.size * len(w_out)),
        dz,
        dz,
        2 * err * o * t,
    ]
    return err, np.concatenate([*grads, [2 * err]])


def train(
    weights: np.ndarray, rows: np.ndarray, epochs: int
) -> tuple[np.ndarray, list[float]]:
    """Train with standard Adam at batch size 1; return the final weights and per-step errors."""
    m = v = 0
    errors = []
    for step, row in enumerate([*rows] * epochs, start=1):
        err, gradient = row_gradient(weights, row)
        gradient += 0.00001 * weights
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        weights = weights - 0.001 * m / (1 - 0.9**step) / (
            np.sqrt(v / (1 - 0.999**step)) + 1e-8
        )
        errors.append(err)
    return weights, errors
