"""Batch inference with saved models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    flatten,
    inline,
    lit,
    row_number,
    transform,
    unix_date,
    when,
)

from tickerflow.functions.dates import key_to_date
from tickerflow.functions.scaling import (
    unscale_close,
    scale_close,
    scale_date,
    scale_open,
)
from tickerflow.models import lstm
from tickerflow.models.segments import (
    NUMBERS,
    SegmentBatch,
    SegmentProcessor,
    map_segment_batches,
    collect_segment_array,
    segment_number,
)
from tickerflow.operators.features import TICKER, are_series_short, mark_series_short
from tickerflow.operators.joins import join_salted

# LSTM state modes: RESET scores each row from zero state; CARRY uses the previous row's state.
RESET = "reset"
CARRY = "carry"


def score_close_models(
    df: DataFrame,
    models: DataFrame,
    state: str = RESET,
    keys: Sequence[str] = TICKER,
    restart_on: Sequence[str] = (),
    keep_unscored: bool = False,
) -> DataFrame:
    """Score each row with every model that matches it on the join ``keys``.

    ``df`` requires ``pos``, ``date_numeric`` and ``open``; ``models`` requires ``scaler`` and
    ``weights``. Other columns of both are passed through. Adds the raw model ``output``, its value
    in price units as ``predicted``, and the scaled ``target`` if ``df`` has a ``close`` column.
    ``CARRY`` mode expects one model per key and treats each ``restart_on`` value as a separate
    sequence. Rows without a model are dropped, or kept with nulls if ``keep_unscored`` is set.
    """
    if state not in _SCORERS:
        raise ValueError(f"The state must be one of {sorted(_SCORERS)}.")
    sequence_keys = [*keys, *restart_on]
    value_cols = [name for name in df.columns if name not in (*sequence_keys, "pos")]
    segments = df.groupBy(*sequence_keys, segment_number(df).alias("segment"))
    segments = segments.agg(collect_segment_array(value_cols).alias("rows"))
    join_type = "left" if keep_unscored else "inner"
    if state == CARRY or are_series_short(df):
        segments = segments.join(models, list(keys), join_type)
    else:
        segments = join_salted(segments, models, keys, ["segment"], join_type)
    segments = segments.withColumn("resumes", lit(False))
    if state == CARRY:
        segment_window = Window.partitionBy(*sequence_keys).orderBy("segment")
        segments = segments.withColumn("resumes", row_number().over(segment_window) > 1)
        segments = segments.sortWithinPartitions(*sequence_keys, "segment")
    inputs = transform(
        "rows",
        lambda row: array(scale_date(row["date_numeric"]), scale_open(row["open"])),
    )
    scaled_df = segments.withColumn("inputs", flatten(inputs))
    scored_df = map_segment_batches(
        scaled_df, _SCORERS[state](), consumed=["inputs", "weights", "segment"]
    )
    exploded_df = (
        scored_df.select(
            "*", inline(arrays_zip("rows", "outputs")).alias("row", "output")
        )
        .select("*", "row.*")
        .withColumn("output", when(col("open").isNotNull(), col("output")))
        .withColumn("predicted", unscale_close("output"))
        .withColumns({"target": scale_close()} if "close" in value_cols else {})
    )
    return exploded_df.drop("rows", "outputs", "row", "scaler")


def score_days(days_df: DataFrame, models: DataFrame, state: str = RESET) -> DataFrame:
    """Add a ``prediction`` to rows that are unique per ticker and day; null if no model matches."""
    indexed_df = mark_series_short(
        days_df.withColumn("pos", unix_date(key_to_date("date_numeric")))
    )
    scored_df = score_close_models(indexed_df, models, state, keep_unscored=True)
    return scored_df.drop("pos", "output").withColumnRenamed("predicted", "prediction")


class _ResetScorer(SegmentProcessor):
    results = {"outputs": NUMBERS}

    def work(self, batch: SegmentBatch) -> dict[str, list]:
        pairs = zip(batch.arrays("weights"), batch.arrays("inputs", lstm.INPUTS))
        return {
            "outputs": [
                lstm.score_rows(w, inputs) if w.size else [] for w, inputs in pairs
            ]
        }


class _CarryScorer(SegmentProcessor):
    results = {"outputs": NUMBERS}

    def __init__(self):
        self._states = []

    def work(self, batch: SegmentBatch) -> dict[str, list]:
        weights = batch.arrays("weights")
        inputs = batch.arrays("inputs", lstm.INPUTS)
        initial_states = [
            np.zeros((2, 1, lstm.hidden_units(vector))) for vector in weights
        ]
        self._states = batch.continuing(initial_states, self._states)
        outputs = [[] for _ in weights]
        longest_first = sorted(range(len(weights)), key=lambda i: -len(inputs[i]))
        for num_weights in {len(vector) for vector in weights if vector.size}:
            segment_indices = [
                i for i in longest_first if len(weights[i]) == num_weights
            ]
            networks = lstm.NetworkStack(
                np.stack([weights[i] for i in segment_indices]),
                np.stack([self._states[i] for i in segment_indices], axis=1),
            )
            padded_outputs = _run_batched_sequences(
                networks, [inputs[i] for i in segment_indices]
            )
            for stack_idx, i in enumerate(segment_indices):
                outputs[i] = padded_outputs[: len(inputs[i]), stack_idx, 0].copy()
                self._states[i] = networks.state[:, stack_idx]
        return {"outputs": outputs}


def _run_batched_sequences(
    networks: lstm.NetworkStack, sequences: list[np.ndarray]
) -> np.ndarray:
    """Run sequences sorted longest first as a batch, stopping each network at its sequence end."""
    padded_inputs = np.zeros((len(sequences[0]), len(sequences), 1, lstm.INPUTS))
    for index, sequence in enumerate(sequences):
        padded_inputs[: len(sequence), index, 0] = lstm.clip_inputs(
            sequence, np.float64
        )
    outputs = np.zeros(padded_inputs.shape[:3])
    start = 0
    for num_active in range(len(sequences), 0, -1):
        stop = len(sequences[num_active - 1])
        outputs[start:stop, :num_active] = networks.run(
            padded_inputs[start:stop, :num_active]
        )
        start = stop
    return outputs


_SCORERS = {RESET: _ResetScorer, CARRY: _CarryScorer}
