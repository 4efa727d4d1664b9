"""Train a stateful LSTM per series using truncated backpropagation through time.

Row-by-row training lets the recurrent weights decay and never exposes the network to the
recurrent state it receives during sequence inference. This module carries that state across rows
during training as well.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickerflow.models import adam, lstm
from tickerflow.models.segments import (
    EXAMPLE_WIDTH,
    NUMBERS,
    SegmentBatch,
    SegmentProcessor,
)
from tickerflow.models.training import Training, describe_series, train_series
from tickerflow.operators.features import TICKER

EPOCHS = 20
ROWS_PER_UPDATE = 8
# The learning rate decays linearly from this value to zero over the course of training.
INITIAL_LEARNING_RATE = 0.02


def fit_sequence_models(split_df: DataFrame, training: Training) -> DataFrame:
    """Fit one LSTM per ticker that has training rows and return it with its series metadata."""
    series_df = describe_series(split_df).drop("test_scaler")
    models_df = train_series(
        split_df, series_df, TICKER, training, _SequenceFitter(training)
    )
    return models_df.withColumn("hidden", lit(training.hidden))


@dataclass
class _TrainingState:
    optimizer: np.ndarray
    state: np.ndarray
    planned_rows: int
    seen_rows: int = 0
    updates: int = 0


class _SequenceFitter(SegmentProcessor):
    results = {"weights": NUMBERS}
    carried = ("_learners",)

    def __init__(self, training: Training):
        self._training = training
        self._start = lstm.initial_weights(training.hidden, training.seed).astype(
            np.float32
        )
        self._learners = []

    def work(self, batch: SegmentBatch) -> dict[str, list]:
        new_learners = [
            self._new_learner(row_count) for row_count in batch.values("train_rows")
        ]
        self._learners = learners = batch.continuing(new_learners, self._learners)
        windows = [
            np.split(examples, range(ROWS_PER_UPDATE, len(examples), ROWS_PER_UPDATE))
            for examples in batch.arrays("train", EXAMPLE_WIDTH)
        ]
        window_counts = np.array([len(segment_windows) for segment_windows in windows])
        total_steps = window_counts * batch.values("passes")
        is_first_segment = np.equal(batch.values("segment"), 0)
        for step in range(total_steps.max()):
            is_active, window_indices = total_steps > step, step % window_counts
            for index in np.flatnonzero(
                is_active & is_first_segment & (window_indices == 0)
            ):
                learners[index].state[...] = 0
            active_indices = np.flatnonzero(is_active)
            current_windows = [
                windows[index][window_indices[index]] for index in active_indices
            ]
            _train_step([learners[index] for index in active_indices], current_windows)
        return {
            "weights": [learner.optimizer[0].astype(np.float64) for learner in learners]
        }

    def _new_learner(self, num_train_rows: int) -> _TrainingState:
        state = np.zeros((2, 1, self._training.hidden), np.float32)
        return _TrainingState(
            adam.at_rest(self._start), state, num_train_rows * self._training.epochs
        )


def _train_step(learners: list[_TrainingState], windows: list[np.ndarray]) -> None:
    """Apply one Adam update to each model using the mean loss over its next window of rows."""
    examples = np.zeros((ROWS_PER_UPDATE, len(learners), 1, EXAMPLE_WIDTH), np.float32)
    sample_weights = np.zeros(examples.shape[:3], np.float32)
    for index, window in enumerate(windows):
        examples[: len(window), index, 0] = window
        sample_weights[: len(window), index] = 1 / ROWS_PER_UPDATE
    optimizer_state = np.stack([learner.optimizer for learner in learners], axis=1)
    recurrent_state = np.stack([learner.state for learner in learners], axis=1)
    networks = lstm.NetworkStack(optimizer_state[0], recurrent_state)
    gradient = networks.gradient(examples[..., :-1], examples[..., -1], sample_weights)
    lr_scale = np.array(
        [[1 - learner.seen_rows / learner.planned_rows] for learner in learners]
    )
    steps = np.array([[learner.updates + 1] for learner in learners])
    learning_rate, epsilon = np.float32(
        adam.corrected(steps, INITIAL_LEARNING_RATE * lr_scale)
    )
    adam.Updater(optimizer_state).apply(gradient, learning_rate, epsilon)
    for index, (learner, window) in enumerate(zip(learners, windows)):
        learner.optimizer, learner.state = (
            optimizer_state[:, index],
            networks.state[:, index],
        )
        learner.seen_rows += len(window)
        learner.updates += 1
