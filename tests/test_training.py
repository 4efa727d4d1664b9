"""Tests for model training: exact checks for fully specified results, accuracy checks otherwise."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import builders as make
from tests import naive
from tests.builders import tuples
from tickerflow.models import pooled
from tickerflow.models.segments import _split_record_batches
from tickerflow.models.sequence import fit_sequence_models
from tickerflow.operators.features import split_history
from tickerflow.plans import experiments
from tickerflow.sources.tables import dataset_path, overwrite_table, read_table

SINE_PRICES = [
    (12 + 2 * math.sin(day / 20), 12.1 + 2 * math.sin(day / 20)) for day in range(100)
]
PRICES_WITH_ALTERED_TEST_SPLIT = SINE_PRICES[:70] + [(99.0, 1.0)] * 30


@pytest.fixture(scope="module")
def long_series(market) -> dict[str, dict[str, pd.DataFrame]]:
    series = naive.group_by_ticker(naive.table(market, "price_history"))
    return {
        ticker: naive.splits(pdf) for ticker, pdf in series.items() if len(pdf) >= 100
    }


def filter_long_series(df, long_series) -> pd.DataFrame:
    pdf = df.toPandas()
    return pdf[pdf.ticker.isin(long_series)]


def write_history(spark, path, series) -> str:
    overwrite_table(make.history(spark, series), str(path))
    return str(path)


def test_longest_series_at_end_of_batch_get_full_cohorts():
    batch = pa.record_batch({"train_rows": range(9), "resumes": [False] * 9})
    cohorts = [
        chunk["train_rows"].to_pylist()
        for chunk in _split_record_batches([batch, batch[:0]], 4)
    ]
    assert cohorts == [[0], [1, 2, 3, 4], [5, 6, 7, 8]]


def test_hidden_size_search_saves_best_model_per_ticker(
    spark, market, long_series, tmp_path
):
    history = dataset_path(market, "price_history")
    results_df = experiments.search_hidden_size(
        spark, history=history, models=str(tmp_path)
    )
    trials = filter_long_series(results_df, long_series)
    best_trials = trials[trials.chosen].set_index("ticker")
    assert len(trials) == 3 * len(best_trials) == 3 * len(long_series)
    assert (best_trials.validation_rmse < best_trials.mean_rmse).mean() > 0.5
    for model in filter_long_series(
        read_table(spark, str(tmp_path)), long_series
    ).itertuples():
        train_pdf = long_series[model.ticker]["train"]
        split_idx = len(train_pdf) * 4 // 5
        scaler = naive.scaler(train_pdf.iloc[:split_idx])
        validation = train_pdf.iloc[split_idx:]
        outputs = naive.outputs(model.weights, naive.examples(validation, scaler))
        min_rmse = trials.validation_rmse[trials.ticker == model.ticker].min()
        assert model.hidden == best_trials.hidden[model.ticker]
        assert naive.rmse(
            naive.prices(outputs, scaler) - validation.close
        ) == pytest.approx(min_rmse)


def test_pooled_training_resumes_only_its_own_run(spark, tmp_path, configure):
    def train(run_name, prices, learning_rates):
        history = write_history(
            spark, tmp_path / "history", {"AAA": prices, "B": SINE_PRICES[:40]}
        )
        config = pooled.PooledTrainingConfig(learning_rates, updates=20, shard_rows=40)
        weights_path = f"{tmp_path}/{run_name}"
        experiments.train_pooled(
            spark, history=history, weights=weights_path, pooling=config
        )
        return tuples(read_table(spark, weights_path), "epoch", "weights")

    uninterrupted = train("straight", SINE_PRICES, (0.02, 0.01))
    # Weights must not depend on the Arrow batch size or on prices in the test split.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert (
        train("stopped", PRICES_WITH_ALTERED_TEST_SPLIT, (0.02,)) == uninterrupted[:1]
    )
    assert (
        train("stopped", PRICES_WITH_ALTERED_TEST_SPLIT, (0.02, 0.01)) == uninterrupted
    )
    retrained = train("stopped", SINE_PRICES[::-1], (0.02,))
    assert len([epoch for epoch in retrained if epoch not in uninterrupted]) == 1


def test_overflow_in_one_ticker_does_not_corrupt_pooled_model(spark, tmp_path):
    series = {"AAA": SINE_PRICES, "HUGE": [(1e308, -1e308), (-1e308, 1e308)] * 5}
    history = write_history(spark, tmp_path / "history", series)
    scored_df = experiments.train_pooled(
        spark, history=history, weights=f"{tmp_path}/weights"
    )
    train_pdf = scored_df.where("ticker = 'AAA' AND split = 'train'").toPandas()
    assert naive.rmse(train_pdf.output - train_pdf.target) < 0.05


@pytest.mark.parametrize(
    "earlier", [SINE_PRICES, [(10.0, 9.0 + day % 3) for day in range(50)]]
)
def test_same_day_close_does_not_leak_into_probability(spark, tmp_path, earlier):
    def get_last_probability(close):
        history = write_history(
            spark, tmp_path / "history", {"AAA": [*earlier, (10.0, close)]}
        )
        scored_df = experiments.classify_direction(
            spark, history=history, model=f"{tmp_path}/model"
        )
        return tuples(scored_df, "row_id", "probability")[-1][1]

    assert 0 <= get_last_probability(1.0) == get_last_probability(20.0) <= 1
