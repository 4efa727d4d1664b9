"""Test saved-model queries with no SQL equivalent against row-by-row reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests import builders as make
from tests import naive
from tests.builders import make_dataframe, tuples
from tickerflow import schemas
from tickerflow.models import lstm, registry
from tickerflow.models.forecasting import forecast_close, score_as_of
from tickerflow.plans import model_cycle
from tickerflow.queries import saved_models, streams
from tickerflow.queries.common import create_working_copy
from tickerflow.sources.tables import dataset_path, read_dataset, read_table


@pytest.fixture(params=["market", "odd", "odd in segments"])
def folder(request, cut_groups) -> str:
    if "segments" in request.param:
        cut_groups(25)
    return request.getfixturevalue(request.param.split()[0])


def iter_models_with_splits(data_dir: str):
    models = naive.current_models(data_dir)
    for ticker, rows in naive.group_by_ticker(
        naive.table(data_dir, "price_history")
    ).items():
        if ticker in models:
            yield models[ticker], naive.splits(rows)


def test_each_split_is_scored_as_one_sequence(spark, folder):
    expected = {}
    for model, splits in iter_models_with_splits(folder):
        for split_name, rows in splits.items():
            outputs = naive.outputs(
                model["weights"], naive.examples(rows, model["scaler"]), True
            )
            for row_id, output in zip(rows.row_id, outputs):
                keys = model["ticker"], split_name, model["model_id"]
                expected[row_id] = (*keys, pytest.approx(output, abs=1e-10))
    scored = saved_models.score_models_carry(spark, folder).collect()
    assert len(scored) == len(expected)
    assert {row[0]: row[1:] for row in scored} == expected


def test_errors_by_split_and_state(spark, folder):
    expected = {}
    for model, splits in iter_models_with_splits(folder):
        for split_name, rows in splits.items():
            for state in ("reset", "carry") if len(rows) else ():
                examples = naive.examples(rows, model["scaler"])
                rmse = naive.error(model["weights"], examples, state == "carry")
                values = model["model_id"], len(rows), rmse**2, rmse
                expected[model["ticker"], split_name, state] = pytest.approx(
                    values, rel=1e-9
                )
    errors = saved_models.model_error_by_split(spark, folder).collect()
    assert {row[:3]: row[3:] for row in errors} == expected


def test_warm_start_matches_reference_adam(spark, folder):
    expected = {}
    for model, splits in iter_models_with_splits(folder):
        train, test = (
            naive.examples(rows, model["scaler"]) for rows in splits.values()
        )
        if len(train):
            weights, residuals = naive.train(model["weights"], train, epochs=5)
            errors = [naive.error(model["weights"], train)]
            errors += [naive.error(weights, train), naive.error(weights, test)]
            values = model["model_id"], len(residuals), *errors
            expected[model["ticker"]] = pytest.approx(values, rel=1e-7, abs=1e-9)
    report = saved_models.warm_start_training(spark, folder).collect()
    assert {row[0]: row[1:] for row in report} == expected


def test_online_training_scores_each_bar_before_updating_weights(spark, folder):
    feed = (
        naive.table(folder, "raw_bars").drop_duplicates("bar_id").sort_values("bar_id")
    )
    feed = feed[feed.t.notna() & np.isfinite(feed.o) & np.isfinite(feed.c)]
    days = (
        pd.to_datetime(feed.t.astype("int64"), unit="ms")
        .dt.strftime("%Y%m%d")
        .astype(int)
    )
    feed = feed.assign(date_numeric=days, open=feed.o, close=feed.c)
    expected = {}
    for ticker, model in naive.current_models(folder).items():
        rows = feed[(feed.ticker == ticker) & (feed.received_at > model["trained_at"])]
        _, residuals = naive.train(
            model["weights"], naive.examples(rows, model["scaler"]), epochs=1
        )
        if residuals:
            values = model["model_id"], len(residuals), naive.rmse(residuals)
            expected[ticker] = pytest.approx(values, rel=1e-7)
    report = streams.stream_online_training(spark, folder).collect()
    assert {row[0]: row[1:] for row in report} == expected


def test_warm_start_appends_new_versions_and_preserves_existing_ones(spark, odd):
    models = create_working_copy(spark, odd, "close_models")
    history = dataset_path(odd, "price_history")
    trained_count = model_cycle.warm_start(
        spark, history=history, models=models, epochs=1
    ).count()
    existing_ids = {
        row[0] for row in tuples(read_dataset(spark, odd, "close_models"), "model_id")
    }
    stored = read_table(spark, models, schemas.CLOSE_MODELS)
    new_models = registry.filter_valid_models(stored).where(
        col("model_id") > max(existing_ids)
    )
    assert (
        stored.select("model_id").distinct().count()
        == len(existing_ids) + trained_count
    )
    assert new_models.count() == trained_count > 0


def test_invalid_models_are_reported_with_failure_reason(spark, odd):
    report = registry.unusable_models(read_dataset(spark, odd, "close_models"))
    expected = ["no_weights", "wrong_size", *["bad_weight"] * 2, *["bad_scaler"] * 3]
    assert [reason for _, reason in tuples(report, "model_id", "fault")] == expected


@pytest.mark.parametrize("state", ["reset", "carry"])
def test_forecast_supports_mixed_hidden_sizes(spark, state):
    scaler = dict(zip(schemas.SCALER_FIELDS, [20230825.0, 2.0, 10.0, 1.0, 9.0, 12.0]))
    weights = {
        "SMALL": lstm.initial_weights(8, 0),
        "LARGE": lstm.initial_weights(32, 0),
    }
    records = [
        {"model_id": model_id, "ticker": ticker, "scaler": scaler, "weights": vector}
        for model_id, (ticker, vector) in enumerate(weights.items())
    ]
    models = registry.current_models(
        make_dataframe(spark, schemas.CLOSE_MODELS, records), sizes=(8, 32)
    )
    history = make.history(
        spark, dict.fromkeys([*weights, "NO MODEL"], [(11.0, 10.0)] * 3)
    )
    days = history.select(*schemas.DAY_KEY)
    forecasts = (
        forecast_close(days, history, models, state).orderBy("date_numeric").toPandas()
    )
    assert forecasts.prediction.isna().equals(forecasts.ticker == "NO MODEL")
    for ticker, vector in weights.items():
        rows = forecasts[forecasts.ticker == ticker].assign(close=0.0)
        outputs = naive.outputs(
            vector, naive.examples(rows, scaler), carry=state == "carry"
        )
        assert list(rows.prediction) == pytest.approx(naive.prices(outputs, scaler))
    assert len(forecasts) == 9


def test_promoted_models_are_persisted(spark, odd, tmp_path):
    report = model_cycle.promote_models(
        spark,
        history=dataset_path(odd, "price_history"),
        models=dataset_path(odd, "close_models"),
        current=str(tmp_path),
    )
    promoted = tuples(report.where("status = 'promoted'"), "model_id")
    assert promoted == tuples(read_table(spark, str(tmp_path)), "model_id") != []


def test_only_recurrent_weights_are_zeroed(spark):
    vectors = [lstm.initial_weights(hidden, seed=0) for hidden in (1, 8, 16, 32)]
    models = make_dataframe(
        spark, "weights array<double>", [{"weights": vector} for vector in vectors]
    )
    zeroed = [row.weights for row in registry.zero_recurrent_weights(models).collect()]
    for vector in vectors:
        lstm.unpack_weights(vector).recurrent[:] = 0
    assert zeroed == [vector.tolist() for vector in vectors]


@pytest.mark.parametrize("group_rows", [100, 2])
def test_score_as_of_keeps_null_keys_and_duplicates(
    spark, cut_groups, no_broadcasts, group_rows
):
    cut_groups(group_rows)
    weights = lstm.initial_weights(lstm.HIDDEN, seed=0)
    scaler = dict(zip(schemas.SCALER_FIELDS, [make.key(1), 1, 0, 1, 0, 1]))
    model = {
        "model_id": 7,
        "trained_at": make.make_timestamp(0),
        "scaler": scaler,
        "weights": weights,
    }
    models = make_dataframe(
        spark, schemas.CLOSE_MODELS, [model | {"ticker": "AAA"}, model]
    )
    rows = [
        (1, "AAA", make.key(0), 2.0),
        (2, "AAA", make.key(1), 2.0),
        (2, "AAA", make.key(1), 2.0),
        (3, "AAA", None, 2.0),
        (4, None, make.key(1), 2.0),
        (5, "", make.key(1), 2.0),
        (6, "AAA", make.key(1), None),
    ]
    columns = ["row_id", *schemas.DAY_KEY, "open"]
    history = make_dataframe(
        spark, schemas.PRICE_HISTORY, [dict(zip(columns, row)) for row in rows]
    )
    (predicted,) = lstm.score_rows(weights, np.array([[0.0, 2.0]]))
    assert tuples(score_as_of(history, models), "row_id", "model_id", "predicted") == [
        (1, None, None),
        *[(2, 7, predicted)] * 2,
        *((row_id, None, None) for row_id in (3, 4, 5)),
    ]
    assert score_as_of(history.limit(0), models).isEmpty()
