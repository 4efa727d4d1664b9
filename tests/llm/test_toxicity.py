"""Tests for the toxicity classifier's accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_dataframe, tuples
from tests.llm.corpus import (
    SCHEMAS,
    collect_column,
    documents,
    get_executed_plan,
    generate_text,
    read_corpus_rows,
    write_corpus,
)
from tickerflow.llm import queries, toxicity
from tickerflow.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

# Synthetic toxic unigram, bigram and skip-gram. Words in the last two are non-toxic on their own.
TOXIC_PHRASES = ["zork", "wet blanket", "you {} lot"]
NON_TOXIC_PHRASES = ["fine", "blanket {} wet", "lot you"]


def make_document_text(doc_id: int) -> str:
    phrase = (NON_TOXIC_PHRASES if doc_id % 4 else TOXIC_PHRASES)[doc_id % 3].format(
        generate_text(-doc_id, 1)
    )
    return f"{generate_text(doc_id, 30)} {phrase} {generate_text(doc_id + 10**6, 30)}"


def labels(spark, pairs):
    rows = [{"doc_id": doc_id, "toxic": label} for doc_id, label in pairs]
    return make_dataframe(spark, SCHEMAS["labels"], rows)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [make_document_text(doc_id) for doc_id in range(1200)] + [None, ""]
    )


@pytest.fixture(scope="module")
def known(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (1200, 0), (5000, 1)]
    return labels(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(900)] + edge_case_labels,
    )


@pytest.fixture(scope="module")
def model(corpus, known):
    return fit_toxicity(corpus.withColumn("label", lit(1)), known)


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(corpus, model):
    scored_df = score_toxicity(corpus.withColumn("score", lit("clash")), model)
    assert collect_column(scored_df, "predicted")[900:] == [
        n % 4 == 0 for n in range(900, 1200)
    ] + [0, 0]
    assert "Exchange" not in get_executed_plan(scored_df)
    assert model.count() < 200


def test_detects_toxicity_at_end_of_long_text(spark, model):
    filler = generate_text(1, 100_000, vocabulary=10**7)
    corpus = documents(spark, [filler, f"{filler} “ZORK”!", None]).withColumn(
        "score", lit(5)
    )
    assert tuples(drop_toxic(corpus.union(corpus), model), "doc_id", "score") == [
        *[(0, 5)] * 2,
        *[(2, 5)] * 2,
    ]


def test_subsampled_training_is_independent_of_partitioning(corpus, known):
    config = TrainingConfig(rows_per_class=100)
    baseline_model = fit_toxicity(corpus, known, training=config)
    repartitioned_model = fit_toxicity(
        corpus.repartition(3), known.union(known), training=config
    )
    assert tuples(baseline_model) == tuples(repartitioned_model)


def test_predicts_non_toxic_without_training_labels(spark, corpus):
    scored_df = score_toxicity(corpus, fit_toxicity(corpus, labels(spark, [])))
    assert set(collect_column(scored_df, "predicted")) == {0}


def test_single_update_matches_ftrl_proximal_formula():
    config = TrainingConfig(epochs=1, alpha=0.5, beta=1.0, l1=0.1, l2=1.0)
    (weight,) = toxicity.fit_ftrl_proximal([np.array([0])], [1], (0, 1), 1, config)
    prior, gradient = np.log(1.1 / 0.9), 0.55 - 1
    assert weight == pytest.approx(
        prior - (gradient + 0.1) / ((1 + abs(gradient)) / 0.5 + 1)
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, market, tmp_path
):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_corpus_rows(market, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    flipped_labels = [
        {"doc_id": doc_id, "toxic": label ^ (doc_id in held_out_ids)}
        for doc_id, label in true_labels.items()
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=read_corpus_rows(market, "documents"), labels=flipped_labels
    )
    predictions = (
        queries.toxicity_scores(spark, corpus_dir)
        .filter(col("doc_id").isin(*true_labels))
        .collect()
    )
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.92
    )
