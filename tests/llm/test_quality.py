"""Tests for quality metrics against pure Python, and robust covariance against NumPy and labels."""

import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from tests.builders import make_dataframe, tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    documents,
    make_edge_case_texts,
    generate_text,
    read_corpus_rows,
)
from tickerflow.llm import quality, queries
from tickerflow.llm.quality import drop_low_quality, evaluate_quality

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_expected_counts(doc_id: int, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, base_failed


def test_counts_for_edge_case_texts_and_threshold_boundaries(spark):
    repeated_phrase = "a b c d e"
    texts = [
        *make_edge_case_texts(),
        generate_text(1, 9),
        generate_text(1, 10),
        f"{repeated_phrase} {generate_text(2, 40)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(2, 39)} {repeated_phrase}",
        "x\nx\nx \n\n\n#|\r\n#|",
        "go " * 30_000,
    ]
    quality_df = evaluate_quality(
        documents(spark, texts).withColumn("n_words", lit("clash"))
    )
    assert tuples(quality_df, *BASE_COLUMNS) == [
        compute_expected_counts(*row) for row in enumerate(texts)
    ]
    # There are too few documents to estimate covariance, so only the base rules apply.
    assert quality_df.filter("distance IS NOT NULL OR kept = base_failed").isEmpty()


def test_query_matches_reference_counts_and_labels(spark, market):
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, market).collect()
    }
    for row in read_corpus_rows(market, "documents"):
        assert results_by_id[row["doc_id"]][
            : len(BASE_COLUMNS)
        ] == compute_expected_counts(row["doc_id"], row["text"])
    labelled_results = [
        (row["quality"], results_by_id[row["doc_id"]])
        for row in read_corpus_rows(market, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_good, row in labelled_results
                if is_good and not row.base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean([row.kept for is_good, row in labelled_results if not is_good]) < 0.05
    )


def test_robust_covariance_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    num_features = len(quality.STATISTICS)
    mixing = 3 * np.eye(num_features) + rng.normal(size=(num_features, num_features))
    clean = 5 + rng.normal(size=(8000, num_features)) @ mixing
    contaminated = np.vstack([clean[:6400], 60 + rng.normal(size=(1600, num_features))])
    rows = [
        {"group": group, "doc_id": doc_id, "row_hash": 0}
        | dict(zip(quality.STATISTICS, point))
        for group, points in enumerate([clean, contaminated])
        for doc_id, point in enumerate(points)
    ]
    schema = "group long, doc_id long, row_hash long, " + " double, ".join(
        quality.STATISTICS
    )
    estimates_df = quality.fit_robust_covariance(
        make_dataframe(spark, f"{schema} double", rows), 0.75, 30
    )
    clean_estimate, contaminated_estimate = estimates_df.orderBy("group").collect()
    for estimate, tolerance in ((clean_estimate, 0.25), (contaminated_estimate, 0.45)):
        precision = np.reshape(estimate.precision, (num_features, num_features))
        np.testing.assert_allclose(estimate.centre, 5, atol=0.3)
        np.testing.assert_allclose(
            np.linalg.eigvals(precision @ mixing.T @ mixing), 1, atol=tolerance
        )
        np.testing.assert_allclose(estimate.log_det, -np.linalg.slogdet(precision)[1])


def test_outliers_are_detected_per_source(spark, no_broadcasts):
    def make_tabular_text(seed: int) -> str:
        return generate_text(seed, 200).replace(" ", " | ")

    rows = [
        *make_document_rows(
            [
                make_tabular_text(0),
                *(generate_text(seed, 200) for seed in range(1, 40)),
            ],
            0,
            source=None,
        ),
        *make_document_rows(
            [generate_text(0, 200), *map(make_tabular_text, range(1, 40))],
            100,
            source="tables",
        ),
        *make_document_rows(
            [make_tabular_text(0), generate_text(50, 200)], doc_id=None, source=None
        ),
        *make_document_rows([None], 200, lang=None),
    ]
    docs = make_dataframe(spark, DOCUMENTS_SCHEMA, rows + rows[:2]).withColumn(
        "_rejected", lit(1)
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [row[0] for row in tuples(filtered_df, "doc_id")] == [
        None,
        1,
        *range(1, 40),
        *range(101, 140),
    ]
