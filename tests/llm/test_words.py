"""Tests for batch word splitting against a regex reference."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import edge_case_text_strategy, collect_column, documents
from tickerflow.llm.columns import WHITE_SPACE
from tickerflow.llm.licenses import scan_licenses
from tickerflow.llm.near_duplicates import MinHashSketcher
from tickerflow.llm.toxicity import score_toxicity
from tickerflow.llm.words import split_words


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_words_do_not_cross_document_boundaries(texts):
    words = split_words(pa.array(["left out", *texts])[1:], WHITE_SPACE)
    decoded_words = words.distinct.take(words.codes).cast(pa.string()).to_pylist()
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        assert decoded_words[start:end] == re.findall(f"[^{WHITE_SPACE}]+", text)


@pytest.mark.parametrize("text", ["", " ", "the"])
def test_handles_batch_with_at_most_one_word(spark, text):
    num_words = len(text.split())
    docs = documents(spark, [text])
    model = spark.range(1).selectExpr("-1L AS feature", "0d AS weight")
    assert (
        MinHashSketcher(5, 4, 2, seed=0)
        .sketch(pa.array([text]))[0]["n_shingles"]
        .as_py()
        == num_words
    )
    assert collect_column(scan_licenses(docs), "n_words") == [num_words]
    assert collect_column(score_toxicity(docs, model), "score") == [0.5]
