"""Tests for encoding, decoding and token counts against reference tokenizers on unchunked text."""

import base64
import hashlib
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, lit, sequence, size
from tokenizers import Tokenizer

from tests.llm.corpus import (
    edge_case_text_strategy,
    collect_column,
    documents,
    make_edge_case_texts,
    get_executed_plan,
    read_corpus_rows,
)
from tickerflow.llm import byte_pairs, packing, queries, token_counts, vocabulary
from tickerflow.llm.byte_pairs import decode_ids, encode_texts
from tickerflow.llm.token_counts import (
    count_prefix_tokens,
    tokens_in_prefix,
    truncate_to_token_budget,
)
from tickerflow.llm.vocabulary import Encoder, read_vocabulary


@cache
def ranked() -> tiktoken.Encoding:
    lines = map(str.split, read_vocabulary(None, byte_pairs.RANKS_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_pairs.SPLIT_PATTERN
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library(name: str = token_counts.TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_str(read_vocabulary(None, name))


@cache
def encoder(name: str | None) -> Encoder:
    return Encoder(
        read_vocabulary(None, name)
        if name
        else byte_pairs.build_tokenizer_definition(None)
    )


@cache
def counting():
    definition = read_vocabulary(None, token_counts.TOKENIZER_FILE)
    return token_counts.make_prefix_count_transform(
        token_counts.parse_bpe_model(definition)
    )


def each_prefix_encoded(text: str) -> list[int]:
    return [len(library().encode(text[:end])) for end in range(1, len(text) + 1)]


text_batch_strategy = st.lists(
    edge_case_text_strategy | st.text(max_size=30), min_size=1, max_size=4
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(text_batch_strategy)
def test_chunked_encoding_matches_full_text_encoding(texts):
    batch = pa.array(texts)
    tokenizer_file = packing.TOKENIZER_FILE
    assert encoder(None).encode(batch).to_pylist() == list(
        map(ranked().encode_ordinary, texts)
    )
    assert encoder(tokenizer_file).encode(batch).to_pylist() == [
        library(tokenizer_file).encode(t).ids for t in texts
    ]


def test_full_chunk_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(vocabulary, "MEMORY_BYTES", 0)
    for text in filter(None, make_edge_case_texts()):
        assert encoder(None).encode(pa.array([text]))[
            0
        ].as_py() == ranked().encode_ordinary(text)


def test_encoder_rejects_tokenizer_with_add_prefix_space():
    definition = (
        library()
        .to_str()
        .replace('"add_prefix_space":false', '"add_prefix_space":true')
    )
    with pytest.raises(ValueError, match="white space"):
        Encoder(definition)


def test_missing_vocabulary_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv(vocabulary.FOLDER_VARIABLE)
    with pytest.raises(ValueError, match=vocabulary.FOLDER_VARIABLE):
        read_vocabulary(None, "any.json")


def test_edge_case_texts_round_trip_with_reference_ids_and_offsets(spark):
    texts = [text or "" for text in make_edge_case_texts()]
    colliding_df = documents(spark, make_edge_case_texts()).withColumns(
        {"ids": lit(1), "_record": lit(2)}
    )
    result_df = decode_ids(encode_texts(colliding_df))
    assert "Exchange" not in get_executed_plan(result_df)
    for text, row in zip(
        texts, result_df.toArrow().sort_by("doc_id").to_pylist(), strict=True
    ):
        assert row["ids"] == ranked().encode_ordinary(text)
        assert (row["decoded_text"], row["decoded_bytes"]) == (text, text.encode())
        assert row["_record"] == 2
        if "<|" not in text:
            assert (
                list(zip(row["starts"], row["ends"])) == library().encode(text).offsets
            )


def test_multibyte_character_split_across_tokens(spark):
    (row,) = encode_texts(documents(spark, ["a🙂b"])).collect()
    assert (row.starts, row.ends) == ([0, 1, 1, 2], [1, 2, 2, 3])
    token_rows = [
        (0, row.ids[:2]),
        (1, row.ids[1:3]),
        (2, [row.ids[0], None, -1, 10**6]),
        (3, None),
    ]
    decoded_df = decode_ids(
        spark.createDataFrame(token_rows, "doc_id long, ids array<int>")
    )
    assert collect_column(decoded_df, "decoded_text") == ["a�", "🙂", "a���", ""]


def test_round_trip_query_matches_reference_digests(spark, market):
    expected = []
    for row in read_corpus_rows(market, "documents"):
        ids = ranked().encode_ordinary(row["text"])
        contents = " ".join(map(str, ids)), row["text"]
        digests = (hashlib.sha256(content.encode()).hexdigest() for content in contents)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.byte_pair_round_trip(spark, market).collect()) == sorted(
        expected
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        edge_case_text_strategy | st.text("abeint '\n=", max_size=40),
        min_size=1,
        max_size=3,
    )
)
def test_prefix_token_counts_match_reference_tokenizer(texts):
    assert counting()(pa.array(texts)).to_pylist() == list(
        map(each_prefix_encoded, texts)
    )


def test_edge_case_texts_are_counted_without_truncation(spark):
    counts_df = count_prefix_tokens(
        documents(spark, make_edge_case_texts()).withColumn("n_tokens", lit(""))
    )
    sizes_df = counts_df.withColumn("both", array("n_tokens", size("prefix_tokens")))
    texts = [text or "" for text in make_edge_case_texts()]
    assert collect_column(sizes_df, "both") == [
        [len(library().encode(text)), len(text)] for text in texts
    ]


def test_token_budget_lookups_use_precomputed_prefix_counts(spark):
    text = "They're uncharacteristically 日本語 today"
    counts = [0, *each_prefix_encoded(text)]
    assert counts != sorted(counts)
    budgets = explode(sequence(lit(0), lit(len(text) + 1)))
    budgets_df = count_prefix_tokens(documents(spark, [text])).withColumn("n", budgets)
    limit_col = col("n")
    result_df = budgets_df.select(
        "n", truncate_to_token_budget(limit_col), tokens_in_prefix(limit_col)
    )
    for n, truncated, num_tokens in result_df.collect():
        assert (
            truncated
            == text[: max(end for end, count in enumerate(counts) if count <= n)]
        )
        assert num_tokens == counts[min(n, len(text))]


def test_token_count_query_matches_reference_tokenizer(spark, market):
    rows = read_corpus_rows(market, "documents")
    counts = map(len, library().encode_batch_fast([row["text"] for row in rows]))
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 1024)
        for row, n in zip(rows, counts)
    ]
    assert sorted(queries.document_token_counts(spark, market).collect()) == sorted(
        expected
    )
