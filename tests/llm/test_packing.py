"""Tests for sequence packing: parity with naive first-fit and lossless token round trips."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.builders import tuples
from tests.llm.corpus import documents, make_edge_case_texts, read_corpus_rows
from tickerflow.llm import packing, queries
from tickerflow.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    first_fit,
    pack_pieces,
)
from tickerflow.llm.vocabulary import read_vocabulary


def encode_with_eos(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_vocabulary(None, packing.TOKENIZER_FILE))
    return [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch_fast([text or "" for text in texts])
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 10), max_size=40))
def test_tournament_tree_matches_naive_first_fit(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 10))) == expected


def test_first_fit_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="longer"):
        first_fit([11], 10)


def test_packing_preserves_all_tokens_of_edge_case_texts(spark):
    docs = documents(spark, make_edge_case_texts()).withColumn("length", lit("clash"))
    pieces_df = tokenize_into_pieces(docs, capacity=100).withColumn(
        "offset", lit("clash")
    )
    sequences_df = assemble_sequences(
        pack_pieces(pieces_df, capacity=100), capacity=100, pad_id=-1
    )
    pieces_by_doc = defaultdict(dict)
    for row in sequences_df.toArrow().to_pylist():
        assert len(row["ids"]) == (
            row["n_tokens"] if row["n_tokens"].bit_count() == 1 else 100
        )
        assert set(row["ids"][row["n_tokens"] :]) <= {-1}
        for piece in row["pieces"]:
            piece_tokens = row["ids"][piece["offset"] :][: piece["length"]]
            pieces_by_doc[piece["doc_id"]][piece["start"]] = piece_tokens
    for doc_id, expected_ids in enumerate(encode_with_eos(make_edge_case_texts())):
        assert [
            token
            for _, tokens in sorted(pieces_by_doc[doc_id].items())
            for token in tokens
        ] == expected_ids


def test_packs_documents_with_null_and_duplicate_ids(spark):
    docs = documents(spark, [None] * 2, doc_id=None).union(
        documents(spark, [""] * 2, doc_id=4)
    )
    packed_df = pack_pieces(tokenize_into_pieces(docs).withColumn("_group", lit(9)))
    expected = [(None, 2, 9), (None, 3, 9), (4, 0, 9), (4, 1, 9)]
    assert tuples(packed_df, "doc_id", "offset", "_group") == expected


def test_groups_are_bounded_and_independent_of_partitioning(spark):
    skewed_exprs = (
        "if(id < 2000, 0, id) AS doc_id",
        "id AS start",
        "1 + id % 7 * 300 AS length",
    )
    pieces_df = spark.range(6000).selectExpr(*skewed_exprs)
    layouts = [
        tuples(pack_pieces(pieces_df.repartition(n), pieces_per_group=500))
        for n in (1, 5)
    ]
    assert layouts[0] == layouts[1]
    assert np.bincount([row[3] >> 32 for row in layouts[0]]).max() < 600


def test_query_packs_each_token_once_with_low_padding(spark, market):
    rows = read_corpus_rows(market, "documents")
    tokens_by_doc = dict(
        zip(
            (row["doc_id"] for row in rows),
            encode_with_eos([row["text"] for row in rows]),
        )
    )
    pieces = queries.packed_pieces(spark, market).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048
    assert np.mean(list(sequence_lengths.values())) > 0.99 * 2048
