"""Queries that apply each operator to a full corpus table, as functions of (spark, data_dir).

The corpus directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``. Large outputs are
returned as digests so that two runs can be compared cheaply.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickerflow.llm import (
    byte_pairs,
    chat,
    licenses,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_lines,
    token_counts,
    toxicity,
)
from tickerflow.llm.columns import text_or_empty
from tickerflow.sources.tables import dataset_path, repartition_if_small

TOKEN_LIMIT = 1024
QUERY_SPACING = 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a corpus directory."""
    return spark.read.parquet(dataset_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate classifiers."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus(spark, data_dir, "labels").where(~is_held_out())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return near_duplicates.find_near_duplicates(_read_documents(spark, data_dir))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and bytes."""
    encoded_df = byte_pairs.encode_texts(
        _read_documents(spark, data_dir), offsets=False, decode=True
    )
    return encoded_df.select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    queries_df = embeddings_df.where(col("vec_id") % QUERY_SPACING == 0)
    return neighbours.find_nearest_neighbours(queries_df, embeddings_df)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning the layout and piece checksums."""
    return packing.pack_pieces(
        packing.tokenize_into_pieces(_read_documents(spark, data_dir)).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the ``held_out`` labels."""
    documents_df = _read_documents(spark, data_dir)
    model_df = toxicity.fit_toxicity(
        documents_df, read_training_labels(spark, data_dir)
    )
    scored_df = toxicity.score_toxicity(documents_df, model_df)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with their positions."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        array_join("base_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "spans",
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, plus line counts."""
    cleaned_df = repeated_lines.remove_repeated_lines(_read_documents(spark, data_dir))
    return cleaned_df.select("doc_id", "n_lines", "n_removed", "text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the 1,024-token context limit."""
    return token_counts.count_prefix_tokens(_read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distance from its peer group and suitability for training."""
    return quality.evaluate_quality(_read_documents(spark, data_dir)).drop("row_hash")


def chat_round_trip(turns_df: DataFrame) -> DataFrame:
    """Format and decode conversations, returning sizes and digests of their turns and loss text.

    Multipart conversations are hashed incrementally, so they are never fully loaded into memory.
    """
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    parts_df = chat.decode_chats(chat.format_chats(turns_df)).withColumns(
        {
            "n_turns": array_size("turns").cast("long"),
            "transcript": array_join(lines, ""),
            "loss_chars": length("loss_text").cast("long"),
            "formatted_chars": length("formatted").cast("long"),
        }
    )
    size_columns = "n_turns", "loss_chars", "formatted_chars"
    digest_sources = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}
    single_part_df = (
        parts_df.where(col("n_parts") == 1)
        .withColumns(
            {name: sha2(source, 256) for name, source in digest_sources.items()}
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            size_columns[-1],
        )
    )
    schema = to_arrow_schema(single_part_df.schema)

    def hash_sorted_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            totals, hashers = dict.fromkeys(size_columns, 0), {
                name: hashlib.sha256() for name in digest_sources
            }
            for part in conv_parts:
                totals = {name: totals[name] + part[name] for name in size_columns}
                for name, source in digest_sources.items():
                    hashers[name].update(part[source].encode())
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | totals | digests], schema
            )

    required_columns = "conv_id", "part", *size_columns, *digest_sources.values()
    multipart_df = parts_df.where(col("n_parts") > 1).select(*required_columns)
    sorted_df = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part_df.union(
        sorted_df.mapInArrow(hash_sorted_parts, single_part_df.schema)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir, "documents"), "doc_id")
