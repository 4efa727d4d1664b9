"""Tests for pipeline stages on known-bad records and queries on empty tables. Texts are synthetic."""

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.readwriter import DataFrameWriter

import corpus_pipeline
from tests.builders import make_dataframe, tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    documents,
    get_executed_plan,
    generate_text,
    write_corpus,
)
from tickerflow.llm import queries
from tickerflow.workspace import materialize


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 300) for seed in range(59)] + [
        generate_text(59, 50_000)
    ]
    bad_texts_by_stage = {
        "toxicity": [f"{generate_text(seed, 300)} zork" for seed in range(100, 120)],
        "quality_rules": [
            None,
            "",
            "Too short.",
            generate_text(200, 300).replace(" ", "### "),
        ],
        "line_dedup": [clean_texts[1]],
        "near_dedup": [f"{clean_texts[2]} more"],
    }
    rows = make_document_rows(clean_texts, lang=None, source=None)
    rows += make_document_rows(
        [f"{clean_texts[3]}\n{generate_text(300, 80)}"], 60, lang=None, n_chars=None
    )
    dropped_ids_by_stage = {}
    for stage_number, (name, texts) in enumerate(bad_texts_by_stage.items(), 1):
        rows += make_document_rows(texts, 100 * stage_number, lang=None, source=None)
        dropped_ids_by_stage[name] = range(
            100 * stage_number, 100 * stage_number + len(texts)
        )
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 100)}
        for doc_id in [*range(50), *range(100, 116)]
    ]
    corpus_dir = write_corpus(tmp_path, labels=labels)

    docs = make_dataframe(spark, DOCUMENTS_SCHEMA, rows + rows[:1]).withColumn(
        "n_removed", lit("clash")
    )
    expected_ids = sorted(row["doc_id"] for row in rows + rows[:1])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(spark, docs.withColumn("kept", lit(0)), corpus_dir), name
        )
        expected_ids = [
            doc_id
            for doc_id in expected_ids
            if doc_id not in dropped_ids_by_stage[name]
        ]
        assert docs.dtypes == documents(spark, []).dtypes
        assert [doc_id for (doc_id,) in tuples(docs, "doc_id")] == expected_ids, name
    remaining_text = generate_text(300, 80)
    assert tuples(docs.where("doc_id = 60"), "text", "n_chars") == [
        (remaining_text, len(remaining_text))
    ]
    pieces_df = corpus_pipeline.pack(spark, docs, corpus_dir)
    assert [
        doc_id for (doc_id,) in tuples(pieces_df.where("start = 0"), "doc_id")
    ] == expected_ids


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.byte_pair_round_trip,
        queries.nearest_embeddings,
        queries.license_findings,
        queries.document_token_counts,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_chat_round_trip_returns_no_rows_for_empty_input(spark):
    turns_df = make_dataframe(
        spark, "conv_id long, turn long, role string, text string", []
    )
    assert queries.chat_round_trip(turns_df).collect() == []


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.without_repeated_lines]
)
def test_plans_avoid_python_udfs_rdds_and_cross_joins(
    spark, tmp_path, monkeypatch, query
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    corpus_dir = write_corpus(
        tmp_path, documents=make_document_rows([generate_text(1, 60)] * 40)
    )
    materialize(query(spark, corpus_dir), "result")
    for operator in (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert operator not in "".join(plans)
