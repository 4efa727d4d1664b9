"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, make_dataframe
from tickerflow.sources.tables import dataset_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Edge cases for pre-tokenization patterns, byte mappings and normalisation.
FRAGMENTS = [
    *"a e the ing S 0 42 . , ! ' 's 're 've 'll é ß İ Σ 日本 語 🙂 \\ < |> <|endoftext|>".split(),
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\u3000",
    ],
    *["\u0301", "\u200d", "\ufeff", "<|startoftext|>", "<|im_end|>", "<\\|im_start|>"],
]
edge_case_text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    randrange = random.Random(seed).randrange
    return " ".join(generate_word(randrange(vocabulary)) for _ in range(num_words))


def generate_word(word_id: int) -> str:
    """Map an integer to a unique pronounceable word."""
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(word_id)
    )


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, special-character, duplicate and very long texts."""
    random_fragments = "".join(random.Random(0).choices(FRAGMENTS, k=3000))
    return [
        None,
        "",
        " \n\t",
        "One.",
        "One.",
        random_fragments,
        "a" * 20_000,
        generate_text(0, 60_000),
    ]


def documents(spark: SparkSession, texts: list[str | None], **columns) -> DataFrame:
    """Build a DataFrame with one document per text and IDs starting at 0."""
    return make_dataframe(spark, DOCUMENTS_SCHEMA, make_document_rows(texts, **columns))


def make_document_rows(
    texts: list[str | None], first_id: int = 0, **columns
) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        | columns
        for doc_id, text in enumerate(texts, first_id)
    ]


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect one column as a list ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[column_name].to_pylist()


def read_corpus_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a corpus table as a list of dicts."""
    return pq.read_table(dataset_path(data_dir, table_name)).to_pylist()


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write a corpus directory and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            dataset_path(output_dir, name),
        )
    return str(output_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
