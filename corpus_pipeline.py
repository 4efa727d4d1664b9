"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus directory. All stages but the last return the ``documents`` schema. Null
text is treated as empty and rejected by the quality stage. Null languages and sources are treated
as regular values, duplicate rows are kept or dropped together, extra columns are dropped, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, when

from tickerflow.llm import near_duplicates, packing, quality, repeated_lines, toxicity
from tickerflow.llm.columns import WHITE_SPACE
from tickerflow.llm.queries import read_corpus, read_training_labels
from tickerflow.sources.tables import repartition_if_small
from tickerflow.workspace import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    docs = _select_and_repartition(docs)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(_select_and_repartition(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines and drop any document this leaves blank."""
    deduped_df = repeated_lines.remove_repeated_lines(_select_and_repartition(docs))
    is_emptied = (col("n_removed") > 0) & (btrim("text", lit(WHITE_SPACE)) == "")
    updated_n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        col("n_chars")
    )
    return (
        deduped_df.filter(~is_emptied)
        .withColumn("n_chars", updated_n_chars)
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(_select_and_repartition(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence.

    Use ``packing.assemble_sequences`` to convert the result to one padded row per sequence.
    """
    return packing.pack_pieces(
        packing.tokenize_into_pieces(_select_and_repartition(docs))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_and_repartition(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(COLUMNS), "doc_id")
