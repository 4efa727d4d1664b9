"""Deleting runs of lines that occurred earlier in a corpus, by winnowing. Only SQL functions run.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the smallest line hash of every window as a
fingerprint. A window here is the shortest stretch from a line on that is long enough to count as a
run, so two copies of a run are guaranteed to share a fingerprint at the same place.

The positions of each repeated fingerprint are then extended both ways, line by line. Positions are
not compared in pairs: those whose extensions hash alike are a match, and an aggregate names its
earliest. A line that stands in a third of all documents thus costs no more than any other.
Extensions from neighbouring fingerprints overlap, and together they cover the whole of each run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerflow.llm.columns import (
    WHITE_SPACE,
    let,
    unique_column_name,
    with_struct_fields,
)
from tickerflow.operators.joins import broadcast_if_small, with_group_summary
from tickerflow.workspace import materialize

MIN_LINES = 3
MIN_WORDS = 50


def remove_repeated_lines(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Delete from ``text`` each run that started earlier, adding ``n_lines`` and ``n_removed``.

    A run is a stretch of at least ``min_lines`` lines, or of fewer with at least ``min_words``
    words. Earlier means in a document with a smaller id, or higher up in the same one, so the
    first occurrence of every line stays. Lines are split at line feeds and compared without the
    white space around them. Blank lines are passed over in matching and stay where they are.

    Every row is returned: a null text stays null, and one that loses all its lines is empty. A
    null id comes before all others. Rows equal in id and text are one document and change alike,
    and a hash of the text breaks other ties in id. No rows give none. Columns named like a result
    are replaced and all others stay.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("A run has at least one line and one word.")
    identity = struct(col(id_column).alias("id"), xxhash64(text).alias("version"))
    lines = _extract_non_blank_lines(col(text), min_words)
    found = let(lines, lambda each: _winnow_fingerprints(each, min_lines, min_words))
    positions = documents.select(identity.alias("document"), inline(found))
    later = _find_duplicate_runs(
        materialize(positions, "line-fingerprints"), min_lines, min_words
    )

    key = unique_column_name(documents, "document")
    numbers = unique_column_name(documents, "numbers")
    doomed = later.select(
        col("document").alias(key), explode("numbers").alias("number")
    )
    doomed = materialize(
        doomed.groupBy(key).agg(collect_set("number").alias(numbers)), "lines"
    )
    doomed = broadcast_if_small(doomed, array_size(numbers) + 2)
    joined = documents.join(doomed, identity == col(key), "left")
    return with_struct_fields(joined, _remove_lines(text, col(numbers))).drop(
        key, numbers
    )


def _extract_non_blank_lines(text: Column, min_words: int) -> Column:
    """The lines that are not blank: their ``number``, ``hash`` and ``words``, up to a run's."""

    def describe(line: Column, number: Column) -> Column:
        words = array_size(split(line, f"[{WHITE_SPACE}]+", min_words))
        fields = (
            number.alias("number"),
            xxhash64(line).alias("hash"),
            words.alias("words"),
        )
        return when(line != "", struct(*fields))

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    return array_compact(transform(trimmed, describe))


def _is_run(stretch: Column, min_lines: int, min_words: int) -> Column:
    words = aggregate(stretch, lit(0), lambda total, line: total + line.words)
    return (array_size(stretch) >= min_lines) | (words >= min_words)


def _winnow_fingerprints(lines: Column, min_lines: int, min_words: int) -> Column:
    """Each window minimum once: its ``fingerprint``, the lines ``around`` it and its ``place``."""
    lengths = sequence(lit(1), lit(min_lines))

    def stretch(first: Column, last: Column) -> Column:
        """Unlike ``slice``, this does not copy all of a document's lines for each stretch."""
        return array_compact(
            transform(sequence(first, last), lambda at: get(lines, at))
        )

    def minimum_from(_: Column, start: Column) -> Column:
        stretches = transform(
            lengths, lambda length: stretch(start, start + length - 1)
        )
        window = get(
            F.filter(stretches, lambda each: _is_run(each, min_lines, min_words)), 0
        )
        place = let(
            window["hash"], lambda hashes: array_position(hashes, array_min(hashes))
        )
        return start + place.cast("int") - 1

    def in_context(index: Column) -> Column:
        first = greatest(index - min_lines + 1, lit(0))
        return struct(
            lines[index]["hash"].alias("fingerprint"),
            stretch(first, index + min_lines - 1).alias("around"),
            (index - first).alias("place"),
        )

    minima = array_distinct(array_compact(transform(lines, minimum_from)))
    return transform(minima, in_context)


def _find_duplicate_runs(
    positions: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """The line ``numbers`` of every extension of a fingerprint that is a run and not the first."""
    count = {"count": F.count("*")}
    repeated = col("count") > 1
    shared = with_group_summary(
        positions, ["fingerprint"], ["document", "around"], count, repeated
    )

    def extended(back: int, ahead: int) -> Column:
        first = col("place") - back
        last = col("place") + ahead
        fits = (first >= 0) & (last < array_size("around"))
        return when(fits, F.slice("around", first + 1, back + ahead + 1))

    reaches = [
        (back, ahead) for back in range(min_lines) for ahead in range(min_lines - back)
    ]
    stretches = array(*(extended(*reach) for reach in reaches))
    runs = F.filter(stretches, lambda stretch: _is_run(stretch, min_lines, min_words))
    matches = shared.select("document", explode(runs).alias("run")).select(
        xxhash64("run.hash").alias("content"),
        struct("document", col("run.number").alias("numbers")).alias("position"),
    )
    summary = count | {"earliest": F.min("position")}
    matches = with_group_summary(matches, ["content"], ["position"], summary, repeated)
    return matches.filter(col("position") != col("earliest")).select("position.*")


def _remove_lines(text: str, numbers: Column) -> Column:
    """The text without the numbered lines, beside its counts."""

    def rest_of(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), array_size(lines) - 1), numbers)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    lines = split(text, "\n")
    cleaned = when(numbers.isNull(), col(text)).otherwise(let(lines, rest_of))
    return struct(
        cleaned.alias(text),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size(numbers), lit(0)).cast("long").alias("n_removed"),
    )
