"""Quality rules: two fixed limits, then robust outlier detection. Only SQL functions run.

What is usual differs by language and source, so no limit is set on any one statistic. Each such
group gets a minimum-covariance-determinant estimate instead: the mean and covariance of the three
quarters of its documents that lie closest together, which junk in the rest cannot pull along. A
document is rejected if its Mahalanobis distance from that estimate is too large.

The estimate is reached by concentration steps from the medians (Rousseeuw and Van Driessen, 1999).
A step is one aggregation over all documents, which combines before its shuffle, so a source that
holds much of the corpus costs nothing extra. Texts are read once and never shuffled for it.
"""

from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerflow.llm import chi_square
from tickerflow.llm.columns import WHITE_SPACE, let, text_or_empty, unique_column_name
from tickerflow.operators.joins import broadcast_if_small, join_salted, can_broadcast
from tickerflow.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

COVERAGE = 0.75
FALSE_ALARM_RATE = 1e-6
MIN_GROUP_ROWS = 30

# The transformed statistics, each with the least deviation that it is taken to have. That keeps a
# covariance invertible where most documents have, say, no symbol at all. The root evens out the
# variance of a share, and the added counts keep a very short text from looking extreme by chance.
STATISTICS = {
    "word_length": ("ln((word_chars + 100) / (n_words + 20))", 0.05),
    "symbols": ("sqrt(n_symbols / (word_chars + 100))", 0.025),
    "punctuation": ("sqrt(n_punctuation / (word_chars + 100))", 0.03),
    "capitals": ("sqrt(n_capitals / (word_chars + 100))", 0.04),
    "repeated_lines": ("sqrt(n_dup_lines / (n_lines + 2))", 0.2),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 20))", 0.2),
}

_NUM_STATISTICS = len(STATISTICS)
_COVARIANCE_INDICES = list(combinations_with_replacement(range(_NUM_STATISTICS), 2))
_COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
# A group is settled once a step lowers the logarithm of its determinant by less than this.
_TOLERANCE = 0.01


def evaluate_quality(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    source: str = "source",
    coverage: float = COVERAGE,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    min_group_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """For each row: ``doc_id``, five counts, ``base_failed``, ``kept`` and its ``distance``.

    The counts are ``n_words``, the ``word_chars`` in them, ``n_symbols``, ``n_dup_lines`` that
    equal an earlier line, and ``n_repeat_words`` in five-word windows that occur twice. A text
    fails the base rules with fewer than 10 words, as a null or empty one has, or with more than a
    fifth of them repeated. It is not kept, and takes no part in any estimate. Any other is kept
    unless a normal variable would lie as far out less often than ``false_alarm_rate``.

    A null language or source is a value like any other. Sources with fewer than ``min_group_rows``
    documents in a language are pooled. If that pool is as small, its documents have no distance
    and are kept. Documents that tie at the edge of an estimate count in equal parts. Repeated rows
    all count, and ``row_hash`` tells different rows with one id apart. No rows give none, and other
    columns are ignored.
    """
    measured = documents.select(
        col(id_column).alias("doc_id"),
        _null_safe_hash(text, language, source).alias("row_hash"),
        _null_safe_hash(language, source).alias("own_group"),
        _null_safe_hash(language).alias("pool"),
        text_counts(text_or_empty(text)).alias("counts"),
    )
    measured = materialize(
        measured.select("*", "counts.*").drop("counts"), "quality-counts"
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    measured = measured.withColumns(
        {"base_failed": (col("n_words") < MIN_WORDS) | too_repetitive}
        | {name: expr(formula) for name, (formula, _) in STATISTICS.items()}
    )

    sizes = measured.filter(~col("base_failed")).groupBy("own_group").count()
    large = sizes.filter(col("count") >= min_group_rows).withColumn(
        "group", col("own_group")
    )
    grouped = _join_group_stats(
        measured, materialize(large.drop("count"), "quality-groups"), "own_group"
    )
    grouped = grouped.withColumn("group", coalesce("group", "pool"))
    grouped = materialize(grouped, "quality-points")

    estimates = fit_robust_covariance(
        grouped.filter(~col("base_failed")), coverage, min_group_rows
    )
    distance = when(~col("base_failed"), sqrt(_squared_mahalanobis_distance()))
    limit = chi_square.quantile(1 - false_alarm_rate, _NUM_STATISTICS) ** 0.5
    kept = ~col("base_failed") & coalesce(col("distance") <= limit, lit(True))
    return (
        _join_group_stats(grouped, estimates, "group")
        .withColumn("distance", distance)
        .select(
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            kept.alias("kept"),
            "distance",
            "row_hash",
        )
    )


def drop_low_quality(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    source: str = "source",
    **options,
) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with just their own columns."""
    names = {
        "id_column": id_column,
        "text": text,
        "language": language,
        "source": source,
    }
    rejected = evaluate_quality(documents, **names, **options).filter(~col("kept"))
    key = unique_column_name(documents, "rejected")
    rejected = materialize(
        rejected.select(struct("doc_id", "row_hash").alias(key)), "rejected"
    )
    row_hash = _null_safe_hash(text, language, source).alias("row_hash")
    identity = struct(col(id_column).alias("doc_id"), row_hash)
    return documents.join(broadcast_if_small(rejected, 2), identity == col(key), "anti")


def text_counts(text: Column) -> Column:
    """A struct of the counts that the statistics are made of, for a text that is not null."""

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": array_size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": array_size(lines) - array_size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": array_size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_punctuation": regexp_count(text, lit(r"\p{P}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in named.items())
        )

    words = regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
    )
    return let(words, lambda words: let(lines, lambda lines: counts(words, lines)))


def fit_robust_covariance(
    points: DataFrame, coverage: float, min_group_rows: int
) -> DataFrame:
    """Each large enough ``group``'s ``centre``, inverse covariance ``precision`` and ``log_det``.

    Every step lowers the determinant, and the least deviations bound it from below, so each group
    settles. It does so by its own steps, whatever the other groups do.
    """
    moving = materialize(
        _estimate_from_quartiles(points, min_group_rows), "quality-estimates"
    )
    settled = []
    while not settled or not moving.isEmpty():
        beside = _join_group_stats(points, moving, "group").filter(
            col("centre").isNotNull()
        )
        estimates = materialize(
            _run_concentration_step(beside, coverage), "quality-estimates"
        )
        is_moving = col("log_det") < col("earlier_log_det") - _TOLERANCE
        settled.append(estimates.filter(~is_moving).drop("earlier_log_det"))
        moving = estimates.filter(is_moving).drop("earlier_log_det")
    return reduce(DataFrame.union, settled)


def _null_safe_hash(*names: str) -> Column:
    """A hash that also tells which of the values are null."""
    return xxhash64(*(part for name in names for part in (isnull(name), col(name))))


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (before["hash"] == window["hash"]) | (
                after["hash"] == window["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def up_to_next(start: Column, place: Column) -> Column:
            return least(get(starts, place + 1) - start, lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, up_to_next), lit(0), lambda total, n: total + n
        )

    def count(hashes: Column) -> Column:
        placed = transform(
            hashes, lambda h, at: struct(h.alias("hash"), at.alias("start"))
        )
        all_differ = array_size(array_distinct(hashes)) == array_size(hashes)
        starts = let(sort_array(placed), repeated_starts)
        return when(all_differ, 0).otherwise(let(starts, covered))

    def window_hash(first: Column, at: Column) -> Column:
        return xxhash64(first, *(words[at + step] for step in range(1, WINDOW_WORDS)))

    firsts = F.slice(words, 1, greatest(array_size(words) - WINDOW_WORDS + 1, lit(0)))
    return let(transform(firsts, window_hash), count)


def _join_group_stats(points: DataFrame, per_group: DataFrame, key: str) -> DataFrame:
    if can_broadcast(per_group, _NUM_STATISTICS * _NUM_STATISTICS):
        return points.join(broadcast(per_group), key, "left")
    return join_salted(points, per_group, [key], ["doc_id", "row_hash"], "left")


def _estimate_from_quartiles(points: DataFrame, min_group_rows: int) -> DataFrame:
    """A first estimate: the medians, and independent statistics as wide as their middle halves."""
    quartiles = (
        percentile_approx(name, [0.25, 0.5, 0.75], 500).alias(name)
        for name in STATISTICS
    )
    groups = points.groupBy("group").agg(F.count("*").alias("size"), *quartiles)
    # The middle half of a normal variable spans 1.349 deviations.
    variances = [f"pow(({name}[2] - {name}[0]) / 1.349, 2)" for name in STATISTICS]
    covariance = {
        (i, j): variances[i] if i == j else "0d" for i, j in _COVARIANCE_INDICES
    }
    centre = [f"{name}[1]" for name in STATISTICS]
    return _build_regularized_estimate(
        groups.filter(col("size") >= min_group_rows), centre, covariance
    )


def _run_concentration_step(points: DataFrame, coverage: float) -> DataFrame:
    """The estimate from the share of each group that is nearest under its present one.

    Moments are summed in thin shells of distance, of which a group has a few hundred at most. A
    running count over the shells then picks the inner ones, so no documents are sorted.
    """
    names = list(STATISTICS)
    moments = {f"m{i}": name for i, name in enumerate(names)}
    moments |= {f"m{i}_{j}": f"{names[i]} * {names[j]}" for i, j in _COVARIANCE_INDICES}
    shell = floor(32 * log(_squared_mahalanobis_distance() + 1e-3)).alias("shell")
    shells = points.groupBy("group", shell).agg(
        F.count("*").alias("size"),
        F.first("log_det").alias("log_det"),
        *(expr(f"avg({formula}) AS {name}") for name, formula in moments.items()),
    )
    group = Window.partitionBy("group")
    inside = F.sum("size").over(group.orderBy("shell")) - col("size")
    taken = least(coverage * F.sum("size").over(group) - inside, col("size"))
    means = (
        shells.withColumn("taken", taken)
        .filter(col("taken") > 0)
        .groupBy("group")
        .agg(
            F.first("log_det").alias("earlier_log_det"),
            *(expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments),
        )
    )
    # The inner part of a normal cloud is narrower than the whole by a known factor.
    edge = chi_square.quantile(coverage, _NUM_STATISTICS)
    widening = coverage / chi_square.cdf(edge, _NUM_STATISTICS + 2)
    covariance = {
        (i, j): f"{widening} * (m{i}_{j} - m{i} * m{j})" for i, j in _COVARIANCE_INDICES
    }
    return _build_regularized_estimate(
        means, [f"m{i}" for i in range(_NUM_STATISTICS)], covariance, "earlier_log_det"
    )


def _build_regularized_estimate(
    groups: DataFrame,
    centre: list[str],
    covariance: dict[tuple[int, int], str],
    *kept: str,
) -> DataFrame:
    """Add the least deviations to a covariance, and invert it by sweeping each pivot in turn."""
    floors = [deviation**2 for _, deviation in STATISTICS.values()]
    cells = (
        f"{covariance[min(i, j), max(i, j)]} + {floors[i] * (i == j)}"
        for i, j in product(range(_NUM_STATISTICS), repeat=2)
    )

    def sweep(state: Column, k: Column) -> Column:
        pivot = state.matrix[k * _NUM_STATISTICS + k]

        def swept(cell: Column, place: Column) -> Column:
            i = (place / _NUM_STATISTICS).cast("int")
            j = place % _NUM_STATISTICS
            rest = (
                cell
                - state.matrix[i * _NUM_STATISTICS + k]
                * state.matrix[k * _NUM_STATISTICS + j]
                / pivot
            )
            on_cross = when(i == j, -1 / pivot).otherwise(cell / pivot)
            return when((i == k) | (j == k), on_cross).otherwise(rest)

        matrix = transform(state.matrix, swept)
        return struct(
            matrix.alias("matrix"), (state.log_det + log(pivot)).alias("log_det")
        )

    start = expr(f"named_struct('matrix', array({', '.join(cells)}), 'log_det', 0d)")
    result = aggregate(sequence(lit(0), lit(_NUM_STATISTICS - 1)), start, sweep)
    return groups.withColumn("swept", result).select(
        "group",
        expr(f"array({', '.join(centre)})").alias("centre"),
        transform("swept.matrix", lambda cell: -cell).alias("precision"),
        "swept.log_det",
        *kept,
    )


def _squared_mahalanobis_distance() -> Column:
    offsets = [f"({name} - centre[{i}])" for i, name in enumerate(STATISTICS)]
    terms = (
        f"{1 + (i != j)} * precision[{i * _NUM_STATISTICS + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in _COVARIANCE_INDICES
    )
    return expr(" + ".join(terms))
