"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Per-coordinate learning rates let the model learn rare insults as fast as common words, and L1
regularization keeps most weights at exactly zero (McMahan et al., 2013). The model is therefore a
short list of hashes and weights. It is fitted on a bounded sample and broadcast, so scoring
requires no shuffle.

Features are binary and not normalized by text length, so non-toxic text around an abusive passage
does not dilute its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, row_number, xxhash64

from tickerflow.llm.batches import (
    BatchTransform,
    to_list_array,
    flatten_lists,
    map_arrow_slices,
    offsets_to_parent_indices,
)
from tickerflow.llm.columns import text_or_empty
from tickerflow.llm.words import PUNCTUATION, combine_hashes, split_words
from tickerflow.workspace import materialize

THRESHOLD = 0.3
# Word distances for the pair features used alongside unigrams: bigrams and one-word skip-grams.
PAIR_DISTANCES = (1, 2)
# Present in every text, so its weight is the intercept. All other features are 32-bit hashes.
BIAS_FEATURE = -1

# Additive smoothing: assume each feature occurs in this many extra class-neutral documents.
_PRIOR_PSEUDOCOUNT = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and optimizer hyperparameters.

    The sample holds up to ``rows_per_class`` full documents per label, selected by a hash of their
    ids, and up to ``max_features`` features in total. This bounds both the model size and the
    single task that runs the sequential updates. Classes are reweighted to match the full label
    distribution.
    """

    rows_per_class: int = 6_000
    max_features: int = 16_000_000
    epochs: int = 6
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    seed: int = 0


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fit the model and return a materialized table of each ``feature`` with non-zero ``weight``.

    Features come from the text only. Labels that are null, not 0 or 1, or have no matching document
    are dropped, as are null ids. Labels are deduplicated by id, with conflicts resolved as toxic.
    With no labels the model is empty, and an empty model classifies nothing as toxic.
    """
    texts_df = documents_df.select(
        col(id_column).alias("id"), text_or_empty(text).alias("text")
    )
    valid_labels_df = labels_df.select(
        col(id_column).alias("id"), col(label).cast("double").alias("label")
    )
    valid_labels_df = (
        valid_labels_df.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    valid_labels_df = materialize(
        valid_labels_df.join(texts_df.select("id"), "id", "semi"), "toxicity-labels"
    )
    class_counts = valid_labels_df.agg(
        *(count_if(col("label") == value) for value in (0, 1))
    ).first()

    def sample_class(value: int) -> DataFrame:
        """Sample one class. Each task emits only its top rows, so no class is collected in full."""
        sort_keys = xxhash64(lit(training.seed), "id"), col("id")
        top_df = (
            valid_labels_df.filter(col("label") == value)
            .sort(*sort_keys)
            .limit(training.rows_per_class)
        )
        rank = row_number().over(Window.partitionBy("label").orderBy(*sort_keys))
        return top_df.withColumn("rank", rank)

    sampled_labels_df = sample_class(0).union(sample_class(1))
    features = map_arrow_slices(
        col("text"), lambda: _extract_feature_sets, "array<int>"
    ).alias("features")
    sample_df = texts_df.join(broadcast(sampled_labels_df), "id").select(
        "rank", "label", features
    )
    model_df = (
        sample_df.repartition(1)
        .sortWithinPartitions("rank", "label")
        .mapInArrow(
            lambda batches: _fit(batches, tuple(class_counts), training),
            "feature long, weight double",
        )
    )
    return materialize(model_df, "toxicity-model")


def score_toxicity(
    documents_df: DataFrame,
    model_df: DataFrame,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a 0-1 ``score`` for each full text, and ``predicted``: 1 if ``score >= threshold``.

    Null or empty text is scored on the intercept alone. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. Existing columns with an output
    column's name are overwritten, and all others are preserved.
    """
    scored_df = documents_df.withColumn("score", _score(model_df, text))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents_df: DataFrame,
    model_df: DataFrame,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the documents that score below ``threshold``, with the schema unchanged."""
    return documents_df.filter(_score(model_df, text) < threshold)


def _score(model_df: DataFrame, text: str) -> Column:
    table = model_df.select("feature", "weight").toArrow().sort_by("feature")
    broadcast_model = model_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table]
    )
    return map_arrow_slices(
        text_or_empty(text), lambda: _make_scorer(*broadcast_model.value), "double"
    )


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    words = split_words(pc.utf8_lower(cleaned_texts), PUNCTUATION)
    hashes = words.hashes()
    text_indices = offsets_to_parent_indices(words.bounds)
    occurrences = [(text_indices, hashes.astype(np.uint32))]
    for distance in PAIR_DISTANCES:
        pair_hashes = combine_hashes(
            combine_hashes(hashes[:-distance], distance), hashes[distance:]
        )
        is_same_text = text_indices[:-distance] == text_indices[distance:]
        occurrences.append(
            (
                text_indices[distance:][is_same_text],
                pair_hashes.astype(np.uint32)[is_same_text],
            )
        )
    return tuple(map(np.concatenate, zip(*occurrences)))


def _deduplicate_per_text(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, 32-bit value) pairs in sorted order."""
    packed = np.sort(text_indices.astype(np.int64) << 32 | values)
    return np.divmod(packed[np.diff(packed, prepend=-1) > 0], 1 << 32)


def _extract_feature_sets(texts: pa.Array) -> pa.ListArray:
    text_indices, features = _deduplicate_per_text(*_extract_hashed_features(texts))
    return to_list_array(
        features.astype(np.int32),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _make_scorer(features: np.ndarray, weights: np.ndarray) -> BatchTransform:
    if not len(features):
        features, weights = np.array([BIAS_FEATURE]), np.array([_prior_log_odds(0, 0)])
    intercept = weights[features == BIAS_FEATURE].sum()
    # Nearly all features have zero weight; a lookup table on the low bits filters them out cheaply.
    low_bits_mask = (1 << 20) - 1
    may_have_weight = np.zeros(low_bits_mask + 1, bool)
    may_have_weight[features & low_bits_mask] = True

    def score(texts: pa.Array) -> pa.Array:
        text_indices, hashes = _extract_hashed_features(texts)
        candidates = np.flatnonzero(may_have_weight[hashes & low_bits_mask])
        weight_indices, is_found = _lookup_sorted(features, hashes[candidates])
        text_indices, weight_indices = _deduplicate_per_text(
            text_indices[candidates][is_found], weight_indices
        )
        return pa.array(
            _sigmoid(
                intercept
                + np.bincount(text_indices, weights[weight_indices], len(texts))
            )
        )

    return score


def _lookup_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``sorted_values`` of matched ``targets``, and a mask of the matches."""
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    is_found = sorted_values[indices] == targets
    return indices[is_found], is_found


def _prior_log_odds(n_non_toxic: int, n_toxic: int) -> float:
    """Return the smoothed log odds of toxicity; with no labels, the probability is 10%."""
    return np.log((n_toxic + 0.1) / (n_non_toxic + 0.9))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _fit(
    batches: Iterator[pa.RecordBatch],
    class_counts: tuple[int, int],
    training: TrainingConfig,
) -> Iterator[pa.RecordBatch]:
    feature_sets = []
    labels = []
    remaining_budget = training.max_features
    for batch in batches:
        features, offsets = flatten_lists(batch["features"])
        for feature_set, label in zip(
            np.split(features, offsets[1:-1]), batch["label"].to_pylist()
        ):
            if len(feature_set) <= remaining_budget:
                remaining_budget -= len(feature_set)
                feature_sets.append(feature_set.astype(np.uint32))
                labels.append(int(label))

    # Drop features that occur in just one document, since they could only overfit to it.
    all_features = np.concatenate([np.empty(0, np.uint32), *feature_sets])
    all_features.sort()
    repeated = all_features[1:][all_features[1:] == all_features[:-1]]
    vocabulary = np.concatenate(
        [[BIAS_FEATURE], repeated[:1], repeated[1:][repeated[1:] != repeated[:-1]]]
    )
    del all_features, repeated
    for index, feature_set in enumerate(feature_sets):
        feature_sets[index] = np.append(
            0, _lookup_sorted(vocabulary, feature_set)[0]
        ).astype(np.int32)

    weights = fit_ftrl_proximal(
        feature_sets, labels, class_counts, len(vocabulary), training
    )
    is_nonzero = weights != 0
    yield pa.record_batch(
        {"feature": vocabulary[is_nonzero], "weight": weights[is_nonzero]}
    )


def fit_ftrl_proximal(
    feature_sets: list[np.ndarray],
    labels: list[int],
    class_counts: tuple[int, int],
    n_features: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit weights with FTRL-proximal on sets of feature indices, where index 0 is the bias."""
    prior = _prior_log_odds(*class_counts)
    class_weights = np.divide(class_counts, np.bincount(labels, minlength=2).clip(1))
    class_weights *= len(labels) / max(1, sum(class_counts))
    feature_values = _log_count_ratios(feature_sets, labels, n_features)
    linear = np.zeros(n_features)
    grad_squares = np.zeros(n_features)

    def compute_weights(linear: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = linear.clip(-config.l1, config.l1) - linear
        return soft_thresholded / (
            (config.beta + grad_norms) / config.alpha + config.l2
        )

    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for row in rng.permutation(len(feature_sets)):
            active = feature_sets[row].astype(np.intp)
            values = feature_values[active]
            active_linear = linear[active]
            active_squares = grad_squares[active]
            grad_norms = np.sqrt(active_squares)
            weights = compute_weights(active_linear, grad_norms)
            error = _sigmoid(prior + weights @ values) - labels[row]
            gradient = error * class_weights[labels[row]] * values
            grad_squares[active] = active_squares = active_squares + gradient**2
            sigma = (np.sqrt(active_squares) - grad_norms) / config.alpha
            linear[active] = active_linear + gradient - sigma * weights
    weights = compute_weights(linear, np.sqrt(grad_squares)) * feature_values
    weights[0] += prior
    return weights


def _log_count_ratios(
    feature_sets: list[np.ndarray], labels: list[int], n_features: int
) -> np.ndarray:
    """Return each feature's value when present: the absolute log ratio of its per-class rates.

    Words equally common in both classes then barely affect the score (Wang and Manning, 2012).
    """
    counts = np.zeros((2, n_features), np.float32)
    for feature_set, label in zip(feature_sets, labels):
        counts[label, feature_set] += 1
    class_sizes = counts[:, :1].clip(1)
    rates = counts / class_sizes + _PRIOR_PSEUDOCOUNT / class_sizes.sum()
    return np.append(1, np.abs(np.log(rates[1, 1:] / rates[0, 1:])))
