"""Near-duplicate document clustering using MinHash LSH with tensored banding.

Standard banding needs independent minhashes for each hash table. Here each document gets two small
sets of half-bands, and each (left, right) pair forms the bucket key of one table (Andoni and Indyk,
2006), so 56 minhashes produce the 196 tables that would otherwise need 784. Two documents with a
Jaccard similarity of 0.75 share a bucket with probability 0.99998, which rises with similarity.

Buckets are never expanded into all pairs or capped in size:

1. Documents with identical shingle sets are deduplicated before any table is built.
2. The diagonal tables, which share no half-bands, are processed first. Each bucket member is
   verified against the member with the smallest id, using the full shingle sets. This finds most
   connected components.
3. Buckets in all tables are then deduplicated by component. For components that still share a
   bucket, candidate pairs are generated by exact prefix filtering on each document's rarest
   shingles (Xiao et al., 2008), and only cross-component pairs are verified.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    flatten,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerflow.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_arrow_slices,
    offsets_to_parent_indices,
)
from tickerflow.llm.columns import WHITE_SPACE, text_or_empty, unique_column_name
from tickerflow.llm.words import combine_hashes, split_words
from tickerflow.operators.components import connected_components
from tickerflow.operators.joins import (
    broadcast_if_small,
    join_lookup,
    join_salted,
    with_group_summary,
)
from tickerflow.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
HALF_BANDS_PER_SIDE = 14
HASHES_PER_HALF_BAND = 2

_DOCS_PER_SLICE = 256


def find_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    halves_per_side: int = HALF_BANDS_PER_SIDE,
    hashes_per_half: int = HASHES_PER_HALF_BAND,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each full text is ASCII-lowercased and converted to a set of 64-bit hashes of its shingles of
    ``shingle_words`` words. A shorter text produces a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``percent`` percent. ``component_id`` is the smallest id
    in the connected component, and that document is kept regardless of ties in similarity.

    Null texts and texts without words are never linked. Rows with a null id are kept and have a
    null component. Rows with the same id share their links and ``kept`` flag. Empty input returns
    an empty result. Other columns are ignored.
    """
    texts = documents.select(
        col(id_column).alias("doc_id"), text_or_empty(text).alias("text")
    )
    sketcher = MinHashSketcher(
        shingle_words, 2 * halves_per_side, hashes_per_half, seed
    )
    sketch = map_arrow_slices(
        col("text"), lambda: sketcher.sketch, MinHashSketcher.RESULT
    )
    sketches = texts.select("doc_id", sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    sketches = materialize(sketches, "minhash-sketches")
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )

    duplicates = materialize(
        _find_identical_shingle_sets(valid_sketches), "minhash-copies"
    )
    unique_sketches = valid_sketches.join(
        broadcast_if_small(duplicates), ["doc_id", "digest"], "anti"
    )
    half_bands = materialize(
        _find_shared_half_bands(unique_sketches, halves_per_side), "minhash-halves"
    )

    shingles = map_arrow_slices(
        col("text"), lambda: sketcher.shingle_sets, "array<long>"
    )
    shingle_sets = texts.join(
        broadcast_if_small(half_bands.select("doc_id")), "doc_id", "semi"
    )
    shingle_sets = materialize(
        shingle_sets.select("doc_id", shingles.alias("shingles")), "minhash-sets"
    )

    components = connected_components(
        _verify_candidate_pairs(
            _diagonal_candidate_pairs(half_bands), shingle_sets, percent
        )
    )
    unresolved = _find_unresolved_documents(half_bands, components).join(
        shingle_sets, "doc_id"
    )
    prefixes = materialize(_select_prefix_shingles(unresolved, percent), "minhash-rare")
    edges = _verify_candidate_pairs(
        _cross_component_candidate_pairs(prefixes, percent), shingle_sets, percent
    )
    components = connected_components(
        components.union(edges).union(duplicates.select("doc_id", "original"))
    )

    labelled = _with_component(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all their input columns."""
    labelled = find_near_duplicates(documents, id_column=id_column, **options)
    join_key = unique_column_name(documents, "dropped")
    dropped_ids = materialize(
        labelled.filter(~col("kept")).select("doc_id").toDF(join_key), "dropped"
    )
    return documents.join(
        broadcast_if_small(dropped_ids), col(id_column) == col(join_key), "anti"
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to its ``original``, the smallest id with the same shingle set."""
    aggregates = {"original": F.min("doc_id"), "size": F.count("*")}
    digests = sketches.select("doc_id", "digest")
    groups = with_group_summary(
        digests, ["digest"], ["doc_id"], aggregates, col("size") > 1
    )
    return groups.filter(col("doc_id") != col("original")).drop("size")


def _find_shared_half_bands(sketches: DataFrame, halves_per_side: int) -> DataFrame:
    """Collect shared half-bands into ``lefts`` and ``rights``, for documents that have both.

    A half-band unique to one document cannot be part of a shared bucket key, so it is filtered out
    before the keys are built. This excludes most documents from the hash tables entirely.
    """
    half_bands = sketches.select(
        "doc_id", posexplode("halves").alias("place", "value")
    ).select("doc_id", "place", xxhash64("place", "value").alias("half"))
    shared = with_group_summary(
        half_bands, ["half"], ["doc_id"], {"n": F.count("*")}, col("n") > 1
    )
    is_left = col("place") < halves_per_side
    half_band = struct((col("place") % halves_per_side).alias("place"), "half")
    bands_by_doc = shared.groupBy("doc_id").agg(
        collect_set(when(is_left, half_band)).alias("lefts"),
        collect_set(when(~is_left, half_band)).alias("rights"),
    )
    return bands_by_doc.filter(array_size("lefts") * array_size("rights") > 0)


def _explode_bucket_keys(diagonal_only: bool) -> Column:
    """Explode a document's (left, right) half-band pairs into one row per bucket key."""

    def build_keys(left: Column) -> Column:
        diagonal_rights = F.filter("rights", lambda right: right.place == left.place)
        rights = diagonal_rights if diagonal_only else col("rights")
        return transform(rights, lambda right: xxhash64(left.half, right.half))

    return explode(flatten(transform("lefts", build_keys))).alias("bucket")


def _diagonal_candidate_pairs(half_bands: DataFrame) -> DataFrame:
    """Pair the smallest id in each diagonal bucket with every other member of the bucket."""
    bucket_keys = half_bands.select("doc_id", _explode_bucket_keys(diagonal_only=True))
    aggregates = {"n": F.count("*"), "pivot": F.min("doc_id")}
    members = with_group_summary(
        bucket_keys, ["bucket"], ["doc_id"], aggregates, col("n") > 1
    )
    return members.filter(col("doc_id") != col("pivot")).select("pivot", "doc_id")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct id pairs whose full shingle sets meet the Jaccard threshold.

    The first id may be a hot key, so its join is salted.
    """
    pairs = materialize(pairs.toDF("first", "second").distinct(), "minhash-pairs")
    with_second_set = pairs.join(shingle_sets.toDF("second", "second_set"), "second")
    with_both_sets = join_salted(
        with_second_set, shingle_sets.toDF("first", "first_set"), ["first"], ["second"]
    )
    overlap = array_size(array_intersect("first_set", "second_set")).cast("long")
    total_size = array_size("first_set").cast("long") + array_size("second_set")
    edges = with_both_sets.filter(
        _meets_jaccard_threshold(overlap, total_size, percent)
    ).select("first", "second")
    return materialize(edges, "minhash-links")


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    """Check ``100 * overlap >= percent * union``, where ``union = total_size - overlap``."""
    return (100 + percent) * overlap >= percent * total_size


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(components.toDF("doc_id", "component_id")), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_unresolved_documents(
    half_bands: DataFrame, components: DataFrame
) -> DataFrame:
    """Return documents whose component shares a bucket with another component in any table."""
    labelled = _with_component(half_bands, components)
    component_key = ["component_id"]
    bucket_keys = labelled.select(
        *component_key, _explode_bucket_keys(diagonal_only=False)
    ).distinct()
    unresolved = with_group_summary(
        bucket_keys, ["bucket"], component_key, {"n": F.count("*")}, col("n") > 1
    )
    unresolved = materialize(
        unresolved.select(component_key).distinct(), "minhash-unsettled"
    )
    return join_lookup(
        labelled.select("doc_id", *component_key), unresolved, component_key, ["doc_id"]
    )


def _select_prefix_shingles(documents: DataFrame, percent: int) -> DataFrame:
    """Select each document's rarest shared shingles for prefix filtering.

    Any pair that meets the threshold has a prefix shingle in common. With shingles sorted by
    ascending frequency, ``room`` is the length of the suffix starting at a shingle: an upper bound
    on the overlap with any set that shares no rarer shingle.
    """
    size = array_size("shingles").cast("long").alias("size")
    postings = documents.select(
        "doc_id", "component_id", size, explode("shingles").alias("key")
    )
    aggregates = {"frequency": F.count("*")}
    shared = with_group_summary(
        postings, ["key"], ["doc_id"], aggregates, col("frequency") > 1
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("frequency"), "key")
    ranked = shared.withColumn("room", row_number().over(frequency_window).cast("long"))
    return ranked.filter(100 * col("room") >= percent * col("size")).drop("frequency")


def _cross_component_candidate_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and could meet the threshold.

    Each shingle's postings are hash-partitioned into slices of bounded size. Only postings outside
    its largest component probe the slices, which avoids self-joining a large cluster of near
    duplicates. At least one posting in a pair must be in its document's short prefix, meaning its
    overlap bound allows a match with a set of the same size. Those postings are assigned to the
    first slices, and all other postings probe only those slices.
    """
    in_short_prefix = _meets_jaccard_threshold(col("room"), 2 * col("size"), percent)
    aggregates = {
        "largest": mode("component_id", deterministic=True),
        "is_mixed": F.min("component_id") < F.max("component_id"),
        "firsts": ceil(count_if(in_short_prefix) / _DOCS_PER_SLICE),
        "others": ceil(count_if(~in_short_prefix) / _DOCS_PER_SLICE),
    }
    num_short_slices = col("firsts")
    num_other_slices = col("others")
    doc_hash = xxhash64("doc_id")
    prefixes = with_group_summary(
        prefixes,
        ["key"],
        ["doc_id"],
        aggregates,
        col("is_mixed") & (num_short_slices > 0),
    )
    prefixes = materialize(prefixes, "minhash-contested")

    in_largest_component = (col("component_id") == col("largest")).alias("stays")
    posting = struct("doc_id", "component_id", "size", "room", in_largest_component)
    index_slice = when(in_short_prefix, pmod(doc_hash, num_short_slices)).otherwise(
        num_short_slices + pmod(doc_hash, num_other_slices)
    )
    probe_slices = explode(
        sequence(
            lit(0),
            num_short_slices + when(in_short_prefix, num_other_slices).otherwise(0) - 1,
        )
    )
    index_df = prefixes.select("key", index_slice.alias("slice"), posting.alias("host"))
    probe_df = prefixes.filter(~in_largest_component).select(
        "key", probe_slices.alias("slice"), posting.alias("visitor")
    )
    indexed, probe = col("host"), col("visitor")
    pairs = index_df.join(probe_df, ["key", "slice"]).filter(
        (indexed.component_id != probe.component_id)
        & (indexed.stays | (probe.doc_id < indexed.doc_id))
        & _meets_jaccard_threshold(
            least(indexed.room, probe.room), indexed.size + probe.size, percent
        )
    )
    return pairs.select(probe.doc_id, indexed.doc_id)


class MinHashSketcher:
    """Computes shingle sets and MinHash half-bands for Arrow string arrays."""

    RESULT = "n_shingles long, digest binary, halves array<long>"

    def __init__(
        self, shingle_words: int, num_half_bands: int, hashes_per_half: int, seed: int
    ):
        self._width = shingle_words
        # Multiplying by an odd number permutes the 32-bit hashes.
        shape = num_half_bands, hashes_per_half
        self._permutations = (
            np.random.default_rng(seed).integers(0, 2**32, shape, np.uint32) | 1
        )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each text."""
        sets = self._sets(texts)
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's size, 128-bit digest, and left and right half-bands."""
        sets = self._sets(texts)
        sizes = np.fromiter(map(len, sets), np.int64)
        hashes = np.concatenate(sets).astype(np.uint32)
        non_empty = sizes > 0
        starts = lengths_to_offsets(sizes)[:-1][non_empty]
        half_bands = np.zeros((len(sets), len(self._permutations)), np.uint64)
        for half_band, permutations in zip(half_bands.T, self._permutations):
            for permutation in permutations:
                minhashes = np.minimum.reduceat(hashes * permutation, starts)
                half_band[non_empty] = combine_hashes(half_band[non_empty], minhashes)
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        half_band_lists = to_list_array(
            half_bands.ravel().view(np.int64),
            np.arange(len(sets) + 1) * half_bands.shape[1],
        )
        field_names = ["n_shingles", "digest", "halves"]
        return pa.StructArray.from_arrays(
            [sizes, digests, half_band_lists], field_names
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts), WHITE_SPACE)
        lengths = np.diff(words.bounds)
        # Zero-pad each text so shingles never span two texts and a short text still fills one.
        starts = lengths_to_offsets(lengths + self._width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[
            np.arange(len(words.codes))
            + offsets_to_parent_indices(words.bounds) * self._width
        ] = words.hashes()
        shingles = padded
        for shift in range(1, self._width):
            shingles = combine_hashes(shingles[:-1], padded[shift:])
        counts = np.maximum(lengths - self._width + 1, lengths > 0)
        return [
            _deduplicate_hashes(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
