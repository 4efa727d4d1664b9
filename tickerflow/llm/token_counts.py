"""Exact token counts for every prefix of a text, using dynamic programming over byte-level BPE.

Truncating a text can change its last tokens, so prefix counts cannot be derived from the offsets of
a single encoding. However, a BPE encoding stays valid when its last token is dropped, and a token
sequence is valid if and only if every adjacent pair is (van Antwerpen and Neubeck, 2024). Exactly
one token can therefore end each prefix: the one compatible with the last token of the text before
it. One left-to-right pass finds them all, and the stored counts can then be queried for any token
budget without a tokenizer.
"""

import json
from itertools import accumulate
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    get,
    least,
    lit,
    transform,
    when,
)

from tickerflow.llm.batches import (
    BatchTransform,
    lengths_to_offsets,
    to_list_array,
    map_arrow_slices,
)
from tickerflow.llm.byte_pairs import SPLIT_PATTERN, token_bytes
from tickerflow.llm.columns import text_or_empty
from tickerflow.llm.vocabulary import INTEGER_LISTS, ChunkCache, read_vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"

# The bytes of each token, the merges as id pairs in rank order, and the special tokens.
BpeModel = tuple[list[bytes], list[tuple[int, int]], list[str]]

_PAIR_CACHE_SIZE = 300_000


def count_prefix_tokens(
    df: DataFrame, *, text: str = "text", tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, whose k-th entry covers the first k characters.

    Each count matches what the ``tokenizers`` library returns for that prefix alone: no tokens are
    added, and a complete special token in the text counts as one. Null or empty text has no entries
    and 0 tokens. Texts are not truncated, and the output takes four bytes per character. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with an output column's name are overwritten, and all others are preserved.
    No shuffle is required.
    """
    tokenizer_json = read_vocabulary(tokenizer_path, TOKENIZER_FILE)
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        parse_bpe_model(tokenizer_json)
    )
    counts = map_arrow_slices(
        text_or_empty(text),
        lambda: make_prefix_count_transform(broadcast_model.value),
        "array<int>",
    )
    total = tokens_in_prefix(array_size("prefix_tokens"))
    return df.withColumn("prefix_tokens", counts).withColumn("n_tokens", total)


def tokens_in_prefix(n_chars: Column | int, counts: str = "prefix_tokens") -> Column:
    """Return the token count of the first ``n_chars`` characters, or the full text if shorter."""
    index = least(lit(n_chars), array_size(counts)).cast("int") - 1
    return coalesce(get(counts, index), lit(0)).cast("long")


def max_prefix_length(budget: Column | int, counts: str = "prefix_tokens") -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Appending a character can lower the count, so a shorter prefix may still exceed the budget.
    """
    valid_lengths = transform(
        counts, lambda count, index: when(count <= budget, index + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))


def truncate_to_token_budget(
    budget: Column | int, text: str = "text", counts: str = "prefix_tokens"
) -> Column:
    """Truncate a text to its longest prefix with at most ``budget`` tokens."""
    return F.left(text_or_empty(text), max_prefix_length(budget, counts))


def parse_bpe_model(tokenizer_json: str) -> BpeModel:
    """Parse the token bytes, merges and special tokens from a ``tokenizers`` JSON definition."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex") and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if config["normalizer"] or model.get("ignore_merges") or not is_plain:
        raise ValueError("Prefix counts need a plain byte-level BPE tokenizer.")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(model["vocab"][left], model["vocab"][right]) for left, right in pairs]
    return (
        token_bytes(tokenizer_json),
        merges,
        [added["content"] for added in config["added_tokens"]],
    )


def make_prefix_count_transform(model: BpeModel) -> BatchTransform:
    """Build a transform from Arrow texts to prefix token counts, caching results per chunk."""
    count_prefixes = _PrefixCounter(*model).counts
    cache = ChunkCache(
        lambda chunks: pa.array(
            map(count_prefixes, chunks.to_numpy(False)), INTEGER_LISTS
        )
    )
    return lambda texts: _accumulate_chunk_counts(*cache.look_up(texts))


class _PrefixCounter:
    """Dynamic programming counter of prefix tokens for one vocabulary."""

    def __init__(
        self,
        tokens: list[bytes],
        merges: list[tuple[int, int]],
        special_tokens: list[str],
    ):
        self._ids = {token: token_id for token_id, token in enumerate(tokens)}
        self._fits = _TokenPairValidator(
            merges, [self._ids[tokens[a] + tokens[b]] for a, b in merges]
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._space_runs = regex.compile(r"\s{2,}").finditer
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = regex.compile(
            "|".join(["(?!)", *map(regex.escape, longest_first)])
        )
        self._is_unusual = regex.compile(rf"\s\s|{self._specials.pattern}").search

    def counts(self, text: str) -> list[int]:
        """Return the token count of each non-empty prefix of ``text``."""
        counts = [0]
        if not self._is_unusual(text):
            self._add_matches(text, counts)
            return counts[1:]
        for special_match in self._specials.finditer(text):
            # An incomplete special token is tokenized as ordinary text.
            self._add_ordinary(text[len(counts) - 1 : special_match.end() - 1], counts)
            counts.append(counts[special_match.start()] + 1)
        self._add_ordinary(text[len(counts) - 1 :], counts)
        return counts[1:]

    def _add_ordinary(self, text: str, counts: list[int]) -> None:
        offset = len(counts) - 1
        self._add_matches(text, counts)
        for run in self._space_runs(text):
            # The pattern splits off the last whitespace character only if a word follows.
            base_count = counts[offset + run.start()]
            counts[offset + run.end()] = self._byte_counts(run[0].encode(), base_count)[
                -1
            ]

    def _add_matches(self, text: str, counts: list[int]) -> None:
        for match in self._split(text):
            data = match.encode()
            prefix_counts = self._byte_counts(data, counts[-1])
            if match in ("'re", "'ve", "'ll"):
                # A truncated contraction splits into two matches.
                prefix_counts[2] = prefix_counts[0] + 2
            if len(data) == len(match):
                counts += prefix_counts[1:]
            else:
                counts += [
                    prefix_counts[end]
                    for end in accumulate(map(len, map(str.encode, match)))
                ]

    def _byte_counts(self, data: bytes, base_count: int) -> list[int]:
        """Return ``base_count`` plus the token count of each byte prefix, starting at length 0."""
        get_token_id = self._ids.get
        pair_validator = self._fits
        last_tokens, counts = [0], [base_count]
        for end in range(1, len(data) + 1):
            start = end - 1
            token = get_token_id(data[start:end])
            while start and (
                token is None or not pair_validator[last_tokens[start] | token]
            ):
                start -= 1
                token = get_token_id(data[start:end])
            last_tokens.append(token << 32)
            counts.append(counts[start] + 1)
        return counts


class _TokenPairValidator(dict):
    """Memoized check of whether a token pair is valid BPE output, keyed by ``left << 32 | right``."""

    def __init__(self, merges: list[tuple[int, int]], results: list[int]):
        super().__init__()
        self._merges = merges
        self._rank_of_pair = {pair: rank for rank, pair in enumerate(merges)}
        self._rank_of_token = {token: rank for rank, token in enumerate(results)}

    def __missing__(self, key: int) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        self[key] = is_valid = self._stay_apart(*divmod(key, 1 << 32))
        return is_valid

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary in reverse, checking that no earlier one crosses it."""
        rank_limit = inf
        while self._rank_of_pair.get((left, right), inf) >= rank_limit:
            left_rank = self._rank_of_token.get(left, -1)
            right_rank = self._rank_of_token.get(right, -1)
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._merges[left_rank][1]
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the one crossing the boundary.
                rank_limit = right_rank + 1
                right = self._merges[right_rank][0]
            else:
                return True
        return False


def _accumulate_chunk_counts(
    counts: np.ndarray, chunk_offsets: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Offset each chunk's counts by the token total of the preceding chunks in the same text."""
    running_totals = lengths_to_offsets(counts[chunk_offsets[1:] - 1])
    first_chunks = np.searchsorted(chunk_offsets, text_offsets)
    base_counts = running_totals[:-1] - np.repeat(
        running_totals[first_chunks[:-1]], np.diff(first_chunks)
    )
    prefix_counts = counts + np.repeat(
        base_counts.astype(np.int32), np.diff(chunk_offsets)
    )
    return to_list_array(prefix_counts, text_offsets)
