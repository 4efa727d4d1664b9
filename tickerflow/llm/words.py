"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tickerflow.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    byte_mask,
    utf8_bytes,
)

# All non-alphanumeric ASCII characters.
PUNCTUATION = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# The odd integer closest to 2^64 divided by the golden ratio, which mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words.

    Word ``i`` is ``distinct[codes[i]]``, and the words of text ``t`` start at offset ``bounds[t]``.
    """

    distinct: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.distinct))[self.codes]


def split_words(texts: pa.Array, separators: str) -> Words:
    """Split texts into words on the given ASCII ``separators``."""
    data, text_offsets = utf8_bytes(texts)
    in_word = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary_array(
        data[in_word], lengths_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def combine_hashes(
    prefix_hashes: np.ndarray, next_values: np.ndarray | int
) -> np.ndarray:
    """Extend each sequence hash by one element. The result is order-sensitive."""
    mixed = prefix_hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += next_values
    return mixed
