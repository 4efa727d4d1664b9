"""Load vocabularies and cache tokenizer output per distinct chunk of text.

A chunk starts at the beginning of a whitespace run, or at punctuation such as a comma that follows
a letter. Byte-level and word-level BPE split patterns never match across these boundaries, so a
text's tokens are the concatenation of its chunks' tokens. Most chunks repeat, so caching saves
about 90% of the work.
"""

import os
from array import array
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from operator import itemgetter
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickerflow.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    flatten_lists,
    byte_mask,
    utf8_bytes,
)
from tickerflow.llm.columns import WHITE_SPACE

FOLDER_VARIABLE = "TOKENIZER_DIR"
# Per-task size limit for cached chunks and results. Frequent chunks appear before the cache fills.
MEMORY_BYTES = 32 << 20
INTEGER_LISTS = pa.list_(pa.int32())

_RUN_CHARACTERS = 512
_CLAUSE_MARKS = ".,;:!?"
# The last two UTF-8 bytes of each non-ASCII whitespace character, the highest being U+3000.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the vocabulary file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``.

    Operators read the file on the driver and broadcast it, so executors need no local copy.
    """
    if path is None:
        if FOLDER_VARIABLE not in os.environ:
            raise ValueError(
                f"Give the path of {default_name}, or set {FOLDER_VARIABLE}."
            )
        path = os.path.join(os.environ[FOLDER_VARIABLE], default_name)
    return Path(path).read_text(encoding="utf-8")


class ChunkCache:
    """A cache that maps each chunk to a list of integers, computed on first lookup."""

    def __init__(self, compute: Callable[[pa.StringArray], pa.ListArray]):
        self._compute = compute
        self._chunks = pa.array([], pa.binary())
        self._lists = pa.array([], INTEGER_LISTS)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened values of all chunks, with the offsets of each chunk and text."""
        chunks, first_chunks = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        # Build the hash table on this slice's chunks, the smaller side, and probe with the cache.
        match_indices = (
            pc.index_in(self._chunks, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        results = pa.concat_arrays(
            [self._lists, self._compute(misses.cast(pa.string()))]
        )
        if self._chunks.nbytes + misses.nbytes + results.nbytes <= MEMORY_BYTES:
            self._chunks, self._lists = (
                pa.concat_arrays([self._chunks, misses]),
                results,
            )
        values, chunk_offsets = flatten_lists(
            results.take(cache_indices[encoded.indices.to_numpy()])
        )
        return values, chunk_offsets, chunk_offsets[first_chunks]


class Encoder:
    """A ``tokenizers`` encoder for Arrow texts, with no truncation, padding or post-processing."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        probe = ["One", " two,", "  three.", "\n\nFour"]
        *per_chunk_ids, full_text_ids = (
            encoding.ids
            for encoding in tokenizer.encode_batch([*probe, "".join(probe)])
        )
        if sum(per_chunk_ids, []) != full_text_ids:
            raise ValueError("The tokenizer must split texts before white space.")
        self._table = ChunkCache(partial(_encode_chunks, tokenizer))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text."""
        ids, _, text_offsets = self._table.look_up(texts)
        return to_list_array(ids, text_offsets)


def _encode_chunks(tokenizer: Tokenizer, chunks: pa.StringArray) -> pa.ListArray:
    """Encode each run of chunks as one string, halving the cost, then split the ids by offset.

    A text's first chunk may lack leading whitespace and its last may have trailing whitespace.
    Either case ends a run.
    """
    chunk_offsets = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
    pattern = rf"(?s)^[{WHITE_SPACE}].*[^\pZ\pC]$"
    is_inner = pc.match_substring_regex(chunks, pattern).to_numpy(zero_copy_only=False)
    continues_run = np.zeros(len(chunk_offsets), bool)
    continues_run[1:-1] = (
        is_inner[:-1]
        & is_inner[1:]
        & (np.diff(chunk_offsets[:-1] // _RUN_CHARACTERS) == 0)
    )
    run_offsets = chunk_offsets[~continues_run]

    text = utf8_bytes(chunks)[0].tobytes().decode()
    ids = array("i")
    token_starts = array("i")
    token_counts = []
    for start, end in pairwise(run_offsets.tolist()):
        encoding = tokenizer.encode(text[start:end])
        ids.fromlist(encoding.ids)
        token_starts.extend(map(itemgetter(0), encoding.offsets))
        token_counts.append(len(encoding))
    token_starts = np.repeat(run_offsets[:-1], token_counts) + np.asarray(token_starts)
    return to_list_array(np.asarray(ids), np.searchsorted(token_starts, chunk_offsets))


def _split_into_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all chunks in order, with each text's offsets into the chunk array."""
    data, text_offsets = utf8_bytes(texts)
    candidates = np.flatnonzero(byte_mask(data[1:], WHITE_SPACE + _CLAUSE_MARKS)) + 1
    prev_byte = data[candidates - 1]
    prev_two_bytes = (
        data[np.maximum(candidates - 2, 0)].astype(np.int32) << 8 | prev_byte
    )
    follows_whitespace = (prev_byte <= ord(" ")) | np.isin(
        prev_two_bytes, _WIDE_SPACE_ENDS
    )
    is_punctuation = byte_mask(data[candidates], _CLAUSE_MARKS)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        is_punctuation, byte_mask(prev_byte, ascii_letters), ~follows_whitespace
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )
