"""Byte-level BPE: encode text to token ids and offsets, and decode ids to bytes and text.

A BPE ranks file is converted to a ``tokenizers`` model, which represents each byte as one printable
character. Encoding runs that model over Arrow batches, and decoding inverts the byte-to-character
table. Both are narrow transformations: there is no shuffle, and only the vocabulary is broadcast.
"""

import base64
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tickerflow.llm.batches import (
    BatchTransform,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    flatten_lists,
    map_arrow_slices,
    utf8_bytes,
)
from tickerflow.llm.columns import text_or_empty, with_struct_fields
from tickerflow.llm.vocabulary import Encoder, read_vocabulary

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Each match is encoded independently: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def encode_texts(
    df: DataFrame,
    *,
    text: str = "text",
    ranks_path: str | None = None,
    offsets: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Add untruncated token ``ids`` and, if ``offsets`` is set, their ``starts`` and ``ends``.

    Offsets are zero-based, end-exclusive character positions. If a character is split across
    tokens, each token's span includes it. Special tokens are neither added nor recognised. If
    ``decode`` is set, the same pass adds ``decoded_bytes`` (see ``decode_ids``) for round-trip
    validation.

    Null or empty text produces no ids. Rows are processed independently: duplicates are preserved
    and empty input returns no rows. Output columns overwrite existing columns of the same name;
    all other columns are preserved.
    """
    definition = build_tokenizer_definition(ranks_path)
    model_bc = df.sparkSession.sparkContext.broadcast(
        (definition, token_bytes(definition))
    )
    fields = dict.fromkeys(
        ["ids", "starts", "ends"] if offsets else ["ids"], "array<int>"
    )
    fields |= {"decoded_bytes": "binary"} if decode else {}

    def make_transform() -> BatchTransform:
        encoder = Encoder(model_bc.value[0])
        decoder = Decoder(model_bc.value[1])

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            spans = decoder.character_offsets(ids) if offsets else []
            decoded = [decoder.decode(ids)] if decode else []
            return pa.StructArray.from_arrays([ids, *spans, *decoded], list(fields))

        return encode_batch

    result_schema = ", ".join(map(" ".join, fields.items()))
    return with_struct_fields(
        df, map_arrow_slices(text_or_empty(text), make_transform, result_schema)
    )


def decode_ids(
    df: DataFrame, *, ids: str = "ids", ranks_path: str | None = None
) -> DataFrame:
    """Decode each list of ids, adding the raw ``decoded_bytes`` and their UTF-8 ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    Characters truncated at a list boundary become U+FFFD in the text, as do null or unknown ids.
    Null lists are treated as empty. Rows and columns are handled as in ``encode_texts``.
    """
    tokens = token_bytes(build_tokenizer_definition(ranks_path))
    tokens_bc = df.sparkSession.sparkContext.broadcast(tokens)
    decoded_bytes = map_arrow_slices(
        col(ids), lambda: Decoder(tokens_bc.value).decode, "binary"
    )
    decoded_text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return df.withColumn("decoded_bytes", decoded_bytes).withColumn(
        "decoded_text", decoded_text
    )


def build_byte_to_char_table() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next unused from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        (
            character
            if character.isprintable() and character != " "
            else next(fallback_chars)
        )
        for character in map(chr, range(256))
    ]


def build_tokenizer_definition(ranks_path: str | None) -> str:
    """Build a ``tokenizers`` JSON definition from a file with one base64 token and rank per line.

    BPE merges the adjacent pair that forms the lowest-ranked token, so every split of a token into
    two vocabulary tokens becomes a merge rule, ordered by the merged token's rank.
    """
    byte_to_char = build_byte_to_char_table()
    lines = map(str.split, read_vocabulary(ranks_path, RANKS_FILE).strip().splitlines())
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(ranks, key=ranks.get)
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


def token_bytes(definition: str) -> list[bytes]:
    """Return each token's bytes, indexed by id, by inverting the byte-to-character table."""
    char_to_byte = {
        ord(character): byte
        for byte, character in enumerate(build_byte_to_char_table())
    }
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [_REPLACEMENT] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        tokens[token_id] = token.translate(char_to_byte).encode("latin-1")
    return tokens


class Decoder:
    """Decodes Arrow lists of token ids to bytes."""

    def __init__(self, tokens: list[bytes]):
        self._unknown = len(tokens)
        self._tokens = pa.array([*tokens, _REPLACEMENT], pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Return the concatenated token bytes for each list."""
        data, token_offsets, list_offsets = self._spell(ids)
        return to_binary_array(data, token_offsets[list_offsets])

    def character_offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return [start, end) character offsets per token. Each list must encode a full text."""
        data, token_offsets, list_offsets = self._spell(ids)
        # Every byte except a UTF-8 continuation byte (10xxxxxx) starts a character.
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
        text_starts = np.repeat(
            char_offsets[token_offsets[list_offsets[:-1]]], np.diff(list_offsets)
        )
        starts = char_offsets[token_offsets[:-1] + 1] - 1
        ends = char_offsets[token_offsets[1:]]
        return to_list_array(starts - text_starts, list_offsets), to_list_array(
            ends - text_starts, list_offsets
        )

    def _spell(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat_ids, list_offsets = flatten_lists(ids)
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._unknown), flat_ids, self._unknown
        )
        return *utf8_bytes(self._tokens.take(flat_ids.astype(np.int32))), list_offsets
