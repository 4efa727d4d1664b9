"""Encode conversations as token ids with a loss mask, tokenizing each segment separately.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Roles and texts are encoded independently,
with special token ids inserted between them, so no token crosses a mask boundary and content never
produces a special token id. Special token strings in content are also escaped, which keeps the
decoded conversation unambiguous.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, isnull, lit, sort_array, struct

from tickerflow.functions.numeric import integer_divide
from tickerflow.llm.batches import (
    BatchTransform,
    lengths_to_offsets,
    to_list_array,
    flatten_lists,
    map_arrow_slices,
)
from tickerflow.llm.byte_pairs import Decoder, build_tokenizer_definition, token_bytes
from tickerflow.llm.columns import text_or_empty, with_struct_fields
from tickerflow.llm.vocabulary import Encoder
from tickerflow.operators.ordering import OrderedGroups, over_ordered_groups

# Special tokens are assigned ids in this order, starting after the base vocabulary.
SPECIAL_TOKENS = ["<|endoftext|>", "<|im_start|>", "<|im_sep|>", "<|im_end|>"]
TURNS_PER_PART = 1024

_START, _SEPARATOR, _END = 1, 2, 3
# Escaping adds a backslash after the "<" of a special token, even if it is already escaped.
_SPECIAL_TOKEN_SUFFIX_PATTERN = (
    rf"\\*(?:{'|'.join(re.escape(token[1:]) for token in SPECIAL_TOKENS)})"
)


def format_chats(
    turns_df: DataFrame,
    *,
    ranks_path: str | None = None,
    learned_role: str = "assistant",
    learn_to_stop: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Encode rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``ids`` and ``loss_mask``.

    The mask covers the text of ``learned_role`` turns, plus their end tokens if ``learn_to_stop``
    is set. Each conversation produces one row unless it exceeds ``turns_per_part`` turns. Longer
    ones are split into ``n_parts`` rows with a zero-based ``part`` index, so no task has to hold
    an entire conversation.

    Each input row is one turn; duplicates are preserved. Turns are ordered by ``turn`` (nulls
    last), then by role and text. Null roles and texts are treated as empty, and a null ``conv_id``
    is a valid grouping key. Text is not truncated. Empty input returns no rows, and other columns
    are ignored.
    """
    definition = build_tokenizer_definition(ranks_path)
    first_special_id = len(token_bytes(definition))
    definition = turns_df.sparkSession.sparkContext.broadcast(definition)

    def make_transform() -> BatchTransform:
        encoder = Encoder(definition.value)
        return lambda parts: _encode_parts(
            parts, encoder, first_special_id, learned_role, learn_to_stop
        )

    encoded = map_arrow_slices(
        col("turns"), make_transform, "ids array<int>, loss_mask array<boolean>"
    )
    return with_struct_fields(
        _split_conversations(turns_df, turns_per_part), encoded
    ).drop("turns")


def decode_chats(
    formatted_df: DataFrame, *, ranks_path: str | None = None
) -> DataFrame:
    """Decode the output of ``format_chats`` using only its ``ids`` and ``loss_mask`` columns.

    Adds ``turns`` (roles and texts) and ``loss_text`` (all text selected by the loss mask), both
    unescaped, and ``formatted`` (the full text as the model sees it). Output columns overwrite
    existing columns of the same name.
    """
    tokens = token_bytes(build_tokenizer_definition(ranks_path))
    tokens = formatted_df.sparkSession.sparkContext.broadcast(tokens)

    def make_transform() -> BatchTransform:
        decoder = Decoder([*tokens.value, *map(str.encode, SPECIAL_TOKENS)])
        return lambda parts: _decode_parts(parts, decoder, len(tokens.value))

    result_schema = "turns array<struct<role string, text string>>, loss_text string, formatted string"
    return with_struct_fields(
        formatted_df,
        map_arrow_slices(struct("ids", "loss_mask"), make_transform, result_schema),
    )


def escape(texts: pa.Array) -> pa.Array:
    """Escape special token strings so that ``unescape`` can restore the exact original text."""
    return pc.replace_substring_regex(
        texts, f"<({_SPECIAL_TOKEN_SUFFIX_PATTERN})", r"<\\\1"
    )


def unescape(texts: pa.Array) -> pa.Array:
    """Reverse ``escape``, restoring the original text."""
    return pc.replace_substring_regex(
        texts, rf"<\\({_SPECIAL_TOKEN_SUFFIX_PATTERN})", r"<\1"
    )


def _split_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    normalized_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )

    def group_into_parts(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        numbered_df = groups.scan(df, {"place": lit(1)})
        part = integer_divide(col("place") - 1, turns_per_part)
        n_parts = integer_divide(col("place_total") - 1, turns_per_part) + 1
        grouped = numbered_df.groupBy(
            "conversation", part.alias("part"), n_parts.alias("n_parts")
        )
        return grouped.agg(collect_list(struct("place", "role", "text")).alias("turns"))

    parts_df = over_ordered_groups(
        normalized_df, ["conversation"], normalized_df.columns[1:], group_into_parts
    )
    return parts_df.select(
        "conversation.*", "part", "n_parts", sort_array("turns").alias("turns")
    )


def _encode_parts(
    parts: pa.ListArray,
    encoder: Encoder,
    first_special_id: int,
    learned_role: str,
    learn_to_stop: bool,
) -> pa.StructArray:
    _, roles, texts = parts.flatten().flatten()
    role_ids, role_offsets = flatten_lists(encoder.encode(escape(roles)))
    text_ids, text_offsets = flatten_lists(encoder.encode(escape(texts)))
    turn_offsets = lengths_to_offsets(np.diff(role_offsets) + np.diff(text_offsets) + 3)
    starts = turn_offsets[:-1]
    ends = turn_offsets[1:] - 1
    n_tokens = turn_offsets[-1]
    separators = starts + 1 + np.diff(role_offsets)

    ids = np.empty(n_tokens, np.int32)
    for positions, special_index in (
        (starts, _START),
        (separators, _SEPARATOR),
        (ends, _END),
    ):
        ids[positions] = first_special_id + special_index
    ids[_range_mask(starts + 1, separators, n_tokens)] = role_ids
    ids[_range_mask(separators + 1, ends, n_tokens)] = text_ids
    is_learned_role = pc.equal(roles, learned_role).to_numpy(zero_copy_only=False)
    loss_mask = _range_mask(
        separators[is_learned_role] + 1, ends[is_learned_role] + learn_to_stop, n_tokens
    )

    part_offsets = turn_offsets[lengths_to_offsets(parts.value_lengths().to_numpy())]
    columns = to_list_array(ids, part_offsets), to_list_array(loss_mask, part_offsets)
    return pa.StructArray.from_arrays(columns, ["ids", "loss_mask"])


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Build a boolean mask of the [start, end) ranges from the prefix sum of a difference array."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8) > 0


def _decode_parts(
    parts: pa.StructArray, decoder: Decoder, first_special_id: int
) -> pa.StructArray:
    id_lists, mask_lists = parts.flatten()
    (ids, part_offsets), (loss_mask, _) = flatten_lists(id_lists), flatten_lists(
        mask_lists
    )
    special_positions = np.flatnonzero(ids >= first_special_id)

    def decode_segments_after(
        special_index: int, token_mask: np.ndarray
    ) -> pa.StringArray:
        """Decode the selected tokens from each special token of this type to the next of any."""
        segments = to_list_array(
            ids[token_mask],
            lengths_to_offsets(token_mask)[np.append(special_positions, len(ids))],
        )
        matching_segments = segments.filter(
            pa.array(ids[special_positions] == first_special_id + special_index)
        )
        return unescape(decoder.decode(matching_segments).cast(pa.string()))

    is_content = ids < first_special_id
    roles = decode_segments_after(_START, is_content)
    texts = decode_segments_after(_SEPARATOR, is_content)
    turns = pa.StructArray.from_arrays([roles, texts], ["role", "text"])
    part_turn_offsets = lengths_to_offsets(ids == first_special_id + _START)[
        part_offsets
    ]
    fields = {
        "turns": to_list_array(turns, part_turn_offsets),
        "loss_text": pc.binary_join(
            to_list_array(
                decode_segments_after(_SEPARATOR, is_content & loss_mask),
                part_turn_offsets,
            ),
            "",
        ),
        "formatted": decoder.decode(id_lists).cast(pa.string()),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
