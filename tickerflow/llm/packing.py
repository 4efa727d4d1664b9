"""Packing documents into training sequences by first-fit decreasing.

A document is cut only where it is longer than a sequence. Pieces are dealt at random into groups
of a fixed expected size, and each group is packed by itself, so no source or long document can
overload a task. A tournament tree finds the first bin with room in logarithmic time.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    inline_outer,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickerflow.llm.batches import (
    BatchTransform,
    lengths_to_offsets,
    to_list_array,
    flatten_lists,
    map_arrow_slices,
    offsets_to_parent_indices,
)
from tickerflow.llm.columns import text_or_empty, unique_column_name
from tickerflow.llm.vocabulary import Encoder, read_vocabulary
from tickerflow.workspace import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
PIECES_PER_GROUP = 4096

_PIECE_SCHEMA = (
    "struct<start long, length long, ids_crc32 long, doc_tokens long, ids array<int>>"
)


def tokenize_into_pieces(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Encode each whole text, append ``end_id`` and cut the ids after every ``capacity``.

    A piece has its ``doc_id``, its ``start`` among the document's ``doc_tokens`` ids, its
    ``length``, its ``ids`` and ``ids_crc32``, their checksum as little-endian 32-bit numbers. A
    null or empty text is the end id alone. Every row is a document, even if its id is null or
    repeats, and no rows give none. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    context = documents.sparkSession.sparkContext
    definition = context.broadcast(read_vocabulary(tokenizer_path, TOKENIZER_FILE))

    def make_step() -> BatchTransform:
        encoder = Encoder(definition.value)
        return lambda texts: _split_token_ids(encoder.encode(texts), capacity, end_id)

    pieces = map_arrow_slices(text_or_empty(text), make_step, f"array<{_PIECE_SCHEMA}>")
    return documents.select(col(id_column).alias("doc_id"), inline_outer(pieces))


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there, without gaps from 0.

    Only ``doc_id``, ``start`` and ``length`` are needed, so a layout can be planned without the
    ids. Other columns travel along, and ones named like a result are replaced. Pieces of equal
    length are placed by ``doc_id`` and ``start``, so the layout depends on the seed but not on
    the partitioning. Sequence ids are unique but not consecutive.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, -(-pieces.count() // pieces_per_group))
    group = unique_column_name(pieces, "group")
    order = [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]

    def pack_group(table: pa.Table) -> pa.Table:
        first_sequence = table[group][0].as_py() << 32
        table = table.drop_columns(group).sort_by(order)
        bins, offsets = first_fit(table["length"].to_pylist(), capacity)
        table = table.append_column(
            "sequence_id", pa.array(np.add(bins, first_sequence))
        )
        return table.append_column("offset", pa.array(offsets, pa.int64()))

    draw = pmod(xxhash64(lit(seed), "doc_id", "start", "length"), lit(groups))
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        pieces.withColumn(group, draw).groupBy(group).applyInArrow(pack_group, schema)
    )


def assemble_sequences(
    packed: DataFrame, *, capacity: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """One row per sequence: its ``ids``, the ``n_tokens`` that are no padding, and its ``pieces``.

    A sequence is padded to ``capacity`` unless its length is a power of two. The pieces' offsets
    tell a trainer where attention must not cross.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    padding = when(bit_count("n_tokens") > 1, capacity - col("n_tokens")).otherwise(0)
    ids = concat(flatten("pieces.ids"), array_repeat(lit(pad_id), padding.cast("int")))
    places = transform("pieces", lambda each: each.dropFields("ids"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), "n_tokens", places.alias("pieces")
    )


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Put each length in turn into the first bin with room; return the bins and the offsets there.

    The leaves of the tournament tree hold each bin's room, and a node the most room below it.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than a sequence of {capacity} tokens.")
    leaves = 1 << len(lengths).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node = 2 * node + (room[2 * node] < length)
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node := node // 2:
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _split_token_ids(encoded: pa.ListArray, capacity: int, end_id: int) -> pa.ListArray:
    ids, bounds = flatten_lists(encoded)
    ids = np.insert(ids, bounds[1:], end_id).astype("<i4", copy=False)
    doc_tokens = np.diff(bounds) + 1
    first_pieces = lengths_to_offsets(-(-doc_tokens // capacity))
    owners = offsets_to_parent_indices(first_pieces)
    starts = (np.arange(len(owners)) - first_pieces[owners]) * capacity
    lengths = np.minimum(doc_tokens[owners] - starts, capacity)
    edges = lengths_to_offsets(lengths)
    fields = {
        "start": starts,
        "length": lengths,
        "ids_crc32": np.fromiter(map(zlib.crc32, np.split(ids, edges[1:-1])), np.int64),
        "doc_tokens": doc_tokens[owners],
        "ids": to_list_array(ids, edges),
    }
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)), first_pieces
    )
