"""Helpers for processing Arrow text batches as NumPy arrays, sliced to bound task memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20

BatchTransform = Callable[[pa.Array], pa.Array]


def map_arrow_slices(
    col: Column, make_transform: Callable[[], BatchTransform], return_type: str
) -> Column:
    """Apply an Arrow array transform to a column. ``make_transform`` creates it once per task.

    The transform receives at most ``SLICE_BYTES`` per call, or a single oversized value unsplit.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            yield from map(transform, _iter_slices(batch))
        transform = batch = None
        release_memory()

    return arrow_udf(transform_batches, return_type)(col)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings, and their offsets."""
    _, offset_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def _iter_slices(batch: pa.Array) -> Iterator[pa.Array]:
    if len(batch) <= 1 or batch.nbytes <= SLICE_BYTES:
        yield batch
    else:
        yield from _iter_slices(batch[: len(batch) // 2])
        yield from _iter_slices(batch[len(batch) // 2 :])
