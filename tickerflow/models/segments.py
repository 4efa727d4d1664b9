"""Arrow-based transfer of time series between Spark and the NumPy model code.

Consecutive rows are packed into segments of bounded size, so weights are joined once per segment
instead of once per row. A typical series fits in one segment. Longer series stream through a task
one segment at a time and are never fully loaded into memory. Tasks process segments in batches.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from tickerflow.functions.numeric import integer_divide
from tickerflow.operators.ordering import max_group_rows

# A packed training example holds two input features and the target.
EXAMPLE_WIDTH = 3

FLOAT_TYPE = pa.float64()
NUMBERS = pa.list_(FLOAT_TYPE)


def segment_number(df: DataFrame, position: Column | str = "pos") -> Column:
    """Return the index of the segment that contains ``position``."""
    return integer_divide(position, max_group_rows(df))


def collect_segment_array(
    columns: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate a segment's rows, optionally filtered, into an array sorted by ``pos``."""
    row = struct("pos", *columns)
    return sort_array(collect_list(row if condition is None else when(condition, row)))


class SegmentBatch:
    """A batch of consecutive segments in which only the first may resume a series."""

    def __init__(self, batch: pa.RecordBatch):
        self._batch = batch

    def values(self, column: str) -> list:
        """Return the column as a list with one value per segment."""
        return self._batch[column].to_pylist()

    def arrays(self, column: str, width: int | None = None) -> list[np.ndarray]:
        """Return one NumPy array per segment, reshaped to ``width`` columns if specified."""
        lists = self._batch[column]
        values = lists.values.to_numpy(zero_copy_only=False)
        offsets = lists.offsets.to_numpy()
        shape = (-1,) if width is None else (-1, width)
        return [
            values[start:stop].reshape(shape)
            for start, stop in zip(offsets, offsets[1:])
        ]

    def continuing(self, initial_states: list, prev_states: list) -> list:
        """Return each segment's initial state, or the previous batch's last state if it resumes."""
        return (
            [prev_states[-1], *initial_states[1:]]
            if self._batch["resumes"][0].as_py()
            else initial_states
        )


class SegmentProcessor(ABC):
    """Base class for processing segment batches. Each task has its own, possibly stateful, copy."""

    results: Mapping[str, pa.DataType]
    # Maximum segments per batch, chosen so that the networks' arrays fit in the CPU cache.
    cohort_segments = 128
    # Names of the attributes that hold a series' state between batches.
    carried: Sequence[str] = ()

    def start(self) -> None:
        """Initialize resources on the executor that are too large to serialize with the task."""

    @abstractmethod
    def work(self, batch: SegmentBatch) -> Mapping[str, Sequence]:
        """Process a batch and return one value per segment for each column in ``results``."""


class ResumableMixin(SegmentProcessor):
    """Checkpoints a processor at a series' ``final`` segment so that a later job can resume it.

    The ``carried`` attributes are serialized to the ``progress`` column and restored from that
    column of the first segment on resume.
    """

    cohort_segments = 1

    def __init__(self, processor: SegmentProcessor):
        self._worker = processor
        self.results = {**processor.results, "progress": pa.binary()}
        self._has_started = False

    def work(self, batch: SegmentBatch) -> Mapping[str, Sequence]:
        if not self._has_started:
            self._worker.start()
            self._has_started = True
        (checkpoint,), (is_final,) = batch.values("progress"), batch.values("final")
        if checkpoint:
            vars(self._worker).update(cloudpickle.loads(checkpoint))
        results = self._worker.work(batch)
        state = {name: getattr(self._worker, name) for name in self._worker.carried}
        return {**results, "progress": [cloudpickle.dumps(state) if is_final else None]}


def map_segment_batches(
    segments: DataFrame, processor: SegmentProcessor, consumed: Sequence[str]
) -> DataFrame:
    """Apply ``processor`` to each batch, replacing the ``consumed`` columns with its results.

    A segment flagged ``resumes`` must immediately follow the previous segment of its series.
    """
    passthrough_df = segments.drop("resumes", *consumed, *processor.results)
    passthrough_cols = passthrough_df.columns
    result_fields = [
        StructField(name, from_arrow_type(dtype))
        for name, dtype in processor.results.items()
    ]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor.start()
        for batch in _split_record_batches(batches, processor.cohort_segments):
            results = processor.work(SegmentBatch(batch))
            output = batch.select(passthrough_cols)
            for name, dtype in processor.results.items():
                output = output.append_column(name, pa.array(results[name], dtype))
            yield output

    return segments.mapInArrow(
        process_partition, StructType([*passthrough_df.schema, *result_fields])
    )


def _split_record_batches(
    batches: Iterable[pa.RecordBatch], max_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        resume_indices = np.flatnonzero(batch["resumes"].to_numpy(zero_copy_only=False))
        # Split from the end: training sends its longest series last, and a partial batch wastes
        # capacity on every step.
        end_offsets = range(len(batch), 0, -max_size)
        for start, stop in pairwise(
            sorted({0, *resume_indices.tolist(), *end_offsets})
        ):
            yield batch.slice(start, stop - start)
