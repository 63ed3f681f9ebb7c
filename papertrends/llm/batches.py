"""Run NumPy code inside Spark tasks, on size-bounded text slices or one small group at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = 4 << 20
SLICE_SIZE = 1 << 20
ROWS_PER_BATCH = 4_096

Group = dict[str, np.ndarray]


@dataclass(frozen=True)
class Ragged:
    """A ragged array with contiguous storage: row i is `values[offsets[i]:offsets[i+1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes in an Arrow string or binary array."""
        binary = texts.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return self.with_values(values).where(is_first[:-1])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value weights within each row."""
        return np.bincount(self.rows, weights, len(self))

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Pack each row into a binary value, which Spark transfers much faster than an array."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    """Convert a matrix to a ragged array with the same rows."""
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_matrix(packed: Sequence[bytes], dtype: type) -> np.ndarray:
    """Unpack equal-length binary values into a matrix with one row per value."""
    return np.frombuffer(b"".join(packed), dtype).reshape(len(packed), -1)


def record(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `size` bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // size, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit.

    Spark's default 64 MB batch is held in several copies across the JVM and the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable cleanup of each step's shuffle files as soon as its result is materialized.

    The setting is session-wide while the context is active, so a concurrent query that is
    evaluated twice recomputes its shuffle instead of reusing the files.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _release_memory_after(results: Iterable) -> Iterator:
    """Yield all results, then release unused memory to the OS, since workers outlive tasks."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a capped batch size, releasing unused memory after each task."""
    _limit_batch_bytes(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: _release_memory_after(function(batches)), schema
    )


def batch_udf(
    function: Callable[[Iterator[pa.Array]], Iterable[pa.Array]], result_type: str
) -> Callable[[Column], Column]:
    """Create a memory-efficient Arrow UDF that iterates over a task's batches of one column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(function(batches))

    _limit_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply, result_type)


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF whose memory usage depends on `size` rather than Spark's batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_slices(batch, size))

    return batch_udf(apply, result_type)


def _iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Group]:
    def iter_chunks() -> Iterator[Group]:
        for batch in filter(len, batches):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.column_names
            }
            key_changes = np.any(
                [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changes) + 1).tolist(), len(batch)]
            ):
                yield {name: column[start:end] for name, column in columns.items()}

    for _, (group, *rest) in groupby(
        iter_chunks(), lambda chunk: [chunk[key][0] for key in keys]
    ):
        if rest:
            group = {
                name: np.concatenate([c[name] for c in (group, *rest)])
                for name in group
            }
        yield group


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, size):
        columns = [
            pa.array(column, dtype) for column, dtype in zip(zip(*chunk), schema.types)
        ]
        yield pa.record_batch(columns, schema=schema)


def map_to_rows(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Like `map_batches`, but for a function that yields individual rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(
        rows,
        lambda batches: _rows_to_batches(
            function(batches), arrow_schema, rows_per_batch
        ),
        schema,
    )


def per_group(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[Group], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Apply a row-yielding function to each group. Groups must be size-bounded and have no nulls.

    Unlike `applyInArrow`, this sends many groups per batch, which suits millions of small groups.
    """

    def apply(batches):
        return (
            row
            for group in _iter_sorted_groups(batches, keys)
            for row in function(group)
        )

    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys)
    return map_to_rows(sorted_df, apply, schema, rows_per_batch)


def map_groups_to_batches(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[Group], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like `per_group`, but for a function that yields Arrow record batches."""

    def apply(batches):
        return (
            batch
            for group in _iter_sorted_groups(batches, keys)
            for batch in function(group)
        )

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), apply, schema
    )
