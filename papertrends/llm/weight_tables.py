"""Model weights persisted in shared storage and updated block by block on the executors.

Weight blocks and gradient blocks share a sparse format: a `touched` bitmap of nonzero entries, and
the `values` and `curvatures` of those entries. An update step therefore needs a single shuffle by
block, and losing an executor only requires rerunning its tasks for that step.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.llm.batches import map_batches

BLOCK_WEIGHTS = 1 << 16
BLOCKS_PER_TASK = 24

_LINE_BYTES = 128
_FIELDS = ("block", "touched", "values", "curvatures")
_BLOCK = "block long, touched binary, values binary, curvatures binary"

GradientAccumulator = Callable[[np.ndarray, np.ndarray, pa.RecordBatch], None]


def _aligned_zeros(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate a cache-aligned array of zeros so that rows don't straddle cache lines."""
    num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(num_bytes + _LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _LINE_BYTES :][:num_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _serialize_block(
    block: int, values: np.ndarray, curvatures: np.ndarray
) -> pa.RecordBatch:
    nonzero = (values != 0) | (curvatures != 0)
    arrays = (
        np.packbits(nonzero),
        np.float32(values[nonzero]),
        np.float32(curvatures[nonzero]),
    )
    return pa.record_batch(
        [[block], *([array.tobytes()] for array in arrays)], names=_FIELDS
    )


def _deserialize_field(row: dict, field: str) -> np.ndarray:
    nonzero = np.unpackbits(
        np.frombuffer(row["touched"], np.uint8), count=BLOCK_WEIGHTS
    )
    dense = np.zeros(BLOCK_WEIGHTS, np.float32)
    dense[np.flatnonzero(nonzero.view(bool))] = np.frombuffer(row[field], np.float32)
    return dense


def _assemble_weights(rows: Iterable[dict], shape: tuple[int, ...]) -> np.ndarray:
    weights = _aligned_zeros(shape, np.float32)
    for row in rows:
        block_view = weights.ravel()[row["block"] : row["block"] + BLOCK_WEIGHTS]
        block_view[:] = _deserialize_field(row, "values")[: len(block_view)]
    return weights


def _read_parquet_rows(files: Sequence[str]) -> Iterator[dict]:
    for file_system, path in map(FileSystem.from_uri, files):
        with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
            for batch in parquet_file.iter_batches(
                4, columns=_FIELDS[:3], use_threads=False
            ):
                yield from batch.to_pylist()


def _arrow_opens(files: Sequence[str]) -> bool:
    try:
        next(_read_parquet_rows(files[:1]), None)
    except (OSError, pa.ArrowException):
        return False
    return True


@dataclass(frozen=True)
class WeightTable:
    """A weight array of the given `shape`, persisted as `blocks`. Missing entries are zero."""

    blocks: DataFrame
    shape: tuple[int, ...]

    @classmethod
    def zeros(cls, spark: SparkSession, shape: tuple[int, ...]) -> "WeightTable":
        return cls(spark.createDataFrame([], _BLOCK).limit(0), shape)

    def to_numpy(self) -> np.ndarray:
        """Collect the full weight array to the driver."""
        return _assemble_weights(
            self.blocks.drop("curvatures").toLocalIterator(), self.shape
        )

    def loader(self) -> Callable[[], np.ndarray]:
        """Return a function that loads the full weight array inside a task.

        Tasks read the files directly. If Arrow can't open the file system, the array is collected
        and broadcast instead. The size of the broadcast is bounded by `shape`.
        """
        files = self.blocks.inputFiles()
        shape = self.shape
        if _arrow_opens(files):
            return lambda: _assemble_weights(_read_parquet_rows(files), shape)
        broadcast_weights = self.blocks.sparkSession.sparkContext.broadcast(
            self.to_numpy()
        )
        return lambda: broadcast_weights.value

    def slopes(self, df: DataFrame, add_gradients: GradientAccumulator) -> DataFrame:
        """Compute partial gradient sums for each task and return them as blocks.

        `add_gradients(sums, weights, batch)` must add gradients to the real part of `sums` and
        curvatures to the imaginary part.
        """
        load_weights = self.loader()

        def accumulate_gradients(batches):
            weights = load_weights()
            sums = _aligned_zeros(weights.shape, np.complex64)
            for batch in batches:
                add_gradients(sums, weights, batch)
            for offset in range(0, sums.size, BLOCK_WEIGHTS):
                block_sums = sums.ravel()[offset : offset + BLOCK_WEIGHTS]
                yield _serialize_block(offset, block_sums.real, block_sums.imag)

        return map_batches(df, accumulate_gradients, _BLOCK)

    def stepped(
        self,
        gradient_blocks: DataFrame,
        prior: float,
        step_sizes: Sequence[float],
        store: Callable[[DataFrame], DataFrame],
    ) -> "WeightTable":
        """Apply one update step and return the new table, persisted with `store`.

        Each weight changes by `gradient / (prior + past curvature + new curvature / step size)`.
        `step_sizes` is indexed along the third-to-last axis.
        """
        table_size = math.prod(self.shape[-2:])

        def update_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state, sums = np.zeros((2, 2, BLOCK_WEIGHTS))
            for row in (row for batch in batches for row in batch.to_pylist()):
                for total, field in zip(
                    state if row["is_fitted"] else sums, _FIELDS[2:]
                ):
                    total += _deserialize_field(row, field)
            (weights, past_curvatures), (gradients, curvatures) = state, sums
            table_ids = (row["block"] + np.arange(BLOCK_WEIGHTS)) // table_size
            bounds = (
                prior
                + past_curvatures
                + curvatures / np.take(step_sizes, table_ids, mode="wrap")
            )
            yield _serialize_block(
                row["block"], weights + gradients / bounds, past_curvatures + curvatures
            )

        num_partitions = math.ceil(
            math.prod(self.shape) / BLOCK_WEIGHTS / BLOCKS_PER_TASK
        )
        weight_blocks = self.blocks.withColumn("is_fitted", F.lit(True))
        combined = weight_blocks.unionByName(
            gradient_blocks, allowMissingColumns=True
        ).repartition(num_partitions, "block")
        return replace(
            self,
            blocks=store(combined.groupBy("block").applyInArrow(update_block, _BLOCK)),
        )
