"""Process rows in bounded blocks, sending each block the lookup rows it needs only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS_PER_TASK = 2


def repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition by `block`, scaling the partition count with `num_blocks` to avoid spills."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # With few blocks, use extra partitions so that several blocks rarely hash to the same one.
    return df.repartition(
        max(num_blocks // BLOCKS_PER_TASK, min(num_blocks**2, 4 * parallelism)), "block"
    )


def per_block(
    df: DataFrame,
    lookup_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `block` and apply `func` to each pair of groups."""
    # Re-alias the columns to avoid ambiguous references when both sides derive from one DataFrame.
    lookup_df = lookup_df.toDF(*lookup_df.columns)
    return (
        df.groupBy("block")
        .cogroup(lookup_df.groupBy("block"))
        .applyInArrow(func, schema)
    )


def flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the offsets of the list boundaries."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), np.append(
        0, np.cumsum(lengths, dtype=int)
    )


def elements(
    offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each selected element's index into `list_indices` and into the flattened values."""
    lengths = offsets[list_indices + 1] - offsets[list_indices]
    parent_indices = np.repeat(np.arange(len(list_indices)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices))
        + (offsets[list_indices + 1] - np.cumsum(lengths))[parent_indices],
    )


def top_k_indices(groups: np.ndarray, *sort_keys: np.ndarray, k: int = 1) -> np.ndarray:
    """Return the indices of each group's first k rows, stably sorted by group and `sort_keys`."""
    sorted_indices = np.lexsort((*sort_keys[::-1], groups))
    sorted_groups = groups[sorted_indices]
    in_top_k = np.ones(len(sorted_indices), bool)
    in_top_k[k:] = sorted_groups[k:] != sorted_groups[:-k]
    return sorted_indices[in_top_k]
