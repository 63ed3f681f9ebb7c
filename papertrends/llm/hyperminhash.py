"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", TKDE 2022).

The high bits of a hash select a register. Each register encodes its minimum hash in 16 bits: the
number of leading zeros plus one, and the mantissa bits after the leading 1. An empty register is 0.
"""

import numpy as np

from papertrends.llm.batches import Ragged
from papertrends.llm.words import mix64

INDEX_BITS = 8
MANTISSA_BITS = 10
REGISTERS = 1 << INDEX_BITS
MAX_MISS_RATE = 1e-5
DEVIATIONS = 5

# The paper's asymptotic collision rate per register, before dividing by 2 ** MANTISSA_BITS.
_COLLISION_CONSTANT = 0.169919487159739


def sketch(hash_sets: Ragged) -> np.ndarray:
    """Build one row of registers per hash set. Each set must be sorted in ascending order."""
    flat_indices = hash_sets.rows * REGISTERS + (
        hash_sets.values >> (64 - INDEX_BITS)
    ).astype(np.int64)
    min_positions = np.flatnonzero(np.diff(flat_indices, prepend=-1))
    exact_bits = (hash_sets.values[min_positions] << INDEX_BITS >> 11) | 1
    fractions, exponents = np.frexp(exact_bits / 2.0**53)
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(hash_sets), REGISTERS), np.uint16)
    registers.flat[flat_indices[min_positions]] = (
        1 - exponents
    ) << MANTISSA_BITS | mantissas
    return registers


def choose_band_width(min_similarity: float) -> int:
    """Return the widest LSH band that meets `MAX_MISS_RATE` at the threshold, or 1 if none does."""
    widths = range(1, REGISTERS + 1)
    valid_widths = (
        w
        for w in widths
        if (1 - min_similarity**w) ** (REGISTERS // w) <= MAX_MISS_RATE
    )
    return max(valid_widths, default=1)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty register from the first non-empty one in its own fixed random probe order."""
    probe_orders = np.argsort(mix64(np.arange(REGISTERS**2)).reshape(REGISTERS, -1))
    probe_ranks = np.argsort(probe_orders).T.astype(np.uint8, order="C")
    min_ranks = [
        probe_ranks[row != 0].min(axis=0, initial=REGISTERS - 1) for row in registers
    ]
    fill_values = np.take_along_axis(
        registers, probe_orders[np.arange(REGISTERS), min_ranks], axis=1
    )
    return np.where(registers != 0, registers, fill_values)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of `band_width` registers into an LSH key.

    Sketches are densified first so that short texts don't collide on empty registers.
    """
    num_bands = REGISTERS // band_width
    keys = mix64(np.arange(1, num_bands + 1))
    for band_column in np.split(
        _densify(registers)[:, : num_bands * band_width], band_width, axis=1
    ):
        keys = mix64(keys + band_column)
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray, candidates: np.ndarray, size_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between a query sketch and each candidate sketch.

    Returns the estimates and the number of registers each is based on. Estimates are corrected for
    the collisions expected from the registers' limited precision.
    """
    is_non_empty = query != 0
    match_counts = ((candidates == query) & is_non_empty).sum(axis=1)
    union_counts = ((candidates | query) != 0).sum(axis=1)
    overlap_counts = ((candidates != 0) & is_non_empty).sum(axis=1)
    collision_rate = (
        _COLLISION_CONSTANT
        / (1 << MANTISSA_BITS)
        * 4
        * size_ratios
        / (1 + size_ratios) ** 2
    )
    return (match_counts - overlap_counts * collision_rate) / union_counts, union_counts


def may_reach_threshold(
    estimates: np.ndarray, register_counts: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return a mask of the estimates that are above the threshold or within the margin of error."""
    std_error = np.sqrt(min_similarity * (1 - min_similarity) / register_counts)
    return estimates + 1 / register_counts >= min_similarity - DEVIATIONS * std_error
