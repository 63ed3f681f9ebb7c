"""Exact integer matrix multiplication (Strassen, "Gaussian elimination is not optimal", 1969).

Uses seven half-size products instead of eight. This would lose precision with floats, but is exact
in int64: intermediate sums may overflow and wrap, yet every result entry that fits is correct.
"""

import numpy as np

LEAF_SIZE = 16


def zero_pad(matrix: np.ndarray, num_rows: int, num_cols: int) -> np.ndarray:
    """Pad the bottom and right of a matrix with zeros to the given shape."""
    if matrix.shape == (num_rows, num_cols):
        return matrix
    padded = np.zeros((num_rows, num_cols), matrix.dtype)
    padded[: matrix.shape[0], : matrix.shape[1]] = matrix
    return padded


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row, mid_col = ((dim + 1) // 2 for dim in matrix.shape)
    padded = zero_pad(matrix, 2 * mid_row, 2 * mid_col)
    top, bottom = padded[:mid_row], padded[mid_row:]
    return top[:, :mid_col], top[:, mid_col:], bottom[:, :mid_col], bottom[:, mid_col:]


def strassen_multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute `left @ right`, halving all three dimensions until one is at most `leaf_size`."""
    if min(*left.shape, right.shape[1]) <= leaf_size:
        return np.einsum("ij,jk->ik", left, right)
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b12, b21, b22 = _split_quadrants(right)
    m1 = strassen_multiply(a11 + a22, b11 + b22, leaf_size)
    m2 = strassen_multiply(a21 + a22, b11, leaf_size)
    m3 = strassen_multiply(a11, b12 - b22, leaf_size)
    m4 = strassen_multiply(a22, b21 - b11, leaf_size)
    m5 = strassen_multiply(a11 + a12, b22, leaf_size)
    m6 = strassen_multiply(a21 - a11, b11 + b12, leaf_size)
    m7 = strassen_multiply(a12 - a22, b21 + b22, leaf_size)
    padded_product = np.block(
        [[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]]
    )
    return padded_product[: len(left), : right.shape[1]]
