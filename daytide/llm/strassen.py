"""Exact multiplication of integer matrix tiles by Strassen's algorithm: seven half-size products instead of eight."""

from __future__ import annotations

import numpy as np

LEAF_SIZE = 32


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right.T`` for two int64 tiles, zero-padding the narrower one.

    Tiles are halved until their smallest dimension is at most ``leaf_size``. Overflow in intermediate
    sums is harmless: every result that fits in 64 bits is exact.
    """
    dims = len(left), len(right), max(left.shape[1], right.shape[1])
    depth = (max(min(dims) - 1, 0) // leaf_size).bit_length()
    n_left, n_right, width = (-(-dim >> depth) << depth for dim in dims)
    product = _multiply(
        _pad_tile(left, n_left, width), _pad_tile(right, n_right, width), depth
    )
    return product[: len(left), : len(right)]


def _pad_tile(tile: np.ndarray, n_rows: int, width: int) -> np.ndarray:
    return np.pad(tile, ((0, n_rows - len(tile)), (0, width - tile.shape[1])))


def _split_quadrants(tile: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row, mid_col = (dim // 2 for dim in tile.shape)
    return (
        tile[:mid_row, :mid_col],
        tile[:mid_row, mid_col:],
        tile[mid_row:, :mid_col],
        tile[mid_row:, mid_col:],
    )


def _multiply(left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    if not depth:
        return left @ right.T

    def multiply_blocks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _multiply(a, b, depth - 1)

    # The right tile is stored transposed, so its off-diagonal quadrants are swapped.
    (a11, a12, a21, a22), (b11, b21, b12, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = multiply_blocks(a11 + a22, b11 + b22)
    m2 = multiply_blocks(a21 + a22, b11)
    m3 = multiply_blocks(a11, b12 - b22)
    m4 = multiply_blocks(a22, b21 - b11)
    m5 = multiply_blocks(a11 + a12, b22)
    m6 = multiply_blocks(a21 - a11, b11 + b12)
    m7 = multiply_blocks(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
