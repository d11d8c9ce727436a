"""Hilbert curve indexing (Skilling, "Programming the Hilbert Curve", 2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below ``2**bits``.

    Cells with consecutive indices are adjacent. Dimensions times ``bits`` must be below 64.
    """
    axes = coords.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    # From the coarsest level down, undo the reflections and axis swaps of each sub-cube.
    for level in levels:
        for axis in axes:
            is_bit_set = axis & level > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)
            axis ^= swap_mask
    gray = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            gray = (gray << 1) | ((axis >> bit) & 1)
    for shift in (32, 16, 8, 4, 2, 1):
        gray ^= gray >> shift
    return gray
