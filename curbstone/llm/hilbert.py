"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of `cells`, using `bits` bits per coordinate.

    Cells with consecutive keys are adjacent. The coordinates must total at most 63 bits.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            should_invert = axis >> bit & 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask

    gray_code = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            gray_code = gray_code << 1 | axis >> bit & 1
    keys = gray_code
    for shift in (1, 2, 4, 8, 16, 32):
        keys = keys ^ keys >> shift
    return keys
