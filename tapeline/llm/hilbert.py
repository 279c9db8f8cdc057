"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert key of each grid cell, given as a column of coordinates below ``2**bits``.

    Cells with consecutive keys are adjacent. The number of axes times ``bits`` must be at most 63.
    """
    axes = cells.astype(np.int64)
    # From the coarsest level down, rotate and reflect the lower bits into their sub-cube's frame.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_upper)
            axes[0] ^= swap_mask | low_mask * is_upper
            axis ^= swap_mask
    # Interleave the bits level by level and decode the resulting Gray code.
    keys = np.zeros(axes.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
