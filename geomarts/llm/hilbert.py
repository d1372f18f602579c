"""Locality-preserving Hilbert curve keys: points close on the curve are also close in space."""

import numpy as np

KEY_BITS = 63


def hilbert_keys(points: np.ndarray, bits: int | None = None) -> np.ndarray:
    """Return the Hilbert index of each point's grid cell, clipping points to the unit cube.

    Each axis has `bits` bits of resolution, by default as many as fit in a signed 64-bit key. Uses
    the transposed Gray code from Skilling, "Programming the Hilbert curve" (2004).
    """
    bits = bits or min(KEY_BITS // points.shape[1], 31)
    axes = np.clip(points.T * 2.0**bits, 0, 2**bits - 1).astype(np.int64, order="C")
    levels = range(bits - 1, -1, -1)

    # From the coarsest level down, rotate and reflect the lower bits into the parent cell's frame.
    for level in levels[:-1]:
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = -((axis >> level) & 1) & low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    keys = np.zeros(len(points), np.int64)
    for level in levels:
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
