"""Vectorized rolling hashes over text."""

import numpy as np

# Odd multipliers with well-distributed bits: the golden ratio and the two SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window, indexed by start offset."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes += values[offset : offset + num_windows]
        hashes *= GOLDEN_RATIO_64
    return hashes
