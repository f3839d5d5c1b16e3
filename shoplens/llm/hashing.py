"""Vectorised 64-bit hashing."""

from __future__ import annotations

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can decide."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number (zeros follow the text)."""
    out = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] | (out[step:] << np.uint64(8 * step))
    return out[: len(text)]


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values in each range, from one running sum. Values must be hashes themselves."""
    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.r_[np.uint64(1), np.full(len(values), base, np.uint64)])

    sums = np.r_[np.uint64(0), np.cumsum(values * powers(_BASE)[:-1])]
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE)[starts] + (ends - starts).astype(np.uint64))
