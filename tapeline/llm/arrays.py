"""Shared executor-side NumPy helpers for runs, ragged arrays and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal integers."""
    for start, end in pairwise(find_run_boundaries(values).tolist()):
        yield int(values[start]), slice(start, end)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_tuples(fields: Iterable[np.ndarray]) -> np.ndarray:
    """Return an unsigned 64-bit hash per tuple, given parallel arrays of 64-bit fields."""
    hashes = np.uint64(0)
    for field in fields:
        hashes = hashes ^ field.view(np.uint64)
        hashes += _GOLDEN_RATIO_64
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            hashes ^= hashes >> shift
            hashes *= multiplier
        hashes ^= hashes >> 31
    return hashes


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return all sliding windows of ``width`` values as parallel arrays, one per window offset."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[offset : offset + num_windows] for offset in range(width)]
