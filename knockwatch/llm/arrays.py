"""NumPy helpers for ragged arrays: many short sequences stored contiguously in one flat array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The 64-bit golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        non_empty_rows = np.flatnonzero(self.sizes())
        sums = np.zeros(len(self.bounds) - 1, self.values.dtype)
        sums[non_empty_rows] = np.add.reduceat(self.values, self.bounds[non_empty_rows])
        return sums

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


class KeyIndex:
    """A static hash index over distinct 64-bit keys, with vectorised lookups in constant time per key."""

    def __init__(self, keys: np.ndarray) -> None:
        hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(hashes)
        bucket_bits = max(len(keys).bit_length() + 1, 14)
        self._shift = 64 - bucket_bits
        self._sorted = np.append(hashes[order], ~np.uint64(0))
        self._places = np.append(order, -1).astype(np.int32)
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=1 << bucket_bits
        )
        self._first = sizes_to_bounds(bucket_sizes).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the indexed array, or -1 if it is not found."""
        hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
        positions = self._first.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        probed_hashes = self._sorted.take(positions)
        pending = np.flatnonzero(probed_hashes < hashes)
        while pending.size:
            positions[pending] += 1
            probed_hashes[pending] = self._sorted.take(positions[pending])
            pending = pending[probed_hashes[pending] < hashes[pending]]
        return np.where(
            probed_hashes == hashes, self._places.take(positions), np.int64(-1)
        )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Build a ragged array with one ``range(start, start + size)`` per row."""
    bounds = sizes_to_bounds(sizes)
    return Ragged(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes), bounds
    )


def window_starts(bounds: np.ndarray, window_size: int) -> Ragged:
    """Return the start offset of every sliding window of ``window_size`` values that fits within a row."""
    return ranges(bounds[:-1], np.maximum(np.diff(bounds) - window_size + 1, 0))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all columns are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values
