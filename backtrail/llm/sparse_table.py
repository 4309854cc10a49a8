"""Sparse table for constant-time range minimum queries (RMQ) and binary searches built on them."""

import numpy as np


class SparseTable:
    """Row k stores the minimum of the 2^k values starting at each index, truncated at the array end."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._rows = np.tile(values, (max(self._size.bit_length(), 1), 1))
        for level, (prev_row, row) in enumerate(zip(self._rows, self._rows[1:])):
            row[:] = prev_row
            np.minimum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=row[: -(1 << level)],
            )

    def minima(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range `[first, last]`."""
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(
            self._rows[level, first], self._rows[level, last + 1 - (1 << level)]
        )

    def run_starts(self, end: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the start of the longest run of values >= `threshold` up to each exclusive `end`."""
        for level in reversed(range(len(self._rows))):
            candidate = end - (1 << level)
            can_extend = (candidate >= 0) & (
                self._rows[level].take(candidate, mode="clip") >= threshold
            )
            end = np.where(can_extend, candidate, end)
        return end

    def run_ends(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the exclusive end of the longest run of values >= `threshold` from each `start`."""
        for level in reversed(range(len(self._rows))):
            candidate = start + (1 << level)
            can_extend = (candidate <= self._size) & (
                self._rows[level].take(start, mode="clip") >= threshold
            )
            start = np.where(can_extend, candidate, start)
        return start
