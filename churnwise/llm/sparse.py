"""Sparse matrices of whole numbers in compressed rows, and their product."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _spread(sizes: np.ndarray) -> np.ndarray:
    """0 .. size - 1 for each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass
class Csr:
    """Row r holds ``columns`` and ``values`` from ``starts[r]`` to ``starts[r + 1]``, by ascending column."""
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Csr:
        """From single entries in any order; those in the same place add up."""
        place = rows * width + columns
        if (place[1:] < place[:-1]).any():
            order = np.argsort(place)
            place, values = place[order], values[order]
        new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][:len(place)])
        rows, columns = np.divmod(place[new], width)
        total = np.add.reduceat(values, new) if len(new) else values
        return cls(np.searchsorted(rows, np.arange(height + 1)), columns, total, width)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Csr:
        return Csr.of(self.columns, self.rows, self.values, self.width, len(self.starts) - 1)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries of these rows, in turn: place in ``rows``, column, value."""
        sizes = np.diff(self.starts)[rows]
        at = np.repeat(self.starts[rows], sizes) + _spread(sizes)
        return np.repeat(np.arange(len(rows)), sizes), self.columns[at], self.values[at]

    def __add__(self, other: Csr) -> Csr:
        """The other's rows below these."""
        return Csr(np.r_[self.starts, self.starts[-1] + other.starts[1:]], np.r_[self.columns, other.columns],
                   np.r_[self.values, other.values], self.width)

    def __matmul__(self, other: Csr) -> Csr:
        """Row by row: each entry (r, k) adds its multiple of the other's row k to row r."""
        entry, columns, values = other.take(self.columns)
        return Csr.of(self.rows[entry], columns, self.values[entry] * values, len(self.starts) - 1, other.width)
