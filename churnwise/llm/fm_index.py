"""An FM-index over a sequence of symbols: searches many phrases at once and says where they occur.

The index keeps the last column of the sorted suffixes in a wavelet matrix.  Backward
search narrows a range of suffixes word by word, from a phrase's last word to its first,
with two rank queries each.  Where a suffix begins is kept for a sample of them; the
others step back through the text until they meet one.
"""

from __future__ import annotations

import numpy as np


class RankedBits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletMatrix:
    """A sequence of symbols, one ranked bit vector for each of their bits."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        for place in range(max(kinds - 1, 1).bit_length() - 1, -1, -1):
            bit = (symbols >> place) & 1 == 1
            self.levels.append((place, RankedBits(bit), int(len(bit) - bit.sum())))
            symbols = np.r_[symbols[~bit], symbols[bit]]
        self.start = self._follow(np.arange(kinds), np.zeros(kinds, np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for place, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> place) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._follow(symbol, at) - self.start[symbol]

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and how often it occurs before."""
        symbol = np.zeros(len(at), np.int64)
        for place, bits, zeros in self.levels:
            one, ones = bits[at], bits.ones(at)
            symbol |= one.astype(np.int64) << place
            at = np.where(one, zeros + ones, at - ones)
        return symbol, at - self.start[symbol]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order, by prefix doubling.

    Every 0 ends a stretch and differs from all others, the earlier being the smaller,
    so comparisons never run over it.  The sequence must end with one.
    """
    n, ends = len(symbols), symbols == 0
    rank, alive, step = np.zeros(n, np.int64), np.arange(n), 0
    key = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + n)
    while len(alive):
        order = np.argsort(key)
        alive, key = alive[order], key[order]
        old = rank[alive]
        place = np.arange(len(alive))
        first = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        new = np.r_[True, key[1:] != key[:-1]]
        rank[alive] = old + np.maximum.accumulate(np.where(new, place, 0)) - first
        alive = alive[~(new & np.r_[new[1:], True])]  # those still equal to a neighbour
        step = max(2 * step, 1)
        key = rank[alive] * n + rank[np.minimum(alive + step, n - 1)]
    starts = np.empty(n, np.int64)
    starts[rank] = np.arange(n)
    return starts


class FmIndex:
    """Index of stretches of symbols 1 .. ``kinds`` - 1, each closed by a 0."""

    def __init__(self, symbols: np.ndarray, kinds: int, sample: int = 8):
        starts = suffix_array(symbols)
        self.size, self.last = len(symbols), WaveletMatrix(symbols[starts - 1], kinds)
        self.first = np.r_[0, np.cumsum(np.bincount(symbols, minlength=kinds))]
        head = np.r_[True, symbols[:-1] == 0]  # no step back leads over a stretch's start
        kept = (head | (np.arange(len(symbols)) % sample == 0))[starts]
        self.kept, self.kept_starts = RankedBits(kept), starts[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase: a row of symbols, shorter ones filled up with 0 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        open_, place = np.arange(len(phrases)), phrases.shape[1] - 1
        while place >= 0 and len(open_):
            open_ = open_[phrases[open_, place] > 0]
            symbol = phrases[open_, place]
            low[open_] = self.first[symbol] + self.last.rank(symbol, low[open_])
            high[open_] = self.first[symbol] + self.last.rank(symbol, high[open_])
            open_ = open_[low[open_] < high[open_]]
            place -= 1
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start."""
        starts, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            known = self.kept[rows]
            starts[open_[known]] = self.kept_starts[self.kept.ones(rows[known])] + steps
            open_, rows = open_[~known], rows[~known]
            symbol, rank = self.last.symbol_and_rank(rows)
            rows, steps = self.first[symbol] + rank, steps + 1
        return starts
