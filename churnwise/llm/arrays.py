"""Numpy views of text columns: bytes, words and hashes of word windows.

Texts arrive in Arrow batches, whose string columns are one byte buffer with
offsets.  These helpers work on that buffer in chunks of whole texts, so that
temporary arrays stay small whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
ODD_A, ODD_B, ODD_C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * ODD_B
    h = (h ^ (h >> np.uint64(27))) * ODD_C
    return h ^ (h >> np.uint64(31))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of whole texts: first row, their bytes, and each text's bounds in these bytes.

    A null text has no bytes.  A chunk holds at most ``limit`` bytes or one text.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; a word never runs over a text's end.

    ``between`` marks the bytes that are no part of words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~between[data]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    first = bounds[:-1][bounds[:-1] < len(data)]
    starts[first] = inside[first]
    ends = inside[:-1] & ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((int(ODD_A), pow(int(ODD_A), -1, 2**64))):
            with np.errstate(over="ignore"):
                _powers[k] = np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)
    return _powers


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from differences of one running sum."""
    up, down = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hashed_words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = IS_SPACE,
                 limit: int = CHUNK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word.

    Works in pieces of about ``limit`` bytes, cut between words, so a very long text
    needs no large temporary arrays.
    """
    found, at = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
    while at < len(data):
        end = min(at + limit, len(data))
        while end < len(data) and not between[data[end]]:
            gap = np.flatnonzero(between[data[end:end + limit]])
            end = end + int(gap[0]) if len(gap) else min(end + limit, len(data))
        piece = data[at:end]
        starts, ends, text = word_spans(piece, np.clip(bounds - at, 0, end - at), between)
        found.append((word_hashes(piece, starts, ends), text))
        at = end
    return np.concatenate([h for h, _ in found]), np.concatenate([t for _, t in found])


def window_hashes(words: np.ndarray, text: np.ndarray, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the number of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(text[:n] == text[size - 1:])
    h = np.full(n, (seed * 2 + 1) * 0x632BE59BD9B4E019 % 2**64, np.uint64)
    for k in range(size):
        h = (h ^ words[k:k + n]) * ODD_A
        h ^= h >> np.uint64(32)
    return mix(h)[at], at
