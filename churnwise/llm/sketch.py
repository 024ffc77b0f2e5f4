"""A count-min sketch of hashes that tells which of them may occur more than once.

Every task sketches its own rows; the partial sketches travel as sparse slices,
are merged slice by slice on the executors, and come back as bit maps of fixed
size.  The estimate is never too low: a hash that occurs twice is always reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.arrays import mix

SLICE_BITS = 20
FLUSH = 4_000_000
Hashes = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(hashes + np.uint64(row * 0x51_7C_C1_B7_27_22_0A_95 % 2**64)) >> np.uint64(64 - bits)


def _pack(cells: np.ndarray) -> bytes:
    """Ascending cells as compressed differences, byte planes apart."""
    gaps = np.diff(cells, prepend=0).astype("<u4")
    return pa.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 4, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel())


def _partial(parts: list[np.ndarray], bits: int, depth: int) -> Iterator[pa.RecordBatch]:
    hashes, per_slice = np.concatenate(parts), min(bits, SLICE_BITS)
    for row in range(depth):
        cells = np.sort(_cells(hashes, row, bits))
        cells = cells[np.r_[True, True, cells[2:] != cells[:-2]][:len(cells)]]  # two of a cell say enough
        of = cells >> np.uint64(per_slice)
        edges = np.flatnonzero(np.r_[True, of[1:] != of[:-1], True])
        rows = [((row << (bits - per_slice)) + int(of[a]), int(b - a), _pack(cells[a:b] & np.uint64(2**per_slice - 1)))
                for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary()))], ["slice", "n", "cells"])


def repeated_filter(df: DataFrame, hashes: Hashes, bits: int, depth: int = 2):
    """Broadcast of the merged sketch: ``depth`` bit maps of 2**``bits`` bits.

    Its size depends on these two parameters only.  When more hashes are sketched
    than the maps can tell apart, more of them are reported; none is missed.
    """
    per_slice = min(bits, SLICE_BITS)

    def sketch(batches):
        parts, held = [], 0
        for h in hashes(batches):
            parts.append(h)
            held += len(h)
            if held >= FLUSH:
                yield from _partial(parts, bits, depth)
                parts, held = [], 0
        if held:
            yield from _partial(parts, bits, depth)

    def merge(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                cells = _unpack(data, n)
                seen = counts.setdefault(at, np.zeros(2**per_slice, np.uint8))
                twice = cells[1:][cells[1:] == cells[:-1]]
                seen[cells] = np.minimum(seen[cells] + 1, 2)
                seen[twice] = 2
        for at, seen in counts.items():
            bitmap = np.packbits(seen > 1, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([at], pa.int32()), pa.array([pa.compress(bitmap, "zstd", asbytes=True)], pa.binary())],
                ["slice", "bitmap"])

    merged = (df.mapInArrow(sketch, "slice int, n int, cells binary").repartition(F.col("slice"))
              .mapInArrow(merge, "slice int, bitmap binary"))
    rows = {r["slice"]: bytes(r["bitmap"]) for r in merged.collect()}  # fixed size, see above
    return df.sparkSession.sparkContext.broadcast((bits, depth, per_slice, rows))


class MaybeRepeated:
    """The merged sketch, opened in a task."""

    def __init__(self, filter_value: tuple[int, int, int, dict[int, bytes]]):
        self.bits, self.depth, per_slice, rows = filter_value
        size = max(2**per_slice // 8, 1)
        self.maps = np.zeros((self.depth, max(2**self.bits // 8, 1)), np.uint8)
        flat = self.maps.reshape(-1)
        for at, data in rows.items():
            flat[at * size:(at + 1) * size] = np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for row in range(self.depth):
            cells = _cells(hashes, row, self.bits)
            found &= (self.maps[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def bits_for(entries: int, most: int = 29) -> int:
    """Width, as a power of two, that keeps chance collisions rare, within a fixed bound."""
    return int(min(max(entries * 4, 2**12).bit_length(), most))
