"""Whiten embeddings: leading components, uncorrelated and of unit variance.

Vectors are put on a grid first, so that sums are whole numbers and exact.  Each distinct
vector counts once, however many rows repeat it.  Tasks gather the moments of their vectors
around their own mean; these are merged pairwise, so nothing cancels and one pass is enough.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.spectrum import leading_components
from churnwise.llm.tables import read_embeddings

GRID, COMPONENTS = 256, 4


@dataclass
class Moments:
    """Number of vectors, exact sums per dimension, and sums of products around the mean."""
    n: int
    sums: np.ndarray  # whole numbers of any size
    products: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return (self.sums / self.n).astype(float)

    def __add__(self, other: Moments) -> Moments:
        apart, n = self.mean - other.mean, self.n + other.n
        return Moments(n, self.sums + other.sums,
                       self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n))


def _moments_of(x: np.ndarray) -> Moments:
    sums = (x >> 32).sum(axis=0).astype(object) * 2**32 + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
    around = x - (sums / len(x)).astype(float)
    return Moments(len(x), sums, around.T @ around)


def _on_grid(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and grid values of the usable vectors, for each length that occurs."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    values = np.floor(pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False) * GRID)
    starts = np.cumsum(sizes) - sizes
    bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes), ~(np.abs(values) < 2.0**62), len(sizes)) > 0
    usable = ~bad & vectors.is_valid().to_numpy(zero_copy_only=False) & (sizes > 0)
    found = []
    for size in np.unique(sizes[usable]):
        rows = np.flatnonzero(usable & (sizes == size))
        found.append((rows, values[starts[rows, None] + np.arange(size)].astype(np.int64)))
    return found


def _moments(embeddings: DataFrame) -> Moments | None:
    """Moments of the distinct vectors of the most frequent length."""
    def on_grid(batches):
        for batch in batches:
            for _, x in _on_grid(batch.column("vector")):
                yield pa.RecordBatch.from_arrays([pa.array(map(bytes, x), pa.binary())], ["x"])

    def emit(held: dict[int, Moments]):
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((m.n, m.sums, m.products)) for m in held.values()], pa.binary())], ["moments"])

    def gather(batches):
        held: dict[int, Moments] = {}
        for batch in batches:
            sizes = pc.binary_length(batch.column("x")).to_numpy()
            for size in np.unique(sizes):
                rows = batch.column("x").filter(pa.array(sizes == size)).to_pylist()
                m = _moments_of(np.frombuffer(b"".join(rows), np.int64).reshape(-1, size // 8))
                held[size] = held[size] + m if size in held else m
        yield from emit(held)

    def merge(batches):
        held: dict[int, Moments] = {}
        for batch in batches:
            for m in (Moments(*pickle.loads(x)) for x in batch.column("moments").to_pylist()):
                held[len(m.sums)] = held[len(m.sums)] + m if len(m.sums) in held else m
        yield from emit(held)

    parts = embeddings.mapInArrow(on_grid, "x binary").distinct().mapInArrow(gather, "moments binary")
    for tasks in (32, 1):  # a few tasks merge most, so that no task meets all parts
        parts = parts.repartition(tasks).mapInArrow(merge, "moments binary")
    found = [Moments(*pickle.loads(r["moments"])) for r in parts.collect()]  # one for each length of vectors
    return max(found, key=lambda m: (m.n, len(m.sums)), default=None)


def _exact_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Row sums of products of whole numbers, in 64 bits where these are certain to suffice."""
    if int(np.abs(x).max(initial=0)) * max(map(abs, y.ravel().tolist()), default=0) * x.shape[1] < 2**63:
        return (x * y.astype(np.int64)).sum(axis=1).astype(object)
    return (x.astype(object) * y.astype(object)).sum(axis=1)


def whiten(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the leading components of all distinct vectors, scaled to unit variance.

    Entries are rounded down to multiples of 1 / GRID and counted in these steps.  Returns a row
    for each usable vector and component: vec_id, component (from 1, by falling variance), n
    (distinct vectors), deviation (exact sum of squares of n * vector - sums, decimal(38, 0), null
    beyond it), whitened, explained (share of the variance) and identity_error (the largest
    entry by which the covariance of the whitened vectors differs from the identity).

    Null vectors, those with a null or non-finite entry (or one beyond 2**62 steps), and those of
    another length than most have no place in the space and are left out; so are empty ones.
    Repeated rows and ids get a result each.  There are fewer components where the vectors vary in fewer
    directions; a table without two different vectors gives an empty result.
    """
    rows = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    moments = _moments(rows.select("vector"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    if moments is None:
        return rows.sparkSession.createDataFrame([], f"vec_id {kind}, component int, n long, deviation decimal(38,0), "
                                                     "whitened double, explained double, identity_error double")
    covariance = moments.products / moments.n
    values, vectors = leading_components(covariance, components)
    scaled = vectors / np.sqrt(values)[:, None]
    error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0))
    n, sums, mean = moments.n, moments.sums, moments.mean

    def project(batches):
        for batch in batches:
            for at, x in _on_grid(batch.column("vector")):
                if x.shape[1] != len(sums):
                    continue
                squares, with_sums = _exact_dot(x, x), _exact_dot(x, sums[None])
                deviation = n * n * squares - 2 * n * with_sums + int((sums * sums).sum())
                text = pa.array([str(d) if d < 10**38 else None for d in deviation.tolist()], pa.string())
                whitened = (x - mean) @ scaled.T
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(scaled)), pa.array(whitened.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(at)), text.cast(pa.decimal128(38, 0)), lists],
                                                 ["vec_id", "deviation", "whitened"])

    shares = F.array(*(F.lit(float(v)) for v in values / covariance.trace())).cast("array<double>")
    return (rows.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading whitened components of every embedding.

    ``deviation`` is null where it exceeds a long; ``exact_deviation`` has it then.
    """
    found = whiten(read_embeddings(spark, data_dir))
    return found.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                        "explained", "identity_error", F.col("deviation").alias("exact_deviation"))
