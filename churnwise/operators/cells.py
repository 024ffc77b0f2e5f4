"""Silhouette with a certified error bound, for catalogues too large for all pairs.

Points are summarised per cluster in the cells of a quadtree: count, mean and variance.
With d the distance from a point to a cell's mean and v the cell's variance, the mean
distance to the cell's points lies between d and sqrt(d^2 + v).  Far cells are used
whole; near ones are opened until that interval is narrow.  Each point then has an
interval for its silhouette, and their mean is the result with its bound.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_DEPTH, LAST_DEPTH = 6, 9  # cells per side: 2 ** depth, so at most 2 ** 18 per cluster reach the driver
TILE_DEPTH = 5
ROWS_AT_ONCE = 256


@dataclass
class Level:
    """Cells of one size: cluster number, count, mean, variance, and where their children lie one level down."""
    cluster: np.ndarray
    n: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_levels(cells: pd.DataFrame) -> list[Level]:
    """All levels of the tree, coarsest first, from its finest cells (cluster, gx, gy, n, x, y, v)."""
    place = cells[["cluster", "gx", "gy"]].to_numpy(np.int64)
    n, mean, variance = cells["n"].to_numpy(float), cells[["x", "y"]].to_numpy(float), cells["v"].to_numpy(float)
    first = last = np.zeros(len(cells), np.int64)
    levels = []
    while True:
        above, parent = np.unique(place // [1, 2, 2], axis=0, return_inverse=True)
        parent = parent.ravel()
        order = np.argsort(parent, kind="stable")
        levels.append(Level(place[order, 0], n[order], mean[order], variance[order], first[order], last[order]))
        if not place[:, 1:].any():
            return levels[::-1]
        total = np.bincount(parent, n)
        middle = np.stack([np.bincount(parent, n * m) / total for m in mean.T], 1)
        variance = np.bincount(parent, n * (variance + ((mean - middle[parent]) ** 2).sum(1))) / total
        last = np.cumsum(np.bincount(parent))
        place, n, mean, first = above, total, middle, np.r_[0, last[:-1]]


def cells_for(levels: list[Level], low: np.ndarray, high: np.ndarray, width: float) -> tuple[np.ndarray, ...]:
    """Cells that serve every point between the corners ``low`` and ``high``: cluster, count, mean, variance.

    A cell is opened while its interval is wider than ``width`` for the nearest such point.
    """
    chosen, at = [], np.arange(len(levels[0].n))
    for level in levels:
        mean, variance = level.mean[at], level.variance[at]
        near = np.hypot(*np.maximum(0, np.maximum(low - mean, mean - high)).T)
        is_open = (np.sqrt(near**2 + variance) - near > width) & (level.last[at] > level.first[at])
        keep, opened = at[~is_open], at[is_open]
        chosen.append((level.cluster[keep], level.n[keep], level.mean[keep], level.variance[keep]))
        sizes = level.last[opened] - level.first[opened]
        at = np.repeat(level.first[opened] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return tuple(np.concatenate(part) for part in zip(*chosen))


def silhouette_interval(points: np.ndarray, own: np.ndarray, cells: tuple[np.ndarray, ...], sizes: np.ndarray) -> np.ndarray:
    """Least and greatest silhouette of each point (n x 2), given its cluster number and the cluster sizes."""
    cluster, n, mean, variance = cells
    least = np.hypot(points[:, :1] - mean[:, 0], points[:, 1:] - mean[:, 1])
    in_cluster = np.eye(len(sizes))[cluster] * n[:, None]
    row = np.arange(len(points))
    bounds = []
    for distance in (least, np.sqrt(least**2 + variance)):
        total = distance @ in_cluster
        others = total / sizes
        others[row, own] = np.inf
        bounds.append((total[row, own] / np.maximum(sizes[own] - 1, 1), others.min(1)))
    (a_least, b_least), (a_most, b_most) = bounds

    def score(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        top = np.maximum(a, b)
        return np.where((top > 0) & (sizes[own] > 1), (b - a) / np.where(top > 0, top, 1), 0.0)

    return np.stack([score(a_most, b_least), score(a_least, b_most)], 1)


def _mean_interval(placed: DataFrame, depth: int, numbers: dict[int, int], width: float) -> tuple[float, float]:
    """Mean of the least and of the greatest silhouettes, from cells of one depth."""
    grid = [F.least(F.floor(F.col(c) * 2**depth), F.lit(2**depth - 1)).alias(g) for c, g in (("u", "gx"), ("w", "gy"))]
    cells = (placed.groupBy("cluster", *grid)
             .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"), (F.var_pop("x") + F.var_pop("y")).alias("v"))
             .toPandas())
    cells["cluster"] = cells["cluster"].map(numbers)
    sizes = np.bincount(cells["cluster"], cells["n"])
    shared = placed.sparkSession.sparkContext.broadcast(build_levels(cells))

    def run(batches):
        for batch in filter(len, batches):
            tile = np.minimum(batch[["u", "w"]].to_numpy() * 2**TILE_DEPTH, 2**TILE_DEPTH - 1).astype(int) @ [2**TILE_DEPTH, 1]
            points, own = batch[["x", "y"]].to_numpy(), batch["cluster"].map(numbers).to_numpy()
            order, total = np.argsort(tile, kind="stable"), np.zeros(2)
            for rows in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
                near = cells_for(shared.value, points[rows].min(0), points[rows].max(0), width)
                for start in range(0, len(rows), ROWS_AT_ONCE):
                    some = rows[start:start + ROWS_AT_ONCE]
                    total += silhouette_interval(points[some], own[some], near, sizes).sum(0)
            yield pd.DataFrame({"least": [total[0]], "most": [total[1]]})

    sums = placed.mapInPandas(run, "least double, most double").agg(F.sum("least"), F.sum("most")).first()
    return sums[0] / float(sizes.sum()), sums[1] / float(sizes.sum())


def bounded_silhouette(points: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Mean silhouette and how far the exact one may be from it: products, clusters, silhouette, error_bound.

    ``points`` has finite x and y and a cluster.  Cells are halved until the bound is at most
    ``tolerance`` or the finest size is reached; the bound returned holds in either case.
    Work grows with the number of points, not its square.  Both values are null with
    fewer than two clusters.
    """
    spark, schema = points.sparkSession, "products long, clusters int, silhouette double, error_bound double"
    box = points.agg(*[f(c) for c in "xy" for f in (F.min, F.max)], F.count(F.lit(1))).first()
    clusters = [r[0] for r in points.select("cluster").distinct().orderBy("cluster").collect()]
    if len(clusters) < 2:
        return spark.createDataFrame([(box[4], len(clusters), None, None)], schema)
    inside = lambda c, low, high: (F.col(c) - F.lit(low)) / F.lit((high - low) or 1.0)
    placed = points.select("x", "y", "cluster", inside("x", *box[:2]).alias("u"), inside("y", *box[2:4]).alias("w")).cache()
    numbers = {cluster: i for i, cluster in enumerate(clusters)}
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        least, most = _mean_interval(placed, depth, numbers, tolerance / 4)
        if most - least <= 2 * tolerance:
            break
    placed.unpersist()
    return spark.createDataFrame([(box[4], len(clusters), (least + most) / 2, (most - least) / 2)], schema)
