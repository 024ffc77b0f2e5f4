"""Product segmentation: profiles, scaled features, k-means and cluster scores.

Products are clustered on (log quantity, log price) z-scores with Spark ML's
k-means.  Several seeded starts run concurrently (each fit is a series of
Spark jobs; a thread pool only submits them) and the lowest-cost fit wins.

Silhouette needs every point's mean distance to every cluster.  The exact
score is computed block-wise: anchors and points are cut into blocks, each
(anchor block, point block) pair meets in one cogroup task, and numpy sums
the distances there.  No row per pair is ever produced, and the work spreads
over all block pairs.  Blocks are few and large, because every row is sent to
each block of the other side.  The sampled score uses the same machinery with a
hash-chosen subset of anchors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["z_quantity", "z_price"]
DEFAULT_KS = (3, 4, 5, 6)
DEFAULT_RESTARTS = 10
DEFAULT_SEED = 42
DEFAULT_MAX_ITER = 300
BLOCKS = 8
BLOCK_SIZE = 500_000  # rows; some 100 MB in a task
TILE = 1000  # distances are held for so many anchors and points at once
ROWS_PER_PARTITION = 50_000
TOLERANCE = 1e-12  # centres stand still but for rounding, so every point ends with its nearest mean
INIT_MODES = {"k-means++": "k-means||", "random": "random"}


def product_profiles(seg_input: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda sums: sums) -> DataFrame:
    """Per code: net quantity, mean price, net value and line count, keeping codes
    with positive net quantity and positive mean price.  Fails on empty input
    or when no code is kept.

    ``store`` may write the sums of all codes and return the stored table.  The two tests
    and every later use then read that, instead of shuffling all lines again each time.
    """
    sums = store(seg_input.groupBy("stock_code")
                          .agg(F.sum("quantity").alias("total_quantity"), F.avg("price").alias("avg_price"),
                               F.sum("monetary_value").alias("total_monetary"),
                               F.count(F.lit(1)).alias("transaction_count")))
    if sums.isEmpty():
        raise ValueError("the segmentation input has no rows")
    prof = sums.filter((F.col("total_quantity") > 0) & (F.col("avg_price") > 0))
    if prof.isEmpty():
        raise ValueError("no product has a positive net quantity and price; log scaling is impossible")
    return prof


def scaler_stats(profiles: DataFrame) -> DataFrame:
    """Fitted means and population deviations of the log features (one row)."""
    lq, lp = F.log1p(F.col("total_quantity").cast("double")), F.log1p(F.col("avg_price"))
    return profiles.agg(F.avg(lq).alias("mean_log_quantity"), F.stddev_pop(lq).alias("std_log_quantity"),
                        F.avg(lp).alias("mean_log_price"), F.stddev_pop(lp).alias("std_log_price"))


def scale_products(profiles: DataFrame, stats: dict) -> DataFrame:
    """log1p of quantity and price, then z-scores with the given population statistics.

    A zero deviation leaves the centred value (0) unscaled.
    """
    def z(col, mean, std):
        return (col - F.lit(mean)) / F.lit(std if std else 1.0)

    lq, lp = F.log1p(F.col("total_quantity").cast("double")), F.log1p(F.col("avg_price"))
    return profiles.select("stock_code", lq.alias("log_quantity"), lp.alias("log_price"),
                           z(lq, stats["mean_log_quantity"], stats["std_log_quantity"]).alias("z_quantity"),
                           z(lp, stats["mean_log_price"], stats["std_log_price"]).alias("z_price"))


def with_vector(points: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)


def _fit_one(vec: DataFrame, k: int, seed: int, max_iter: int, init_mode: str) -> KMeansModel:
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=TOLERANCE, initMode=INIT_MODES[init_mode],
                featuresCol="features", predictionCol="cluster")
    return km.fit(vec)


def fit_kmeans_many(points: DataFrame, settings: Sequence[tuple[int, str, int]],
                    restarts: int = DEFAULT_RESTARTS, seed: int = DEFAULT_SEED,
                    parallelism: int = 8) -> list[KMeansModel]:
    """For each (k, init_mode, max_iter): the best of ``restarts`` seeded fits by
    within-cluster sum of squares.  All fits are submitted concurrently.

    Every iteration is a job over all partitions, so small tables get few of them.
    """
    parts = max(1, math.ceil(points.count() / ROWS_PER_PARTITION))
    vec = with_vector(points).repartition(parts, "stock_code").sortWithinPartitions("stock_code").cache()
    jobs = [(i, k, mode, it, seed + r) for i, (k, mode, it) in enumerate(settings) for r in range(restarts)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = list(pool.map(lambda j: (j[0], _fit_one(vec, j[1], j[4], j[3], j[2])), jobs))
    vec.unpersist()
    best: dict[int, KMeansModel] = {}
    iterations: dict[int, int] = {}
    for i, model in fitted:
        iterations[i] = max(iterations.get(i, 0), model.summary.numIter)
        if i not in best or model.summary.trainingCost < best[i].summary.trainingCost:
            best[i] = model
    for i, model in best.items():
        model.max_iterations_used = iterations[i]
    return [best[i] for i in range(len(settings))]


def fit_kmeans(points: DataFrame, k: int, restarts: int = DEFAULT_RESTARTS, seed: int = DEFAULT_SEED,
               max_iter: int = DEFAULT_MAX_ITER, init_mode: str = "k-means++",
               parallelism: int = 8) -> KMeansModel:
    """Best of ``restarts`` seeded k-means fits by within-cluster sum of squares."""
    return fit_kmeans_many(points, [(k, init_mode, max_iter)], restarts, seed, parallelism)[0]


def ordered_labels(model: KMeansModel) -> dict[int, int]:
    """Stable ids: clusters renumbered by ascending centroid (price, then quantity)."""
    centers = [tuple(c) for c in model.clusterCenters()]
    order = sorted(range(len(centers)), key=lambda i: (centers[i][1], centers[i][0]))
    return {old: new for new, old in enumerate(order)}


def assign(model: KMeansModel, points: DataFrame, relabel: bool = True) -> DataFrame:
    """Points with their cluster id (int)."""
    out = model.transform(with_vector(points)).drop("features")
    if relabel:
        mapping = ordered_labels(model)
        m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        out = out.withColumn("cluster", m[F.col("cluster")])
    return out.withColumn("cluster", F.col("cluster").cast("int"))


def inertia(labelled: DataFrame) -> float:
    """Sum of squared distances of points to their cluster mean."""
    cents = labelled.groupBy("cluster").agg(*[F.avg(c).alias(f"c_{c}") for c in FEATURES])
    d2 = sum((F.col(c) - F.col(f"c_{c}")) ** 2 for c in FEATURES)
    return labelled.join(F.broadcast(cents), "cluster").agg(F.sum(d2)).first()[0] or 0.0


DISTANCE_SUMS = "anchor_id long, a_clusters array<int>, sums array<double>"


def _distance_sums(anchors: pd.DataFrame, points: pd.DataFrame, clusters: list[tuple[int, int]]) -> pd.DataFrame:
    """Per anchor: its Euclidean distances to the points of each (labelling, cluster), summed."""
    sums = np.zeros((len(anchors), len(clusters)))
    if len(anchors) and len(points):
        ax, ay = (anchors[[c]].to_numpy() for c in ("ax", "ay"))
        px, py, labels = points["px"].to_numpy(), points["py"].to_numpy(), np.stack(points["p_clusters"])
        for j in range(0, len(points), TILE):
            there = slice(j, j + TILE)
            member = np.stack([labels[there, labelling] == c for labelling, c in clusters], axis=1).astype(float)
            for i in range(0, len(anchors), TILE):
                here = slice(i, i + TILE)
                d = ax[here] - px[there]
                d *= d
                dy = ay[here] - py[there]
                dy *= dy
                d += dy
                sums[here] += np.sqrt(d, out=d) @ member
    return pd.DataFrame({"anchor_id": anchors["anchor_id"], "a_clusters": anchors["a_clusters"].astype(object),
                         "sums": pd.Series(list(sums), anchors.index, object)})


def _silhouettes(own: np.ndarray, sums: np.ndarray, clusters: list[tuple[int, int]], sizes: np.ndarray) -> np.ndarray:
    """``s`` of each anchor (row) under each labelling (column); NaN where a labelling has one cluster."""
    out = np.empty(own.shape)
    for labelling in range(own.shape[1]):
        at = [i for i, (k, _) in enumerate(clusters) if k == labelling]
        mine = own[:, [labelling]] == np.array([clusters[i][1] for i in at])
        n = np.where(mine, sizes[at], 0).sum(axis=1)
        a = np.where(mine, sums[:, at], 0).sum(axis=1) / np.maximum(n - 1, 1)
        b = np.where(mine, np.inf, sums[:, at] / sizes[at]).min(axis=1)
        most = np.maximum(a, b)
        s = (b - a) / np.where(most > 0, most, 1)
        out[:, labelling] = np.where((n <= 1) | (most == 0), 0.0, s)
    return out


def blocks(rows: int) -> int:
    """Blocks to cut ``rows`` into: few, since every block meets every other, but none beyond ``BLOCK_SIZE``."""
    return max(1, min(BLOCKS, math.ceil(rows / TILE)), math.ceil(rows / BLOCK_SIZE))


def silhouette_scores(points: DataFrame, anchors: DataFrame) -> DataFrame:
    """Silhouette ``s`` of each anchor against all ``points``, for every labelling.

    Both tables have (anchor_id, x, y, clusters); ``clusters`` holds the point's cluster
    under each labelling, so distances are computed once for all of them.
    """
    found = points.select(F.posexplode("clusters").alias("labelling", "cluster")).groupBy("labelling", "cluster").count()
    counts = sorted(tuple(r) for r in found.collect())  # one row per cluster of each labelling
    clusters, sizes = [(k, c) for k, c, _ in counts], np.array([n for _, _, n in counts], float)
    pb, ab = blocks(points.count()), blocks(anchors.count())
    pts = (points.select(F.pmod(F.xxhash64("anchor_id"), F.lit(pb)).alias("point_block"),
                         F.col("x").alias("px"), F.col("y").alias("py"), F.col("clusters").alias("p_clusters"))
                 .withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(ab - 1)))))
    anc = (anchors.select("anchor_id", F.col("x").alias("ax"), F.col("y").alias("ay"),
                          F.col("clusters").alias("a_clusters"))
                  .withColumn("anchor_block", F.pmod(F.xxhash64("anchor_id"), F.lit(ab)))
                  .withColumn("point_block", F.explode(F.sequence(F.lit(0), F.lit(pb - 1)))))
    parts = (anc.groupBy("anchor_block", "point_block")
                .cogroup(pts.groupBy("anchor_block", "point_block"))
                .applyInPandas(lambda a, p: _distance_sums(a, p, clusters), DISTANCE_SUMS))
    total = F.aggregate("parts", F.array_repeat(F.lit(0.0), len(clusters)),
                        lambda run, part: F.zip_with(run, part, lambda x, y: x + y))
    sums = (parts.groupBy("anchor_id").agg(F.first("a_clusters").alias("own"), F.collect_list("sums").alias("parts"))
                 .select("anchor_id", "own", total.alias("sums")))

    def score(batches):
        for rows in batches:
            if len(rows):
                s = _silhouettes(np.stack(rows["own"]), np.stack(rows["sums"]), clusters, sizes)
                yield pd.DataFrame({"anchor_id": rows["anchor_id"], "s": list(s)})

    return sums.mapInPandas(score, "anchor_id long, s array<double>").select("anchor_id", F.posexplode("s").alias("labelling", "s"))


def labelled_points(scaled: DataFrame, clusters: DataFrame) -> DataFrame:
    """(stock_code, x, y, cluster) for products that have a cluster."""
    return (scaled.join(clusters.select("stock_code", "cluster"), "stock_code")
                  .select("stock_code", F.col("z_quantity").alias("x"), F.col("z_price").alias("y"),
                          F.col("cluster").cast("int")))


def _anchor_ids(points: DataFrame) -> DataFrame:
    return points.withColumns({"anchor_id": F.xxhash64("stock_code"), "clusters": F.array("cluster")})


def exact_silhouette(points: DataFrame) -> DataFrame:
    """One row: products, clusters, mean silhouette over all points (null below 2 clusters)."""
    pts = _anchor_ids(points).cache()
    scores = silhouette_scores(pts, pts)
    summary = pts.agg(F.count(F.lit(1)).alias("products"), F.count_distinct("cluster").cast("int").alias("clusters"))
    mean = scores.agg(F.avg("s").alias("silhouette"))
    row = summary.first()
    value = mean.first()["silhouette"] if row["clusters"] >= 2 else None
    pts.unpersist()
    return points.sparkSession.createDataFrame([(row["products"], row["clusters"], value)],
                                              "products long, clusters int, silhouette double")


def sampled_silhouette(points: DataFrame, min_anchors: int = 2000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Silhouette averaged over hash-chosen anchors; each anchor sees all points.

    At least ``min(products, min_anchors)`` anchors are used, chosen by a seeded
    hash of the product code, independent of the point values.
    """
    pts = _anchor_ids(points).cache()
    products = pts.count()
    anchors = (pts.withColumn("_h", F.xxhash64("stock_code", F.lit(seed)))
                  .orderBy("_h").limit(min(products, min_anchors)).drop("_h"))
    clusters = pts.select("cluster").distinct().count()
    scores = silhouette_scores(pts, anchors)
    agg = scores.agg(F.count(F.lit(1)).alias("anchors"), F.avg("s").alias("s")).first()
    pts.unpersist()
    return points.sparkSession.createDataFrame(
        [(products, agg["anchors"], agg["s"] if clusters >= 2 else None)],
        "products long, anchors long, silhouette double")


def davies_bouldin(points: DataFrame) -> DataFrame:
    """One row: clusters and the Davies-Bouldin index (null below 2 clusters).

    Centroids and spreads are grouped aggregates; the k x k comparison runs on
    one array of k centroids (k is the number of segments).
    """
    cents = points.groupBy("cluster").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"))
    spread = (points.join(F.broadcast(cents), "cluster")
                    .groupBy("cluster", "cx", "cy")
                    .agg(F.avg(F.sqrt((F.col("x") - F.col("cx")) ** 2 + (F.col("y") - F.col("cy")) ** 2)).alias("s")))
    arr = spread.agg(F.collect_list(F.struct("cluster", "cx", "cy", "s")).alias("c"))

    def ratio(ci, cj):
        d = F.sqrt((ci["cx"] - cj["cx"]) ** 2 + (ci["cy"] - cj["cy"]) ** 2)
        return F.when(d == 0, F.lit(0.0)).otherwise((ci["s"] + cj["s"]) / d)

    worst = F.transform(F.col("c"), lambda ci: F.array_max(
        F.transform(F.filter(F.col("c"), lambda cj: cj["cluster"] != ci["cluster"]), lambda cj: ratio(ci, cj))))
    k = F.size("c")
    return arr.select(k.cast("int").alias("clusters"),
                      F.when(k >= 2, F.aggregate(worst, F.lit(0.0), lambda acc, v: acc + v) / k)
                      .alias("davies_bouldin"))


def score_fits(models: Sequence[KMeansModel], points: DataFrame, parallelism: int = 4) -> list[dict]:
    """Silhouette, Davies-Bouldin index and inertia of each fitted model.

    All models label the points side by side; one pass over the distances serves every silhouette.
    """
    labelled = with_vector(points)
    names = [f"cluster_{i}" for i in range(len(models))]
    for name, model in zip(names, models):
        labelled = model.copy({model.predictionCol: name}).transform(labelled)
    labelled = labelled.select("stock_code", *FEATURES, *names).cache()
    named = labelled.select(F.xxhash64("stock_code").alias("anchor_id"), F.col("z_quantity").alias("x"),
                            F.col("z_price").alias("y"), F.array(*names).alias("clusters"))
    means = {r["labelling"]: r["s"] for r in silhouette_scores(named, named)
             .groupBy("labelling").agg(F.avg("s").alias("s")).collect()}  # one row per model

    def scores(i: int) -> dict:
        one = labelled.select("stock_code", *FEATURES, F.col(names[i]).alias("cluster"))
        db = davies_bouldin(one.select(F.col("z_quantity").alias("x"), F.col("z_price").alias("y"), "cluster")).first()
        return {"silhouette": means.get(i) if db["clusters"] >= 2 else None, "davies_bouldin": db["davies_bouldin"],
                "inertia": float(inertia(one))}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        out = list(pool.map(scores, range(len(models))))
    labelled.unpersist()
    return out


def search_k(points: DataFrame, ks: Iterable[int] = DEFAULT_KS, restarts: int = DEFAULT_RESTARTS,
             seed: int = DEFAULT_SEED, max_iter: int = DEFAULT_MAX_ITER, init_mode: str = "k-means++"):
    """Fit every k; return (best k, its model, its silhouette, silhouette per k).

    The highest silhouette wins; the first k wins ties.
    """
    ks = list(ks)
    models = fit_kmeans_many(points, [(k, init_mode, max_iter) for k in ks], restarts, seed)
    scores = score_fits(models, points)
    best = None
    for k, model, sc in zip(ks, models, scores):
        sil = sc["silhouette"]
        if best is None or (sil is not None and (best[2] is None or sil > best[2])):
            best = (k, model, sil)
    return best[0], best[1], best[2], {k: sc["silhouette"] for k, sc in zip(ks, scores)}


def kmeans_settings(ks: Sequence[int] = DEFAULT_KS, init_modes: Sequence[str] = ("k-means++", "random"),
                    max_iters: Sequence[int] = (300, 500, 1000)) -> list[tuple[int, str, int]]:
    return [(k, m, it) for k in ks for m in init_modes for it in max_iters]
