"""Product segmentation jobs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators import cells
from churnwise.operators import cleaning as C
from churnwise.operators import intervals as I
from churnwise.operators import segmentation as G
from churnwise.operators import stats as S
from churnwise.operators.features import FALLBACK_MEDIAN_DAYS, FALLBACK_WINDOW_DAYS
from churnwise.plans.cleaning import PREPARE_TRANSACTIONS_SQL, prepared, run_cleaning
from churnwise.plans.extracts import merge_late_lines
from churnwise.schemas import CLEAN_LINE_COLUMNS
from churnwise.session import output_path
from churnwise.sources.paths import files_fingerprint
from churnwise.sources.sinks import current_version, read_table, record_metrics, save_model, write_and_reload, write_table
from churnwise.sources.tables import read_cadence_policy, read_invoice_lines, read_segment_lookup

_PROFILE_CTES = f"""
clean AS ({PREPARE_TRANSACTIONS_SQL}),
bad AS (SELECT customer_id, stock_code FROM clean GROUP BY 1, 2 HAVING sum(quantity) <= 0),
seg AS (SELECT c.* FROM clean c ANTI JOIN bad b ON c.customer_id = b.customer_id AND c.stock_code = b.stock_code),
prof AS (
  SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(price) AS avg_price,
         sum(monetary_value) AS total_monetary, count(*) AS transaction_count
  FROM seg GROUP BY stock_code HAVING sum(quantity) > 0 AND avg(price) > 0
), st AS (
  SELECT avg(ln(1 + total_quantity)) AS mq, stddev_pop(ln(1 + total_quantity)) AS sq,
         avg(ln(1 + avg_price)) AS mp, stddev_pop(ln(1 + avg_price)) AS sp FROM prof
), scaled AS (
  SELECT stock_code, ln(1 + total_quantity) AS log_quantity, ln(1 + avg_price) AS log_price,
         (ln(1 + total_quantity) - mq) / CASE WHEN sq = 0 THEN 1 ELSE sq END AS z_quantity,
         (ln(1 + avg_price) - mp) / CASE WHEN sp = 0 THEN 1 ELSE sp END AS z_price
  FROM prof, st
), pts AS (
  SELECT s.stock_code, s.z_quantity AS x, s.z_price AS y, l.cluster
  FROM scaled s JOIN segment_lookup l ON s.stock_code = l.stock_code
)
"""

PRODUCT_PROFILES_SQL = f"WITH {_PROFILE_CTES} SELECT * FROM prof"

SCALED_PRODUCT_FEATURES_SQL = f"WITH {_PROFILE_CTES} SELECT * FROM scaled"

SEGMENT_SILHOUETTE_SQL = f"""WITH {_PROFILE_CTES},
d AS (
  SELECT a.stock_code, a.cluster AS ac, b.cluster AS bc, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS dist
  FROM pts a JOIN pts b ON a.stock_code <> b.stock_code
), per AS (SELECT stock_code, ac, bc, avg(dist) AS md FROM d GROUP BY 1, 2, 3),
pa AS (
  SELECT stock_code, max(md) FILTER (WHERE bc = ac) AS a, min(md) FILTER (WHERE bc <> ac) AS b
  FROM per GROUP BY stock_code
), s AS (
  SELECT p.stock_code, p.cluster,
         CASE WHEN pa.a IS NULL OR pa.b IS NULL THEN 0.0 WHEN greatest(pa.a, pa.b) = 0 THEN 0.0
              ELSE (pa.b - pa.a) / greatest(pa.a, pa.b) END AS s
  FROM pts p LEFT JOIN pa ON p.stock_code = pa.stock_code
)
SELECT count(*) AS products, CAST(count(DISTINCT cluster) AS INTEGER) AS clusters,
       CASE WHEN count(DISTINCT cluster) >= 2 THEN avg(s) END AS silhouette
FROM s
"""

SEGMENT_DAVIES_BOULDIN_SQL = f"""WITH {_PROFILE_CTES},
c AS (SELECT cluster, avg(x) AS cx, avg(y) AS cy FROM pts GROUP BY cluster),
sp AS (SELECT p.cluster, avg(sqrt((p.x - c.cx) ^ 2 + (p.y - c.cy) ^ 2)) AS s FROM pts p JOIN c USING (cluster)
       GROUP BY p.cluster),
cs AS (SELECT c.*, sp.s FROM c JOIN sp USING (cluster)),
r AS (
  SELECT i.cluster, max(CASE WHEN sqrt((i.cx - j.cx) ^ 2 + (i.cy - j.cy) ^ 2) = 0 THEN 0.0
                             ELSE (i.s + j.s) / sqrt((i.cx - j.cx) ^ 2 + (i.cy - j.cy) ^ 2) END) AS r
  FROM cs i JOIN cs j ON i.cluster <> j.cluster GROUP BY i.cluster
)
SELECT CAST((SELECT count(*) FROM cs) AS INTEGER) AS clusters,
       CASE WHEN (SELECT count(*) FROM cs) >= 2 THEN (SELECT sum(r) FROM r) / (SELECT count(*) FROM cs) END
         AS davies_bouldin
"""

SEGMENT_SUMMARY_SQL = f"""WITH {_PROFILE_CTES}
SELECT CAST(coalesce(l.cluster, -1) AS INTEGER) AS cluster, count(*) AS products,
       avg(p.total_quantity) AS mean_quantity, max(p.total_quantity) AS max_quantity,
       avg(p.avg_price) AS mean_price, max(p.avg_price) AS max_price
FROM prof p LEFT JOIN segment_lookup l ON p.stock_code = l.stock_code
GROUP BY 1
"""

HISTOGRAM_BINS = {"total_quantity": 50, "avg_price": 50, "log_quantity": 30, "log_price": 30}


def _histogram_sql() -> str:
    longs = "\nUNION ALL ".join(
        f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS x, {b} AS bins FROM "
        + ("prof" if m in ("total_quantity", "avg_price") else "scaled") for m, b in HISTOGRAM_BINS.items())
    return f"""WITH {_PROFILE_CTES},
long AS ({longs}),
r AS (SELECT measure, any_value(bins) AS bins, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / any_value(bins) AS w
      FROM long GROUP BY measure),
edges AS (
  SELECT r.measure, r.bins, r.w, CAST(b.range AS INTEGER) AS bin,
         CASE WHEN r.w > 0 THEN r.lo + (b.range - 1) * r.w ELSE r.lo END AS lower,
         CASE WHEN b.range = r.bins THEN r.hi WHEN r.w > 0 THEN r.lo + b.range * r.w ELSE r.hi END AS upper
  FROM r, range(1, 51) b WHERE b.range <= r.bins
), counts AS (
  SELECT e.measure, e.bin, count(*) AS n FROM long l JOIN edges e
    ON l.measure = e.measure AND CASE WHEN e.w > 0 THEN l.x >= e.lower AND (l.x < e.upper OR e.bin = e.bins) ELSE e.bin = 1 END
  GROUP BY 1, 2
)
SELECT e.measure, e.bin, e.lower, e.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS products
FROM edges e LEFT JOIN counts c ON e.measure = c.measure AND e.bin = c.bin
"""


PRODUCT_HISTOGRAMS_SQL = _histogram_sql()


def segmentation_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clean lines minus net-returned (customer, product) pairs.

    Segmentation runs several actions over its input (emptiness checks,
    scaler statistics, fits), so it starts from the stored clean table rather
    than re-cleaning the raw log for each of them.
    """
    clean = prepared(spark, data_dir).drop("cluster")
    return C.drop_net_returned_pairs(clean)


def stored_profiles(seg_input: DataFrame, out_dir: str) -> DataFrame:
    """Product profiles of ``seg_input``; their sums are stored under ``out_dir``."""
    return G.product_profiles(seg_input, store=lambda sums: write_and_reload(sums, f"{out_dir}/product_sums"))


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: net quantity, mean price, net value and line count."""
    return stored_profiles(segmentation_input(spark, data_dir), output_path(spark, data_dir))


def _scaled(spark: SparkSession, profiles: DataFrame, out_dir: str | None) -> DataFrame:
    stats_df = G.scaler_stats(profiles)
    if out_dir:
        write_table(stats_df, f"{out_dir}/product_scaler")
        stats_df = read_table(spark, f"{out_dir}/product_scaler")
    return G.scale_products(profiles, stats_df.first().asDict())


def scaled_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and z-scored quantity and price per product; the fitted statistics are saved."""
    return _scaled(spark, product_profiles(spark, data_dir), output_path(spark, data_dir))


def fit_segments(spark: SparkSession, seg_input: DataFrame, out_dir: str, ks=G.DEFAULT_KS,
                 job: str = "segment_products") -> DataFrame:
    """Fit the segmentation on ``seg_input``; save scaler and model; record k and scores.

    Returns (stock_code, cluster, k, silhouette) for every profiled product.
    """
    profiles = stored_profiles(seg_input, out_dir)
    points = write_and_reload(_scaled(spark, profiles, out_dir), f"{out_dir}/scaled_products").cache()
    k, model, sil, scores = G.search_k(points, ks)
    save_model(model, f"{out_dir}/segment_model", spark)
    labelled = G.assign(model, points)
    db = G.davies_bouldin(labelled.select("stock_code", F.col("z_quantity").alias("x"),
                                          F.col("z_price").alias("y"), "cluster")).first()["davies_bouldin"]
    record_metrics(spark, f"{out_dir}/metrics", job,
                   {"optimal_k": k, "silhouette_score": sil, "davies_bouldin_index": db,
                    **{f"silhouette_k{kk}": v for kk, v in scores.items()}})
    out = labelled.select("stock_code", "cluster", F.lit(k).alias("k"), F.lit(sil).cast("double").alias("silhouette"))
    stored = write_and_reload(out, f"{out_dir}/segment_lookup")
    points.unpersist()
    return stored


def fit_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the segmentation fitted on the clean table as it is now."""
    return output_path(spark, data_dir, f"segments-{files_fingerprint(spark, prepared(spark, data_dir))}")


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means segments of products, k in 3..6 chosen by silhouette.

    The fit is stored with its scaler and model and read again while the log is unchanged.
    """
    out = fit_path(spark, data_dir)
    if current_version(spark, f"{out}/segment_lookup"):
        return read_table(spark, f"{out}/segment_lookup")
    return fit_segments(spark, segmentation_input(spark, data_dir), out)


def renumber_by_cadence(clean: DataFrame, lookup: DataFrame, policy: DataFrame) -> DataFrame:
    """Fitted segments in the order of their median purchase gap, the order of the cadence constants.

    One row per segment: fitted_cluster, cluster (its new id), median_gap, median_days, window_days.
    """
    gaps = I.interval_stats(C.attach_cluster(clean.drop("cluster"), lookup)).select(
        F.col("cluster").alias("fitted_cluster"), F.col("p50").alias("median_gap"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("median_gap").asc_nulls_last(), "fitted_cluster")  # a few rows
    return (lookup.select(F.col("cluster").alias("fitted_cluster")).distinct().join(gaps, "fitted_cluster", "left")
            .withColumn("cluster", (F.row_number().over(order) - 1).cast("int"))
            .join(policy.select("cluster", "median_days", "window_days"), "cluster", "left")
            .select("fitted_cluster", "cluster", "median_gap",
                    F.coalesce("median_days", F.lit(FALLBACK_MEDIAN_DAYS)).alias("median_days"),
                    F.coalesce("window_days", F.lit(FALLBACK_WINDOW_DAYS)).cast("int").alias("window_days")))


def segment_cadence_renumbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with their fitted segment renumbered by purchase gap, so that cadence constants fit it.

    The new ids are stored beside the segment model, as is the renumbered lookup.
    """
    lookup, policy = segment_products(spark, data_dir), read_cadence_policy(spark, data_dir)
    out = f"{fit_path(spark, data_dir)}/renumbered-{files_fingerprint(spark, policy)}"
    if current_version(spark, f"{out}/segment_lookup"):
        return read_table(spark, f"{out}/segment_lookup")
    ids = write_and_reload(renumber_by_cadence(prepared(spark, data_dir), lookup, policy), f"{out}/segment_ids")
    renumbered = lookup.select("stock_code", F.col("cluster").alias("fitted_cluster")).join(F.broadcast(ids), "fitted_cluster")
    return write_and_reload(renumbered.select("stock_code", *ids.columns), f"{out}/segment_lookup")


def place_in_saved_segments(spark: SparkSession, profiles: DataFrame, fit_dir: str) -> DataFrame:
    """Scale product profiles and find their segment with a stored scaler and model, without refitting."""
    stats = read_table(spark, f"{fit_dir}/product_scaler").first().asDict()
    return G.assign(KMeansModel.load(current_version(spark, f"{fit_dir}/segment_model")), G.scale_products(profiles, stats))


def resegment_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of all products once the later extract is in the log; segment ids keep their meaning."""
    saved, grown = segment_products(spark, data_dir), merge_late_lines(spark, data_dir)
    fit = fit_path(spark, data_dir)
    out = f"{fit}/grown-{files_fingerprint(spark, grown)}"
    if current_version(spark, f"{out}/segment_lookup"):
        return read_table(spark, f"{out}/segment_lookup")
    clean = run_cleaning(spark, grown, None, out, job="resegment_with_saved_model").drop("cluster")
    placed = place_in_saved_segments(spark, stored_profiles(C.drop_net_returned_pairs(clean), out), fit)
    both = placed.select("stock_code", "z_quantity", "z_price", "cluster").join(
        saved.select("stock_code", F.col("cluster").alias("previous_cluster")), "stock_code", "full")
    return write_and_reload(both, f"{out}/segment_lookup")


def kmeans_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette, Davies-Bouldin and inertia of 24 k-means settings (best of 10 starts each)."""
    points = _scaled(spark, product_profiles(spark, data_dir), None).cache()
    settings = G.kmeans_settings()
    # A seeded fit only stops early when it converges, so a fit under the
    # largest iteration cap whose starts all converged within a smaller cap is
    # the same fit as under that cap.  Fit the largest cap first and refit only
    # where some start needed more iterations than the smaller cap allows.
    top = {}
    for k, mode, it in settings:
        top[(k, mode)] = max(it, top.get((k, mode), 0))
    top_settings = [(k, mode, it) for (k, mode), it in top.items()]
    fitted = dict(zip(top_settings, G.fit_kmeans_many(points, top_settings)))
    chosen, refits = {}, []
    for k, mode, it in settings:
        model = fitted[(k, mode, top[(k, mode)])]
        if model.max_iterations_used < it or it == top[(k, mode)]:
            chosen[(k, mode, it)] = model
        else:
            refits.append((k, mode, it))
    chosen.update(zip(refits, G.fit_kmeans_many(points, refits)) if refits else {})
    distinct = list({id(m): m for m in chosen.values()}.values())
    scored = dict(zip([id(m) for m in distinct], G.score_fits(distinct, points)))
    points.unpersist()
    rows = [(k, mode, it, scored[id(chosen[(k, mode, it)])]["inertia"],
             scored[id(chosen[(k, mode, it)])]["silhouette"], scored[id(chosen[(k, mode, it)])]["davies_bouldin"])
            for k, mode, it in settings]
    return spark.createDataFrame(rows, "k int, init_mode string, max_iter int, inertia double, "
                                       "silhouette double, davies_bouldin double")


def saved_segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled products that the saved lookup holds, with their segment."""
    scaled = _scaled(spark, product_profiles(spark, data_dir), None)
    return G.labelled_points(scaled, read_segment_lookup(spark, data_dir))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the saved segments in the scaled product space."""
    return G.exact_silhouette(saved_segment_points(spark, data_dir))


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the saved segments estimated from at least 2,000 anchor products."""
    return G.sampled_silhouette(saved_segment_points(spark, data_dir))


def bounded_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the saved segments with a certified error bound, for catalogues of any size."""
    return cells.bounded_silhouette(saved_segment_points(spark, data_dir))


def segment_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Davies-Bouldin index of the saved segments."""
    return G.davies_bouldin(saved_segment_points(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved segment: product count, mean and max quantity and price."""
    prof = product_profiles(spark, data_dir)
    lookup = read_segment_lookup(spark, data_dir)
    tagged = C.attach_cluster(prof, lookup)
    return (tagged.groupBy("cluster")
                  .agg(F.count(F.lit(1)).alias("products"), F.avg("total_quantity").alias("mean_quantity"),
                       F.max("total_quantity").alias("max_quantity"), F.avg("avg_price").alias("mean_price"),
                       F.max("avg_price").alias("max_price")))


def product_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of product quantity and price, raw and log."""
    prof = product_profiles(spark, data_dir)
    scaled = G.scale_products(prof, {"mean_log_quantity": 0.0, "std_log_quantity": 1.0,
                                     "mean_log_price": 0.0, "std_log_price": 1.0})
    values = prof.join(scaled.select("stock_code", "log_quantity", "log_price"), "stock_code")
    long = S.long_measures(values, list(HISTOGRAM_BINS))
    hist = S.equal_width_histogram(long, "measure", "x", HISTOGRAM_BINS, count_name="products")
    return hist.select("measure", "bin", "lower", "upper", "products")


def prepare_with_fitted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the log, fit the product segmentation on it and tag every clean line.

    Writes the clean table and the fitted lookup, saves scaler and model and
    records row counts, k and cluster scores.
    """
    out_dir = output_path(spark, data_dir, "fitted")
    return clean_and_segment(spark, read_invoice_lines(spark, data_dir), out_dir)


def clean_and_segment(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    untagged = run_cleaning(spark, raw, None, f"{out_dir}/untagged", job="prepare_with_fitted_segments")
    lookup = fit_segments(spark, C.drop_net_returned_pairs(untagged.drop("cluster")), out_dir)
    tagged = C.attach_cluster(untagged.drop("cluster"), lookup).select(*CLEAN_LINE_COLUMNS)
    return write_and_reload(tagged, f"{out_dir}/clean_lines")
