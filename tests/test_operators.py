"""Operators on small rows built here, against hand-worked or brute-force results."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators import cleaning as C
from churnwise.operators import features as FE
from churnwise.operators import models as M
from churnwise.operators import segmentation as G
from churnwise.operators import stats as S
from churnwise.operators.expand import expand_copies
from churnwise.plans.cleaning import tag_cleaning
from churnwise.plans.models import assign_folds, stratified_split
from churnwise.plans.segmentation import stored_profiles


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


def test_price_repair_uses_deduplicated_rows(spark):
    t = ts("2022-01-01 10:00")
    raw = lines(spark, [("1", "10001", "a", 1, t, 2.0, 1, "UK"), ("1", "10001", "a", 1, t, 2.0, 1, "UK"),
                        ("2", "10001", "a", 1, t, 4.0, 1, "UK"), ("3", "10001", "a", 1, t, 0.0, 1, "UK"),
                        ("4", "10001", "a", 1, t, None, 1, "UK"), ("5", "10001", "a", 1, t, -1.0, 1, "UK")])
    out = {r["invoice"]: r["price"] for r in C.clean_lines(raw).collect()}
    assert out == {"1": 2.0, "2": 4.0, "3": 3.0, "4": 3.0}


def plan_of(df):
    """The physical plan with the shuffles that Spark uses again marked as such."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_tagging_the_log_shuffles_it_once(spark, tmp_path):
    t = ts("2022-01-01 10:00")
    lines(spark, [("1", "10001", "a", 1, t, 2.0, 1, "UK"), ("1", "10001", "a", 1, t, 2.0, 1, "UK"),
                  ("2", "10001", "a", 1, t, 4.0, 1, "UK"), ("3", "10001", "a", 60000, t, 0.0, 1, "UK"),
                  ("4", "10002", "a", 1, t, None, 1, "UK"), ("5", "10001", "a", 1, t, -1.0, 1, "UK"),
                  ("6", "POST", "a", 1, t, 1.0, 1, "UK"), ("7", "10001", "a", 1, t, 1.0, None, "UK")]
          ).write.parquet(f"{tmp_path}/log")
    tagged = tag_cleaning(spark.read.schema(schemas.INVOICE_LINES).parquet(f"{tmp_path}/log"))
    rejected = tagged.filter(F.col("reason").isNotNull())
    assert sorted((r["invoice"], r["reason"], r["price"]) for r in rejected.filter("invoice <> '4'").collect()) == [
        ("1", "duplicate", 2.0), ("3", "extreme", 3.0), ("5", "unpriced", -1.0), ("6", "admin_code", 1.0), ("7", "anonymous", 1.0)]
    assert [r["price"] for r in rejected.filter("invoice = '4'").collect()] == [None]
    for df in (rejected, tagged.groupBy("reason").agg(F.sum("copies"))):
        whole_rows = [x for x in plan_of(df).splitlines() if " Exchange hashpartitioning(invoice" in x and "ReusedExchange" not in x]
        assert len(whole_rows) == 1


def test_stored_profiles_do_not_read_the_lines_again(spark, tmp_path):
    t = ts("2022-01-01 10:00")
    clean = C.clean_lines(lines(spark, [("1", "10001", "a", 5, t, 1.0, 1, "UK"), ("2", "10001", "a", 1, t, 3.0, 2, "UK"),
                                        ("C3", "10002", "b", -2, t, 1.0, 2, "UK")]))
    profiles = stored_profiles(clean, str(tmp_path))
    assert [tuple(r) for r in profiles.collect()] == [("10001", 6, 2.0, 8.0, 2)]
    assert "Exchange" not in plan_of(profiles)


def test_admin_codes_after_trimming_keep_case(spark):
    t = ts("2022-01-01 10:00")
    raw = lines(spark, [("1", " M ", "a", 1, t, 1.0, 1, "UK"), ("2", "m", "a", 1, t, 1.0, 1, "UK"),
                        ("3", "\t80001 ", None, 1, t, 1.0, 1, "UK")])
    out = sorted((r["invoice"], r["stock_code"], r["description"]) for r in C.clean_lines(raw).collect())
    assert out == [("2", "m", "a"), ("3", "80001", "")]


def test_extremes_are_strictly_above_the_limit(spark):
    t = ts("2022-01-01 10:00")
    raw = lines(spark, [("1", "10001", "a", 50000, t, 1.0, 1, "UK"), ("2", "10001", "a", 50001, t, 1.0, 1, "UK"),
                        ("3", "10001", "a", -50001, t, 1.0, 1, "UK"), ("4", "10001", "a", 5, t, 25000.0, 1, "UK")])
    assert sorted(r["invoice"] for r in C.clean_lines(raw).collect()) == ["1", "4"]


def test_net_returned_pairs_leave_segmentation_input(spark):
    t = ts("2022-01-01 10:00")
    raw = lines(spark, [("1", "10001", "a", 5, t, 1.0, 1, "UK"), ("C2", "10001", "a", -5, t, 1.0, 1, "UK"),
                        ("3", "10002", "b", 2, t, 1.0, 2, "UK")])
    seg = C.drop_net_returned_pairs(C.clean_lines(raw))
    assert [r["stock_code"] for r in seg.collect()] == ["10002"]


def test_net_returned_pairs_are_dropped_with_one_shuffle_of_the_lines(spark, capsys):
    tx = spark.createDataFrame([(1, "a", 5), (1, "a", -5), (1, "b", 2), (1, "b", -1), (None, "a", -1), (2, None, -1), (3, "a", None)],
                               "customer_id long, stock_code string, quantity long")
    kept = C.drop_net_returned_pairs(tx)
    kept.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(
        map(str, [(1, "b", 2), (1, "b", -1), (None, "a", -1), (2, None, -1), (3, "a", None)]))


# Boundary cases of the customer matrix: snapshot 2011-03-15 12:00, hand-worked expectations.
BOUNDARY = [
    ("1", "10001", 10, "2011-03-01 13:00", 2.0, 1, "UK", 0), ("2", "10001", 5, "2011-03-15 12:00", 2.0, 1, "France", 0),
    ("3", "10001", 1, "2011-08-01 12:00", 2.0, 1, "UK", 0), ("4", "10001", 10, "2011-03-14 13:00", 2.0, 2, "UK", 0),
    ("5", "10001", 1, "2011-08-01 12:01", 2.0, 2, "UK", 0), ("6", "10002", 100, "2011-01-04 12:00", 1.0, 3, None, 1),
    ("C7", "10002", -20, "2011-02-03 12:00", 1.0, 3, None, 1), ("C8", "10002", -1, "2011-04-01 12:00", 1.0, 3, None, 1),
    ("9", "10003", 1, "2011-02-13 12:00", 50.0, 4, "UK", 2), ("10", "10003", 1, "2011-12-09 12:00", 50.0, 4, "UK", 2),
    ("C11", "10001", -1, "2011-01-10 12:00", 2.0, 5, "UK", 0), ("12", "99999", 2, "2011-03-05 12:00", 5.0, 6, "UK", -1),
    ("13", "10002", 1, "2011-08-10 12:00", 1.0, 6, "UK", 1), ("14", "10001", 1, "2011-06-01 12:00", 2.0, 7, "UK", 0),
]
EXPECTED = {  # customer: country, recency, frequency, tenure, spend, return recency, return ratio,
    #             median delta, momentum, churned
    1: ("France", 0, 2, 13, 30.0, 270, 0.0, 0.0, 30.0, 0),
    2: ("UK", 0, 1, 0, 20.0, 270, 0.0, 0.0, 20.0, 1),
    3: ("Unknown", 70, 1, 70, 80.0, 40, 0.25, 2.1875, 1.1429, 1),
    4: ("UK", 30, 1, 30, 50.0, 270, 0.0, 0.6135, 1.6667, 0),
    6: ("UK", 10, 1, 10, 10.0, 270, 0.0, 0.3717, 1.0, 1),
}


def test_customer_matrix_boundaries(spark):
    rows = [(i, c, "x", q, ts(d), p, cid, ctry, q * p, cl) for i, c, q, d, p, cid, ctry, cl in BOUNDARY]
    clean = spark.createDataFrame(rows, schemas.CLEAN_LINES)
    policy = spark.createDataFrame([(0, 26.9, 139), (1, 32.0, 158), (2, 48.9, 269)], schemas.CADENCE_POLICY)
    cm = {r["customer_id"]: r for r in FE.customer_matrix(clean, ts("2011-03-15 12:00"), policy).collect()}
    assert set(cm) == set(EXPECTED)
    for cid, (country, rec, freq, ten, spend, rrec, ratio, delta, mom, churn) in EXPECTED.items():
        r = cm[cid]
        assert (r["country"], r["recency"], r["frequency"], r["tenure_days"], r["return_recency"],
                r["is_churned"]) == (country, rec, freq, ten, rrec, churn), cid
        assert r["lifetime_spend"] == pytest.approx(spend)
        assert r["return_value_ratio"] == pytest.approx(ratio)
        assert r["cluster_median_delta"] == pytest.approx(delta, abs=1e-4)
        assert r["financial_momentum"] == pytest.approx(mom, abs=1e-4)


def test_dominant_segment_ties_and_negative_spend(spark):
    df = spark.createDataFrame([(-5.0, 0.0, 0.0), (0.0, 0.0, 0.0), (3.0, 3.0, 1.0)],
                               "spend_cluster_0 double, spend_cluster_1 double, spend_cluster_2 double")
    assert [r[0] for r in df.select(FE.dominant_cluster()).collect()] == [1, 0, 0]


def test_fallback_window_for_unlisted_segment(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 9.0)], "spend_cluster_0 double, spend_cluster_1 double, "
                                                      "spend_cluster_2 double, spend_cluster_3 double")
    policy = spark.createDataFrame([(0, 26.9, 139)], schemas.CADENCE_POLICY)
    r = FE.attach_cadence(df, policy, (0, 1, 2, 3)).first()
    assert (r["dominant_cluster"], r["median_days"], r["window_days"]) == (3, 32.0, 160)


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_curve(scores, labels):
    P, N = sum(labels), len(labels) - sum(labels)
    pts = [(math.inf, 0, 0)]
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for x, y in zip(scores, labels) if x >= s and y == 1)
        fp = sum(1 for x, y in zip(scores, labels) if x >= s and y == 0)
        pts.append((s, fp, tp))
    keep = [pts[0]]
    for i in range(1, len(pts) - 1):
        a, b, c = pts[i - 1], pts[i], pts[i + 1]
        if not (b[1] - a[1] == c[1] - b[1] and b[2] - a[2] == c[2] - b[2]):
            keep.append(b)
    keep.append(pts[-1])
    return [(t, fp / N, tp / P) for t, fp, tp in keep]


def test_silhouette_and_davies_bouldin_small_case(spark):
    pts = spark.createDataFrame([(f"p{i}", float(x), 0.0, c) for i, (x, c) in
                                 enumerate([(0, 0), (1, 0), (3, 0), (7, 1), (8, 1), (12, 1)])],
                                "stock_code string, x double, y double, cluster int")
    assert G.exact_silhouette(pts).first()["silhouette"] == pytest.approx(0.641221, abs=1e-6)
    assert G.davies_bouldin(pts).first()["davies_bouldin"] == pytest.approx(0.405797, abs=1e-6)


def brute_silhouette(xy, lab):
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(xy)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(s))


def test_blocked_and_sampled_silhouette(spark):
    rng = np.random.default_rng(5)
    centers = np.array([[0, 0], [3, 0], [0, 3]])
    lab = rng.integers(0, 3, 3000)
    xy = centers[lab] + rng.normal(0, 1.0, (3000, 2))
    pts = spark.createDataFrame([(f"c{i}", float(x), float(y), int(c)) for i, ((x, y), c) in enumerate(zip(xy, lab))],
                                "stock_code string, x double, y double, cluster int")
    exact = brute_silhouette(xy, lab)
    assert G.exact_silhouette(pts).first()["silhouette"] == pytest.approx(exact, abs=1e-9)
    sampled = G.sampled_silhouette(pts).first()
    assert sampled["anchors"] == 2000 and abs(sampled["silhouette"] - exact) < 0.02


def test_median_scaler(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    model = M.MedianImputeScaler(inputCols=["v"], outputCol="o").fit(df)
    assert model.getOrDefault("medians") == [2.5]
    filled = [1, 2, 3, 10, 2.5]
    assert model.getOrDefault("stds")[0] == pytest.approx(float(np.std(filled)))


def test_split_and_folds_are_stratified_and_partition_free(spark):
    rows = [(i, int(i % 7 < 3)) for i in range(1, 1001)]
    cm = spark.createDataFrame(rows, "customer_id long, is_churned int")
    a = {r["customer_id"]: r["split"] for r in stratified_split(cm).collect()}
    b = {r["customer_id"]: r["split"] for r in stratified_split(cm.repartition(13)).collect()}
    assert a == b
    test = [cid for cid, s in a.items() if s == "test"]
    assert len(test) == math.ceil(0.25 * 1000)
    churned = sum(1 for cid, y in rows if y == 1)
    churned_test = sum(1 for cid, y in rows if y == 1 and a[cid] == "test")
    assert abs(churned_test - 0.25 * churned) <= 1
    folds = assign_folds(cm).groupBy("fold", "is_churned").count().collect()
    sizes = {}
    for r in folds:
        sizes.setdefault(r["is_churned"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in sizes.values())


def test_expand_copies_restores_counts(spark):
    df = spark.createDataFrame([("a", 1), ("b", 25_003), ("c", 3)], "k string, copies long")
    out = {r["k"]: r["count"] for r in expand_copies(df, chunk=1000).groupBy("k").count().collect()}
    assert out == {"a": 1, "b": 25_003, "c": 3}


def test_exact_quantiles_equal_sorted_values(spark):
    rng = np.random.default_rng(5)
    groups = {"smooth": rng.normal(size=3001), "tied": rng.integers(0, 4, 2000).astype(float),
              "heavy": np.exp(rng.normal(0, 4, 1500)), "one": np.array([7.5]), "two": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("tied", None), ("empty", None)]
    qs = [0.0, 0.1, 0.5, 0.9, 0.9995, 1.0]
    for buckets in (4, 256):
        found = {r["g"]: r["_q"] for r in S.exact_quantiles(
            spark.createDataFrame(rows, "g string, v double"), ["g"], "v", qs, buckets).collect()}
        assert found.keys() == groups.keys()
        for g, values in groups.items():
            assert found[g] == pytest.approx(np.quantile(values, qs), rel=1e-12)


def test_kmeans_fits_recover_planted_groups_and_their_scores(spark):
    rng = np.random.default_rng(8)
    centres = np.array([[0, 0], [6, 0], [0, 6], [6, 6]])
    planted = rng.integers(0, 4, 240)
    xy = centres[planted] + rng.normal(0, 0.5, (240, 2))
    points = spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(xy)],
                                   "stock_code string, z_quantity double, z_price double")
    models = G.fit_kmeans_many(points, [(k, "k-means++", 100) for k in (3, 4)], restarts=4)
    for model, scores in zip(models, G.score_fits(models, points)):
        found = {r["stock_code"]: r["cluster"] for r in G.assign(model, points).collect()}
        labels = np.array([found[f"p{i}"] for i in range(240)])
        means = np.array([xy[labels == c].mean(axis=0) for c in range(labels.max() + 1)])
        assert (((xy[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == labels).all()
        assert scores["inertia"] == pytest.approx(((xy - means[labels]) ** 2).sum())
        assert scores["silhouette"] == pytest.approx(brute_silhouette(xy, labels), abs=1e-9)
    assert len(set(zip(planted, labels))) == 4


def test_silhouettes_send_each_point_to_few_blocks(spark):
    points = spark.range(20_000).selectExpr("id AS anchor_id", "rand(1) AS x", "rand(2) AS y", "array(int(id % 2)) AS clusters")
    sent = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(G.F, "sequence", lambda first, last, real=G.F.sequence: sent.append(last) or real(first, last))
        scores = G.silhouette_scores(points, points)
    assert scores.count() == 20_000
    assert all(spark.range(1).select(last).first()[0] < 8 for last in sent) and len(sent) == 2


def test_values_lie_inside_their_histogram_bins(spark):
    rows = [("whole", float(v)) for v in range(45)] + [("tenths", v / 10) for v in range(31)] + [("same", 2.0)] * 3
    bins = {"whole": 40, "tenths": 30, "same": 4}
    out = S.equal_width_histogram(spark.createDataFrame(rows, "m string, x double"), "m", "x", bins).collect()
    assert len(out) == sum(bins.values())
    for r in out:
        last = r["bin"] == bins[r["m"]]
        inside = sum(m == r["m"] and r["lower"] <= x and (x < r["upper"] or last) for m, x in rows)
        assert r["count"] == (inside if r["m"] != "same" else 3 * (r["bin"] == 1)), r


def test_edges_below_a_value_are_counted_in_two_steps(spark):
    from churnwise.operators import stats as S
    edges = [float(i // 2 * 2) + i / 100 for i in range(100)]
    values = [-1.0, *edges, 15.16, 15.15, 1000.0, float("nan")]
    rows = spark.createDataFrame([(x, edges, edges[S.STEP - 1::S.STEP]) for x in values], "x double, edges array<double>, coarse array<double>")
    found = [r[0] for r in rows.select(S.edges_below(F.col("x"), "edges", "coarse")).collect()]
    assert found == [100 if x != x else sum(e < x for e in edges) for x in values]
