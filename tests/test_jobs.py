"""Job-level properties that have no single reference query."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnwise.operators import models as M
from churnwise.plans import customers, intervals, models
from churnwise.plans.segmentation import segment_silhouette, sampled_silhouette
from churnwise.sources.tables import read_invoice_lines
from tests.compare import assert_frames_match


def test_approximate_gap_percentiles_stay_within_rank_error(spark, sf0001):
    gaps = intervals.purchase_intervals(spark, sf0001).toPandas()
    approx = {r["cluster"]: r for r in intervals.approx_interval_percentiles(spark, sf0001).collect()}
    for cluster, g in gaps.groupby("cluster"):
        values = np.sort(g["gap_days"].to_numpy())
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.95, "p95")]:
            v = approx[cluster][col]
            assert v in set(values)
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1


def test_sampled_silhouette_close_to_exact(spark, sf001):
    exact = segment_silhouette(spark, sf001).first()["silhouette"]
    assert abs(sampled_silhouette(spark, sf001).first()["silhouette"] - exact) < 0.02


def test_features_ignore_rows_after_the_snapshot(spark, sf0001):
    from churnwise.operators import features as FE
    from churnwise.sources.tables import read_cadence_policy
    clean = customers.prepared(spark, sf0001)
    snap = FE.snapshot_of(clean)
    policy = read_cadence_policy(spark, sf0001)
    future_doubled = clean.unionByName(FE.future(clean, snap).withColumn("quantity", F.col("quantity") * 3))
    a = FE.customer_features(clean, snap, policy).toPandas()
    b = FE.customer_features(future_doubled, snap, policy).toPandas()
    assert_frames_match(a, b)


def test_logistic_fit_matches_newton_solution(spark, sf0001):
    cm = customers.customer_matrix(spark, sf0001).toPandas()
    numeric, _ = M.feature_roles(customers.customer_matrix(spark, sf0001))
    X = cm[numeric].astype(float).to_numpy()
    X = (X - X.mean(0)) / np.where(X.std(0) == 0, 1, X.std(0))
    cats = sorted(cm["country"].unique())
    X = np.hstack([X, np.stack([(cm["country"] == c).astype(float) for c in cats], 1), np.ones((len(cm), 1))])
    y = cm["is_churned"].to_numpy().astype(float)
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (w * (p - y))
        g[:-1] += b[:-1]
        H = (X.T * (w * p * (1 - p))) @ X
        H[np.arange(len(b) - 1), np.arange(len(b) - 1)] += 1
        b -= np.linalg.solve(H, g)
    names = [f"num__{c}" for c in numeric] + [f"cat__country_{c}" for c in cats] + ["(intercept)"]
    want = dict(zip(names, b))
    got = {r["feature"]: r["coefficient"] for r in models.fit_logistic(spark, sf0001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-8), k


def test_class_weights(spark, sf0001):
    rows = {r["is_churned"]: r for r in models.class_weights(spark, sf0001).collect()}
    n0, n1 = rows[0]["customers"], rows[1]["customers"]
    assert rows[0]["balanced_weight"] * n0 == pytest.approx((n0 + n1) / 2)
    assert rows[1]["boosting_weight"] == pytest.approx(n0 / n1) and rows[0]["boosting_weight"] == 1.0


def test_country_one_hot_positions(spark, sf0001):
    out = models.country_one_hot(spark, sf0001).toPandas()
    cats = sorted(out["country"].unique())
    assert (out["categories"] == len(cats)).all()
    assert (out["category_index"] == out["country"].map(cats.index)).all()


def test_impute_and_scale_moments(spark, sf0001):
    out = models.impute_and_scale(spark, sf0001).toPandas()
    assert out["feature"].nunique() == 22
    for _, g in out.groupby("feature"):
        assert abs(g["scaled"].mean()) < 1e-9
        assert g["scaled"].std(ddof=0) == pytest.approx(1.0) or g["scaled"].std(ddof=0) == 0


def test_customer_matrix_has_no_nulls(spark, sf0001):
    cm = customers.customer_matrix(spark, sf0001)
    nulls = cm.select([F.count_if(F.col(c).isNull()).alias(c) for c in cm.columns]).first()
    assert all(v == 0 for v in nulls)


def test_stored_clean_table_is_reused_only_while_input_is_unchanged(spark, sf0001, tmp_path):
    from churnwise.plans import cleaning
    from churnwise.sources.tables import read_segment_lookup
    data = str(tmp_path / "data")
    log = read_invoice_lines(spark, sf0001)
    log.write.parquet(f"{data}/invoice_lines.parquet")
    read_segment_lookup(spark, sf0001).write.parquet(f"{data}/segment_lookup.parquet")
    clean = cleaning.prepared(spark, data)
    first = clean.count()
    assert cleaning.prepared(spark, data).inputFiles() == clean.inputFiles()
    log.filter(F.col("quantity") > 0).write.mode("overwrite").parquet(f"{data}/invoice_lines.parquet")
    after = cleaning.prepared(spark, data)
    assert after.inputFiles() != clean.inputFiles() and clean.count() == first
    assert after.count() < first and after.filter(F.col("quantity") <= 0).count() == 0


def test_results_stay_valid_when_the_input_changes(spark, sf0001, tmp_path):
    """A second job reuses the stored tables; a changed log gets tables of its own."""
    data = str(tmp_path / "retail")
    for name in ("invoice_lines", "segment_lookup", "cadence_policy"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    first = customers.customer_matrix(spark, data)
    assert customers.customer_matrix(spark, data).inputFiles() == first.inputFiles()
    before = first.agg(F.sum("lifetime_spend")).first()[0]
    tripled = spark.read.parquet(f"{sf0001}/invoice_lines.parquet").withColumn("quantity", F.col("quantity") * 3)
    tripled.write.mode("overwrite").parquet(f"{data}/invoice_lines.parquet")
    after = customers.customer_matrix(spark, data).agg(F.sum("lifetime_spend")).first()[0]
    assert after > 2 * before
    assert first.agg(F.sum("lifetime_spend")).first()[0] == before


def test_rfm_scores_are_monotone_quintiles(spark, sf001):
    from churnwise.plans import analytics
    out = analytics.customer_rfm_scores(spark, sf001).toPandas()
    for col in ("r_score", "f_score", "m_score"):
        assert out[col].between(1, 5).all()
    for measure, score, sign in (("recency", "r_score", -1), ("frequency", "f_score", 1),
                                 ("lifetime_spend", "m_score", 1)):
        ordered = out.sort_values(measure)[score].to_numpy()
        assert (np.diff(ordered) * sign >= 0).all(), measure
    assert out["m_score"].value_counts(normalize=True).max() < 0.3
    assert (out["rfm_total"] == out["r_score"] + out["f_score"] + out["m_score"]).all()


def test_approximate_fences_stay_within_rank_error(spark, sf0001):
    from churnwise.plans import analytics
    inputs = analytics.fence_inputs(spark, sf0001).filter(F.col("x").isNotNull()).toPandas()
    approx = {(r["side"], r["measure"]): r["fence"] for r in analytics.approx_quantile_fences(spark, sf0001).collect()}
    for (side, measure), g in inputs.groupby(["side", "measure"]):
        values = np.sort(g["x"].to_numpy())
        n, q = len(values), g["quantile"].iloc[0]
        v = approx[(side, measure)]
        assert v in set(values)
        lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
        assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1, (side, measure)
