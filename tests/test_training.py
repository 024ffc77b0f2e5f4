"""Training, scoring and reloading of the churn classifiers, with small grids."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwise.operators import features as FE
from churnwise.operators import models as M
from churnwise.plans import models
from churnwise.plans.cleaning import prepared
from churnwise.plans.customers import customer_matrix
from churnwise.sources.tables import read_cadence_policy

SMALL_GRIDS = {"logistic_regression": {"C": [0.01, 1.0]}, "random_forest": {"n_estimators": [4], "max_depth": [2, 3]},
               "boosted_trees": {"n_estimators": [2, 3], "learning_rate": [0.3], "max_depth": [2]}}


@pytest.fixture(scope="module", autouse=True)
def small_grids():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(M, "GRIDS", SMALL_GRIDS)
        patch.setattr(models, "TRAINING_LAYOUT", "small-grids")
        yield


def metrics(scored: pd.DataFrame) -> tuple[float, float, float]:
    """ROC AUC by comparing all pairs, then recall and F1 of churn."""
    churned, other = (scored.probability[scored.is_churned == y].to_numpy() for y in (1, 0))
    above = churned[:, None] - other
    hits, called = (churned > 0.5).sum(), (scored.probability > 0.5).sum()
    return float(((above > 0) + 0.5 * (above == 0)).mean()), hits / len(churned), 2 * hits / (called + len(churned))


def test_each_family_is_tuned_and_judged_on_held_out_customers(spark, sf001):
    tuned = models.tune_classifiers(spark, sf001).toPandas()
    assert tuned.groupby("model_family").size().to_dict() == dict.fromkeys(M.FAMILIES, 2)
    best = tuned[tuned.is_best].set_index("model_family")
    assert (best.cv_auc == tuned.groupby("model_family").cv_auc.max()[best.index]).all()
    scores, held_out = models.score_customers(spark, sf001).toPandas(), models.split_customers(spark, sf001).where("split = 'test'")
    expected = {r[0] for r in held_out.select(M.ID).collect()}
    results = models.train_churn_models(spark, sf001).collect()
    assert [r["model_family"] for r in results] == M.FAMILIES
    for r in results:
        mine = scores[scores.model_family == r["model_family"]]
        assert set(mine.customer_id) == expected and len(mine) == r["test_customers"] == len(expected)
        assert ((mine.probability > 0.5) == (mine.prediction == 1)).all()
        assert (r["roc_auc"], r["churn_recall"], r["churn_f1"]) == pytest.approx(metrics(mine))
        assert r["best_params"] == best.params[r["model_family"]] and r["roc_auc"] > 0.5
    assert len(expected) == math.ceil(customer_matrix(spark, sf001).count() / 4)


def test_reloaded_models_score_alike(spark, sf001):
    for r in models.save_and_reload_models(spark, sf001).collect():
        assert r["rows_scored"] > 0 and r["max_abs_difference"] == 0 and r["predictions_equal"]


def test_explanations(spark, sf001):
    odds = models.logistic_odds_ratios(spark, sf001).orderBy("rank").toPandas()
    assert np.allclose(odds.odds_ratio, np.exp(odds.coefficient)) and odds.coefficient.abs().is_monotonic_decreasing
    assert list(odds["rank"]) == list(range(1, len(odds) + 1))
    gains = models.boosted_feature_gains(spark, sf001).orderBy("rank").toPandas()
    assert gains.gain.sum() == pytest.approx(1) and gains.gain.is_monotonic_decreasing
    assert set(gains.feature) <= set(odds.feature)  # countries that only held-out customers have are no inputs there


def test_later_customers_are_scored_by_models_of_the_earlier_snapshot(spark, sf001):
    found = models.out_of_time_evaluation(spark, sf001).collect()
    clean, policy = prepared(spark, sf001), read_cadence_policy(spark, sf001)
    snapshot = FE.snapshot_of(clean)
    earlier = FE.snapshot_of(clean.where(F.col("invoice_date") <= F.lit(snapshot)))
    assert (snapshot - earlier).days >= 269
    test = customer_matrix(spark, sf001)
    assert [r["model_family"] for r in found] == M.FAMILIES
    for r in found:
        assert (r["test_customers"], r["test_churned"]) == (test.count(), test.where("is_churned = 1").count())
        assert 0 < r["train_churned"] < r["train_customers"] < r["test_customers"] and 0.5 < r["roc_auc"] <= 1


def test_a_log_too_short_for_an_earlier_label_is_refused(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "customer_matrix", lambda *_: customer_matrix(spark, sf001).where("is_churned = 0"))
    monkeypatch.setattr(models, "read_table", lambda *_: customer_matrix(spark, sf001).where("is_churned = 1"))
    with pytest.raises(ValueError, match="one churn label"):
        models.out_of_time_evaluation(spark, sf001)


def test_large_training_sets_are_spread_for_forests_and_gathered_for_joint_fits(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "FOREST_ROWS", 100)
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 1000)
    seen = []

    def joint_rows(rows, numeric, categorical, folds, shards):
        seen.append((rows.count(), rows.rdd.getNumPartitions(), shards))
        raise InterruptedError

    monkeypatch.setattr(M, "JointRows", joint_rows)
    with pytest.raises(InterruptedError):
        models.TrainingRun(spark, customer_matrix(spark, sf001), str(tmp_path)).train()
    (n, spread, gathered), = seen
    assert spread == math.ceil(n / 100) > gathered == math.ceil(spread / 10)


def test_forests_of_the_search_are_fitted_on_gathered_rows(spark, sf001, tmp_path, monkeypatch):
    run = models.TrainingRun(spark, customer_matrix(spark, sf001), str(tmp_path))
    train = models.assign_folds(run._rows("train")).repartition(4)
    seen = []

    def fit(rows):
        seen.append(rows.rdd.getNumPartitions())
        raise InterruptedError

    monkeypatch.setattr(M, "forest", lambda *_: SimpleNamespace(fit=fit))
    with pytest.raises(InterruptedError):
        run._search_forest(SimpleNamespace(shards=spark.sparkContext.parallelize([0], 1)), train)
    assert set(seen) == {1}
