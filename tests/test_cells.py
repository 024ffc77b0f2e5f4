"""Silhouettes from quadtree cells stay within their bound of the exact score."""

import numpy as np
import pandas as pd
import pytest

from churnwise.operators import cells
from churnwise.operators.segmentation import exact_silhouette
from churnwise.plans import segmentation


def exact(xy, label):
    d = np.hypot(*(xy[:, None] - xy[None]).transpose(2, 0, 1))
    scores = []
    for i, own in enumerate(label):
        means = {c: d[i, label == c].sum() / max((label == c).sum() - (c == own), 1) for c in set(label)}
        a, b = means.pop(own), min(means.values())
        scores.append((b - a) / max(a, b) if (label == own).sum() > 1 and max(a, b) > 0 else 0.0)
    return float(np.mean(scores))


def frame(spark, xy, label):
    rows = [(str(i), float(x), float(y), int(c)) for i, ((x, y), c) in enumerate(zip(xy, label))]
    return spark.createDataFrame(rows, "stock_code string, x double, y double, cluster int")


@pytest.mark.parametrize("tolerance", [0.05, 0.005])
def test_bound_holds_with_outliers_copies_and_a_lone_point(spark, tolerance):
    rng = np.random.default_rng(4)
    xy = np.r_[rng.normal(0, 1, (700, 2)), rng.normal(2, 0.5, (500, 2)), np.full((300, 2), 1.5), [[60, -40], [5, 5]]]
    label = np.r_[np.zeros(700, int), np.full(500, 3), np.full(300, 7), 0, 9]
    found = cells.bounded_silhouette(frame(spark, xy, label).repartition(3), tolerance).first()
    assert (found["products"], found["clusters"]) == (1502, 4) and found["error_bound"] <= tolerance
    assert abs(found["silhouette"] - exact(xy, label)) <= found["error_bound"] + 1e-12


def test_equal_points_and_single_clusters(spark):
    same = frame(spark, np.ones((6, 2)), [1, 1, 1, 2, 2, 2])
    assert cells.bounded_silhouette(same).first()[2:] == (0.0, 0.0)
    assert cells.bounded_silhouette(same.where("cluster = 1")).first()[:] == (3, 1, None, None)
    assert cells.bounded_silhouette(same.where("cluster = 5")).first()[:] == (0, 0, None, None)


def test_far_cells_stay_closed():
    rng = np.random.default_rng(0)
    g = np.stack(np.meshgrid(np.arange(64), np.arange(64)), -1).reshape(-1, 2)
    fine = pd.DataFrame({"cluster": 0, "gx": g[:, 0], "gy": g[:, 1], "n": rng.integers(1, 9, len(g)),
                         "x": g[:, 0] / 8, "y": g[:, 1] / 8, "v": 1e-3})
    levels = cells.build_levels(fine)
    corner = np.zeros(2)
    _, n, mean, _ = cells.cells_for(levels, corner, corner + 0.25, 0.01)
    assert n.sum() == fine["n"].sum() and len(n) < len(fine) / 4
    assert (n @ mean) / n.sum() == pytest.approx(np.average(fine[["x", "y"]], axis=0, weights=fine["n"]))


def test_saved_segments(spark, sf001):
    found = segmentation.bounded_silhouette(spark, sf001).first()
    expected = exact_silhouette(segmentation.saved_segment_points(spark, sf001)).first()
    assert found["products"] == expected["products"] and found["error_bound"] <= 0.01
    assert abs(found["silhouette"] - expected["silhouette"]) <= found["error_bound"]
