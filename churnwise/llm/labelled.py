"""Labelled samples of documents, and the calibration of scores by logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def sample_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray, float]:
    """Texts and labels of up to ``per_class`` rows of each class, and the share of ones in all labels.

    ``documents`` has doc_id and text, ``labels`` doc_id and the label.  Rows are drawn
    by the hash of their id, so a re-run takes the same ones.  Null labels and texts
    are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    rows = (documents.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")  # at most 2 * per_class ids
            .select("doc_id", "label", "text").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return [r["text"] for r in rows], np.array([r["label"] for r in rows], np.int64), share


def fit_logistic(x: np.ndarray, y: np.ndarray, share: float, ridge: float = 1e-2) -> np.ndarray:
    """Weights, the constant first, of a logistic regression solved by Newton steps.

    Classes are weighted so that ones make up ``share``, whatever the sample's mix.
    """
    x = np.c_[np.ones(len(x)), x]
    ones = y.mean() if len(y) else share
    row = np.where(y == 1, share / max(ones, 1e-9), (1 - share) / max(1 - ones, 1e-9))
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (row * (p - y)) + penalty @ w
        step = np.linalg.solve((x * (row * p * (1 - p))[:, None]).T @ x + penalty, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w
