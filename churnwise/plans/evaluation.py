"""Evaluator checks on a fixed, recency-based churn score.

The score ``recency / (recency + 180)`` needs no model, so the evaluation
operators can be checked exactly on the real customer matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluation as E
from churnwise.plans.customers import LABELLED_SQL_PREFIX, customer_matrix

FIXED_SCORE_OFFSET_DAYS = 180.0

_SCORED = LABELLED_SQL_PREFIX + """,
scored AS (SELECT CAST(recency AS DOUBLE) / (recency + 180.0) AS score, is_churned AS y FROM labelled),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM scored)
"""

ROC_AUC_FIXED_SCORE_SQL = _SCORED + """,
pairs AS (
  SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
  FROM scored a JOIN scored b ON a.y = 1 AND b.y = 0
)
SELECT tot.p AS positives, tot.n AS negatives,
       CASE WHEN tot.p > 0 AND tot.n > 0 THEN pairs.wins / (tot.p * tot.n) END AS roc_auc
FROM tot, pairs
"""

CLASSIFICATION_REPORT_FIXED_SCORE_SQL = _SCORED + """,
c AS (
  SELECT count(*) FILTER (WHERE y = 1 AND score > 0.5) AS tp, count(*) FILTER (WHERE y = 0 AND score > 0.5) AS fp,
         count(*) FILTER (WHERE y = 1 AND score <= 0.5) AS fn, count(*) FILTER (WHERE y = 0 AND score <= 0.5) AS tn
  FROM scored
), r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
            CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
            CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0,
            tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS total
  FROM r
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'accuracy', (tp + tn) / total, (tp + tn) / total, (tp + tn) / total, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / total, (r0 * s0 + r1 * s1) / total,
                 (f1_0 * s0 + f1_1 * s1) / total, total FROM f
"""

ROC_CURVE_FIXED_SCORE_SQL = _SCORED + """,
d AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM scored GROUP BY score),
c AS (
  SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
         row_number() OVER (ORDER BY score DESC) AS idx, lead(pos) OVER (ORDER BY score DESC) AS npos, lead(neg) OVER (ORDER BY score DESC) AS nneg
  FROM d
), kept AS (SELECT * FROM c WHERE idx = 1 OR npos IS NULL OR NOT (pos = npos AND neg = nneg)),
pts AS (
  SELECT 'infinity'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
  UNION ALL SELECT score, CAST(fp AS DOUBLE) / tot.n, CAST(tp AS DOUBLE) / tot.p FROM kept, tot
)
SELECT CAST(row_number() OVER (ORDER BY threshold DESC) AS INTEGER) AS point_no, threshold, fpr, tpr FROM pts
"""


def fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer matrix rows with the fixed score, its 0.5-threshold class and the label."""
    m = customer_matrix(spark, data_dir)
    score = F.col("recency").cast("double") / (F.col("recency") + F.lit(FIXED_SCORE_OFFSET_DAYS))
    return m.select(score.alias("score"), F.col("is_churned").alias("label"),
                    F.when(score > 0.5, 1).otherwise(0).alias("prediction"))


def roc_auc_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the fixed recency score."""
    return E.roc_auc(fixed_score(spark, data_dir))


def classification_report_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the fixed score at 0.5."""
    return E.classification_report(fixed_score(spark, data_dir))


def roc_curve_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of the fixed recency score."""
    return E.roc_curve(fixed_score(spark, data_dir))
