"""Purchase gaps: survival with open gaps, and trends from monthly summaries."""

import datetime as dt

import numpy as np
import pytest
from churnwise.plans import intervals


def within_rank(value, gaps, q, error=0.01):
    n = len(gaps)
    return value in gaps and (gaps < value).sum() <= (q + error) * n + 1 and (gaps <= value).sum() >= (q - error) * n - 1


def test_trend_covers_twelve_months(spark, sf001):
    gaps = intervals.purchase_intervals(spark, sf001).toPandas()
    month = gaps.invoice_date.dt.year * 12 + gaps.invoice_date.dt.month
    rows = intervals.cadence_trend(spark, sf001).collect()
    assert len(rows) == len(set(zip(gaps.cluster, month)))
    for r in rows:
        age = r["month"].year * 12 + r["month"].month - month
        covered = gaps.gap_days[(gaps.cluster == r["cluster"]) & (age >= 0) & (age < 12)].to_numpy()
        assert r["gap_count"] == len(covered)
        assert within_rank(r["p50"], covered, 0.5) and within_rank(r["p90"], covered, 0.9) and r["p50"] <= r["p90"]
