"""Point-in-time customer features and the segment-dependent churn label.

All per-customer statistics are aggregated in two levels: first per
(customer, invoice), then per customer.  Both levels aggregate partially
before their shuffle, so a single very large account is spread over many
invoice groups and never lands in one task as raw lines; distinct-invoice
counts fall out of the first level without a separate distinct aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import (
    FALLBACK_MEDIAN_DAYS,
    FALLBACK_WINDOW_DAYS,
    HOLDOUT_DAYS,
    MISSING_RECENCY_DAYS,
    ntz_literal,
    whole_days,
)

DEFAULT_CLUSTER_IDS = (0, 1, 2)

FEATURE_COLUMNS = [
    "customer_id", "lifetime_spend", "avg_quantity_per_line", "total_line_items", "country",
    "recency", "frequency", "return_recency", "return_frequency", "total_return_value",
    "avg_return_value", "total_return_line_items", "avg_return_quantity_per_line",
    "tenure_days", "aov", "purchase_velocity", "return_value_ratio",
]


def spend_column(cluster_id: int) -> str:
    return "spend_cluster_unclassified" if cluster_id == -1 else f"spend_cluster_{cluster_id}"


def feature_columns(cluster_ids: Sequence[int] = DEFAULT_CLUSTER_IDS) -> list[str]:
    return (FEATURE_COLUMNS + [spend_column(-1)] + [spend_column(i) for i in cluster_ids]
            + ["cluster_median_delta", "financial_momentum", "lifespan_consistency"])


def latest_invoice_date(clean: DataFrame) -> dt.datetime:
    """Latest invoice time of the log (one small aggregate; a scalar reaches the driver)."""
    latest = clean.agg(F.max("invoice_date").alias("m")).first()["m"]
    if latest is None:
        raise ValueError("the transaction table is empty; no snapshot can be taken")
    return latest


def snapshot_of(clean: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> dt.datetime:
    """Feature snapshot: the latest invoice time minus the hold-out, time of day kept."""
    return latest_invoice_date(clean) - dt.timedelta(days=holdout_days)


def history(clean: DataFrame, snapshot: dt.datetime) -> DataFrame:
    """Lines on or before the snapshot.  A literal bound reaches the Parquet scan."""
    return clean.filter(F.col("invoice_date") <= ntz_literal(snapshot))


def future(clean: DataFrame, snapshot: dt.datetime) -> DataFrame:
    return clean.filter(F.col("invoice_date") > ntz_literal(snapshot))


def modal_country(hist: DataFrame) -> DataFrame:
    """Most frequent non-null country per customer; ties go to the smallest
    in code-point order; ``Unknown`` when every row has none.

    Counts are taken per (customer, country) with map-side combining, so the
    per-customer step sees one row per country, not one per line.
    """
    counts = hist.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("country").isNotNull()
    best = (counts.groupBy("customer_id")
                  .agg(F.min(F.when(known, F.struct((-F.col("n")).alias("neg_n"), F.col("country")))).alias("best"),
                       F.count_if(known).alias("countries")))
    return best.select("customer_id", F.coalesce(F.col("best.country"), F.lit("Unknown")).alias("country"),
                       F.col("countries").cast("bigint"))


def _invoice_level(hist: DataFrame, cluster_ids: Sequence[int]) -> DataFrame:
    q, mv, d = F.col("quantity"), F.col("monetary_value"), F.col("invoice_date")
    sale, ret = q > 0, q < 0
    spend = [F.sum(F.when(F.col("cluster") == i, mv)).alias(spend_column(i))
             for i in [-1, *cluster_ids]]
    return hist.groupBy("customer_id", "invoice").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(q).alias("sum_q"),
        F.sum(mv).alias("spend"),
        F.count_if(sale).alias("sale_lines"),
        F.count_if(ret).alias("return_lines"),
        F.min(F.when(sale, d)).alias("first_sale"),
        F.max(F.when(sale, d)).alias("last_sale"),
        F.max(F.when(ret, d)).alias("last_return"),
        F.sum(F.when(ret, -mv)).alias("return_value"),
        F.sum(F.when(ret, -q)).alias("return_qty"),
        *spend,
    )


def base_features(hist: DataFrame, snapshot: dt.datetime,
                  cluster_ids: Sequence[int] = DEFAULT_CLUSTER_IDS) -> DataFrame:
    """Recency / frequency / monetary, return and segment-spend features.

    One row per customer with at least one sale line in ``hist``.
    """
    s = ntz_literal(snapshot)
    inv = _invoice_level(hist, cluster_ids)
    spend_cols = [spend_column(i) for i in [-1, *cluster_ids]]
    cust = inv.groupBy("customer_id").agg(
        F.sum("spend").alias("lifetime_spend"),
        F.sum("sum_q").alias("_sum_q"),
        F.sum("lines").alias("total_line_items"),
        F.count_if(F.col("sale_lines") > 0).alias("frequency"),
        F.min("first_sale").alias("_first_sale"),
        F.max("last_sale").alias("_last_sale"),
        F.count_if(F.col("return_lines") > 0).alias("return_frequency"),
        F.sum("return_lines").alias("total_return_line_items"),
        F.sum("return_value").alias("_return_value"),
        F.sum("return_qty").alias("_return_qty"),
        F.max("last_return").alias("_last_return"),
        *[F.sum(c).alias(c) for c in spend_cols],
    ).filter(F.col("frequency") > 0)
    ret_lines = F.col("total_return_line_items")
    has_returns = ret_lines > 0
    return cust.select(
        "customer_id",
        "lifetime_spend",
        (F.col("_sum_q") / F.col("total_line_items")).alias("avg_quantity_per_line"),
        "total_line_items",
        whole_days(F.col("_last_sale"), s).alias("recency"),
        "frequency",
        F.coalesce(whole_days(F.col("_last_return"), s),
                   F.lit(MISSING_RECENCY_DAYS).cast("bigint")).alias("return_recency"),
        "return_frequency",
        F.when(has_returns, F.col("_return_value")).otherwise(0.0).alias("total_return_value"),
        F.when(has_returns, F.col("_return_value") / ret_lines).otherwise(0.0).alias("avg_return_value"),
        "total_return_line_items",
        F.when(has_returns, F.col("_return_qty") / ret_lines).otherwise(0.0)
         .alias("avg_return_quantity_per_line"),
        whole_days(F.col("_first_sale"), s).alias("tenure_days"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in spend_cols],
    )


def dominant_cluster(cluster_ids: Sequence[int] = DEFAULT_CLUSTER_IDS) -> F.Column:
    """Segment with the largest history spend; ties go to the lowest id.

    The spend columns are zero-filled, so a segment the customer never bought
    from beats one with negative net spend, and all-zero picks the lowest id.
    """
    candidates = F.array(*[F.struct(F.col(spend_column(i)).alias("v"), F.lit(-i).alias("k"))
                           for i in cluster_ids])
    return (-F.array_max(candidates)["k"]).cast("int")


def attach_cadence(cm: DataFrame, policy: DataFrame,
                   cluster_ids: Sequence[int] = DEFAULT_CLUSTER_IDS) -> DataFrame:
    """Dominant segment, its median purchase gap and its label window.

    The policy has one row per segment, so it is broadcast.
    """
    pol = F.broadcast(policy.select(F.col("cluster").alias("dominant_cluster"),
                                    "median_days", "window_days"))
    return (cm.withColumn("dominant_cluster", dominant_cluster(cluster_ids))
              .join(pol, "dominant_cluster", "left")
              .withColumn("median_days", F.coalesce("median_days", F.lit(FALLBACK_MEDIAN_DAYS)))
              .withColumn("window_days",
                          F.coalesce("window_days", F.lit(FALLBACK_WINDOW_DAYS)).cast("int")))


def customer_features(clean: DataFrame, snapshot: dt.datetime, policy: DataFrame,
                      cluster_ids: Sequence[int] = DEFAULT_CLUSTER_IDS,
                      keep_cadence: bool = False) -> DataFrame:
    """All snapshot features, one row per customer with a sale on or before the snapshot."""
    hist = history(clean, snapshot)
    base = base_features(hist, snapshot, cluster_ids)
    country = modal_country(hist).select("customer_id", "country")
    freq, tenure, recency = F.col("frequency"), F.col("tenure_days"), F.col("recency")
    spend = F.col("lifetime_spend")
    out = (base.join(country, "customer_id", "left")
               .withColumns({
                   "aov": spend / freq,
                   "purchase_velocity": freq / F.greatest(tenure, F.lit(1)),
                   "return_value_ratio": F.col("total_return_value") / F.greatest(spend, F.lit(1.0)),
               }))
    out = attach_cadence(out, policy, cluster_ids).withColumns({
        "cluster_median_delta": recency / F.col("median_days"),
        "financial_momentum": spend / F.greatest(recency, F.lit(1)),
        "lifespan_consistency": freq * tenure,
    })
    cols = feature_columns(cluster_ids)
    if keep_cadence:
        cols = cols + ["dominant_cluster", "window_days"]
    return out.select(*cols)


def next_purchase(clean: DataFrame, snapshot: dt.datetime) -> DataFrame:
    """Each customer's first sale after the snapshot (returns are not purchases)."""
    return (future(clean, snapshot).filter(F.col("quantity") > 0)
            .groupBy("customer_id").agg(F.min("invoice_date").alias("next_purchase")))


def label_churn(customers: DataFrame, clean: DataFrame, snapshot: dt.datetime,
                window_col: str = "window_days") -> DataFrame:
    """``is_churned`` = 0 when the next sale falls in (snapshot, snapshot + window].

    Instead of scanning each customer's future lines, the label is an
    equi-join with each customer's earliest future sale: a sale inside the
    window exists exactly when the earliest one is inside it.
    """
    s = ntz_literal(snapshot)
    limit = s + F.make_dt_interval(days=F.col(window_col))
    return (customers.join(next_purchase(clean, snapshot), "customer_id", "left")
                     .withColumn("is_churned",
                                 F.when(F.col("next_purchase") <= limit, 0).otherwise(1).cast("int"))
                     .drop("next_purchase"))


def churn_labels(clean: DataFrame, snapshot: dt.datetime, policy: DataFrame,
                 cluster_ids: Sequence[int] = DEFAULT_CLUSTER_IDS) -> DataFrame:
    feats = customer_features(clean, snapshot, policy, cluster_ids, keep_cadence=True)
    return label_churn(feats.select("customer_id", "dominant_cluster", "window_days"),
                       clean, snapshot)


def customer_matrix(clean: DataFrame, snapshot: dt.datetime, policy: DataFrame,
                    cluster_ids: Sequence[int] = DEFAULT_CLUSTER_IDS,
                    keep_cadence: bool = False) -> DataFrame:
    """Features plus ``is_churned``, one row per customer, no nulls."""
    feats = customer_features(clean, snapshot, policy, cluster_ids, keep_cadence=True)
    out = label_churn(feats, clean, snapshot)
    cols = feature_columns(cluster_ids) + ["is_churned"]
    if keep_cadence:
        cols += ["dominant_cluster", "window_days"]
    return out.select(*cols)
