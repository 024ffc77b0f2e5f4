"""Jobs for the people who keep customers: whom to call now, how cohorts hold, and what a measured policy changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import ntz_literal, whole_days
from churnwise.operators import features as FE
from churnwise.operators import intervals as I
from churnwise.plans.cleaning import PREPARE_TRANSACTIONS_SQL, prepared
from churnwise.session import output_path
from churnwise.sources.paths import files_fingerprint
from churnwise.sources.sinks import current_version, read_table, write_and_reload
from churnwise.sources.tables import read_cadence_policy

COHORT_RETENTION_SQL = f"""
WITH clean AS ({PREPARE_TRANSACTIONS_SQL}),
sales AS (SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, monetary_value
          FROM clean WHERE quantity > 0),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
active AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS month_no,
         count(DISTINCT customer_id) AS customers, sum(monetary_value) AS value
  FROM sales JOIN firsts USING (customer_id) GROUP BY 1, 2
), grid AS (
  SELECT cohort_month, cohort_size,
         unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM sales)) + 1)) AS month_no
  FROM sizes
)
SELECT cohort_month, CAST(month_no AS INTEGER) AS month_no, cohort_size,
       coalesce(customers, 0) AS active_customers, coalesce(customers, 0) / cohort_size AS retention,
       coalesce(value, 0.0) AS sales_value
FROM grid LEFT JOIN active USING (cohort_month, month_no)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of each month's new customers, how many still buy in every later month, and for how much."""
    month = F.trunc("invoice_date", "month")
    monthly = (prepared(spark, data_dir).filter("quantity > 0")
               .groupBy("customer_id", month.alias("month")).agg(F.sum("monetary_value").alias("value")))
    firsts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    apart = lambda end: F.months_between(end, F.col("cohort_month")).cast("int")
    active = (monthly.join(firsts, "customer_id").groupBy("cohort_month", apart(F.col("month")).alias("month_no"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("value").alias("sales_value")))
    last = monthly.agg(F.max("month").alias("last"))
    months = (firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
              .join(F.broadcast(last), F.col("cohort_month") <= F.col("last"))  # one row
              .select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), apart(F.col("last")))).alias("month_no")))
    customers = F.coalesce("active_customers", F.lit(0))
    return months.join(active, ["cohort_month", "month_no"], "left").select(
        "cohort_month", "month_no", "cohort_size", customers.alias("active_customers"),
        (customers / F.col("cohort_size")).alias("retention"), F.coalesce("sales_value", F.lit(0.0)).alias("sales_value"))


def retention_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers silent for longer than their segment's usual gap, while their churn window is still open.

    Everything is seen from the latest line of the log; ``days_left`` are the whole days
    until the customer counts as churned.  The list is stored in a folder of its own for
    each state of the log and the policy.
    """
    clean, policy = prepared(spark, data_dir), read_cadence_policy(spark, data_dir)
    out = output_path(spark, data_dir, f"watchlist-{files_fingerprint(spark, clean, policy)}")
    if current_version(spark, out):
        return read_table(spark, out)
    today = FE.latest_invoice_date(clean)
    last = clean.filter("quantity > 0").groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase"))
    listed = (FE.customer_features(clean, today, policy, keep_cadence=True).filter("cluster_median_delta > 1")
              .join(last, "customer_id")
              .withColumn("churn_date", F.col("last_purchase") + F.make_dt_interval(days=F.col("window_days")))
              .filter(F.col("churn_date") >= ntz_literal(today))
              .withColumn("days_left", whole_days(ntz_literal(today), "churn_date")))
    return write_and_reload(listed.select(
        "customer_id", "country", "dominant_cluster", "last_purchase", "churn_date", "days_left", "recency",
        "cluster_median_delta", "lifetime_spend", "return_frequency", "return_value_ratio"), out)


def relabel_with_measured_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn labels under the purchase gaps measured on this log, next to those of the given policy.

    Stores the measured policy and the customer matrix built with it.
    """
    clean, policy = prepared(spark, data_dir), read_cadence_policy(spark, data_dir)
    out = output_path(spark, data_dir, f"measured-{files_fingerprint(spark, clean)}")
    if not current_version(spark, f"{out}/customer_matrix"):
        found = I.cadence_policy_from(I.interval_stats(clean)).select("cluster", "median_days", "window_days")
        found = write_and_reload(found, f"{out}/cadence_policy")
        write_and_reload(FE.customer_matrix(clean, FE.snapshot_of(clean), found, keep_cadence=True), f"{out}/customer_matrix")
    measured = F.broadcast(read_table(spark, f"{out}/cadence_policy").select(  # one row per segment
        F.col("cluster").alias("dominant_cluster"), "median_days"))
    before = FE.churn_labels(clean, FE.snapshot_of(clean), policy).select(
        "customer_id", F.col("is_churned").alias("previous_is_churned"))
    return (read_table(spark, f"{out}/customer_matrix").join(measured, "dominant_cluster", "left").join(before, "customer_id")
            .select("customer_id", "dominant_cluster", F.coalesce("median_days", F.lit(FE.FALLBACK_MEDIAN_DAYS)).alias("median_days"),
                    "window_days", "cluster_median_delta", "is_churned", "previous_is_churned"))
