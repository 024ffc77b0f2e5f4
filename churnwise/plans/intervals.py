"""Purchase-cadence jobs: the evidence behind the cadence policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import FALLBACK_MEDIAN_DAYS, FALLBACK_WINDOW_DAYS
from churnwise.operators import intervals as I
from churnwise.plans.cleaning import PREPARE_TRANSACTIONS_SQL, prepared
from churnwise.session import output_path
from churnwise.sources.paths import files_fingerprint
from churnwise.sources.sinks import current_version, read_table, write_table
from churnwise.sources.tables import read_cadence_policy

_INTERVAL_CTES = f"""
clean AS ({PREPARE_TRANSACTIONS_SQL}),
sales AS (SELECT * FROM clean WHERE quantity > 0 AND cluster <> -1),
buyers AS (
  SELECT cluster, customer_id, count(DISTINCT invoice) AS invoices,
         count(DISTINCT invoice_date) AS purchase_times
  FROM sales GROUP BY cluster, customer_id HAVING count(DISTINCT invoice) >= 2
), times AS (
  SELECT DISTINCT s.cluster, s.customer_id, s.invoice_date
  FROM sales s SEMI JOIN buyers b ON s.cluster = b.cluster AND s.customer_id = b.customer_id
), gaps AS (
  SELECT cluster, customer_id, invoice_date,
         date_sub('microsecond', lag(invoice_date) OVER (PARTITION BY cluster, customer_id
                                                         ORDER BY invoice_date), invoice_date)
           / 86400000000.0 AS gap_days
  FROM times
), kept_gaps AS (SELECT * FROM gaps WHERE gap_days IS NOT NULL),
stats AS (
  SELECT b.cluster, quantile_cont(g.gap_days, 0.5) AS p50, quantile_cont(g.gap_days, 0.9) AS p90,
         quantile_cont(g.gap_days, 0.95) AS p95, count(g.gap_days) AS gap_count,
         count(DISTINCT b.customer_id) AS repeat_buyers
  FROM buyers b LEFT JOIN kept_gaps g ON b.cluster = g.cluster AND b.customer_id = g.customer_id
  GROUP BY b.cluster
)
"""

REPEAT_BUYERS_SQL = f"WITH {_INTERVAL_CTES} SELECT cluster, customer_id, invoices, purchase_times FROM buyers"

PURCHASE_INTERVALS_SQL = f"WITH {_INTERVAL_CTES} SELECT cluster, customer_id, invoice_date, gap_days FROM kept_gaps"

SEGMENT_INTERVAL_STATS_SQL = f"""WITH {_INTERVAL_CTES}
SELECT CAST(cluster AS INTEGER) AS cluster, p50, p90, p95, CAST(gap_count AS BIGINT) AS gap_count,
       CAST(repeat_buyers AS BIGINT) AS repeat_buyers FROM stats"""

DERIVE_CADENCE_POLICY_SQL = f"""WITH {_INTERVAL_CTES}
SELECT CAST(cluster AS INTEGER) AS cluster,
       CAST(row_number() OVER (ORDER BY p50, cluster) - 1 AS INTEGER) AS rank,
       p50 AS median_days, CAST(greatest(1, ceil(p90)) AS INTEGER) AS window_days
FROM stats WHERE p50 IS NOT NULL"""

REPURCHASE_SURVIVAL_SQL = f"""
WITH clean AS ({PREPARE_TRANSACTIONS_SQL}),
times AS (SELECT DISTINCT cluster, customer_id, invoice_date FROM clean WHERE quantity > 0 AND cluster <> -1),
followed AS (
  SELECT cluster, invoice_date, lead(invoice_date) OVER (PARTITION BY cluster, customer_id ORDER BY invoice_date) AS following
  FROM times
), gaps AS (
  SELECT cluster, following IS NOT NULL AS closed,
         date_sub('microsecond', invoice_date, coalesce(following, (SELECT max(invoice_date) FROM clean))) // 86400000000 AS day
  FROM followed
), days AS (SELECT cluster, unnest(range(max(day) + 1)) AS day FROM gaps GROUP BY cluster),
risk AS (
  SELECT d.cluster, d.day, count(*) AS at_risk, count(*) FILTER (closed AND g.day = d.day) AS bought_again
  FROM days d JOIN gaps g ON g.cluster = d.cluster AND g.day >= d.day GROUP BY ALL
)
SELECT CAST(cluster AS INTEGER) AS cluster, CAST(day AS INTEGER) AS day, at_risk, bought_again,
       product(1 - bought_again / at_risk) OVER (PARTITION BY cluster ORDER BY day) AS survival
FROM risk
"""


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with two or more distinct invoices in a product segment."""
    return I.repeat_buyers(prepared(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive purchase times of each repeat buyer per segment."""
    return I.purchase_intervals(prepared(spark, data_dir))


def segment_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 95th percentile purchase gap per segment."""
    return I.interval_stats(prepared(spark, data_dir))


def approx_interval_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same gap percentiles from a bounded-memory approximate quantile sketch."""
    return I.interval_stats(prepared(spark, data_dir), approximate=True)


def derive_cadence_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cadence policy measured from the log, segments ranked by median gap."""
    return I.cadence_policy_from(I.interval_stats(prepared(spark, data_dir)))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers have not bought again so many days after a purchase, per segment.

    The days after which half and a tenth of them are left are stored beside the curve.
    """
    clean = prepared(spark, data_dir)
    out = output_path(spark, data_dir, f"survival-{files_fingerprint(spark, clean)}")
    if not current_version(spark, f"{out}/days_left"):
        write_table(I.repurchase_survival(clean), f"{out}/curve")
        write_table(I.days_until_share_left(read_table(spark, f"{out}/curve")), f"{out}/days_left")
    return read_table(spark, f"{out}/curve")


def cadence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase gaps of the last twelve months as seen in each month, next to the cadence policy in use.

    The monthly summaries are stored; later months can be added without reading old lines.
    """
    clean, policy = prepared(spark, data_dir), read_cadence_policy(spark, data_dir)
    out = output_path(spark, data_dir, f"gap-sketches-{files_fingerprint(spark, clean)}")
    if not current_version(spark, out):
        write_table(I.monthly_gap_sketches(I.purchase_intervals(clean)), out)
    return (I.gap_trend(read_table(spark, out)).join(policy.select("cluster", "median_days", "window_days"), "cluster", "left")
            .select("cluster", "month", "gap_count", "p50", "p90",
                    F.coalesce("median_days", F.lit(FALLBACK_MEDIAN_DAYS)).alias("median_days"),
                    F.coalesce("window_days", F.lit(FALLBACK_WINDOW_DAYS)).cast("int").alias("window_days")))
