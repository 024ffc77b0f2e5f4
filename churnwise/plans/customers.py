"""Customer stage: snapshot features, churn labels and the customer matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import ntz_literal
from churnwise.operators import cleaning as C
from churnwise.operators import features as FE
from churnwise.operators.segmentation import DEFAULT_KS
from churnwise.plans.cleaning import PREPARE_TRANSACTIONS_SQL, prepared
from churnwise.plans.segmentation import fit_segments, renumber_by_cadence
from churnwise.session import output_path
from churnwise.sources.paths import files_fingerprint, path_exists
from churnwise.sources.sinks import current_version, read_table, record_metrics, write_and_reload
from churnwise.sources.tables import read_cadence_policy, read_invoice_lines

# DuckDB reference: snapshot, history and the per-customer features over a
# clean-lines relation named ``clean`` and the ``cadence_policy`` table.
_FEATURES_CTES = r"""
snap AS (SELECT max(invoice_date) - INTERVAL 269 DAY AS s FROM clean),
hist AS (SELECT c.* FROM clean c, snap WHERE c.invoice_date <= snap.s),
sales AS (
  SELECT h.customer_id,
         date_sub('day', max(h.invoice_date), any_value(snap.s)) AS recency,
         count(DISTINCT h.invoice) AS frequency,
         date_sub('day', min(h.invoice_date), any_value(snap.s)) AS tenure_days
  FROM hist h, snap WHERE h.quantity > 0 GROUP BY h.customer_id
), rets AS (
  SELECT h.customer_id,
         date_sub('day', max(h.invoice_date), any_value(snap.s)) AS return_recency,
         count(DISTINCT h.invoice) AS return_frequency,
         sum(-h.monetary_value) AS total_return_value,
         avg(-h.monetary_value) AS avg_return_value,
         count(*) AS total_return_line_items,
         avg(-h.quantity) AS avg_return_quantity_per_line
  FROM hist h, snap WHERE h.quantity < 0 GROUP BY h.customer_id
), overall AS (
  SELECT customer_id, sum(monetary_value) AS lifetime_spend,
         avg(quantity) AS avg_quantity_per_line, count(*) AS total_line_items,
         sum(CASE WHEN cluster = -1 THEN monetary_value ELSE 0 END) AS spend_cluster_unclassified,
         sum(CASE WHEN cluster = 0 THEN monetary_value ELSE 0 END) AS spend_cluster_0,
         sum(CASE WHEN cluster = 1 THEN monetary_value ELSE 0 END) AS spend_cluster_1,
         sum(CASE WHEN cluster = 2 THEN monetary_value ELSE 0 END) AS spend_cluster_2
  FROM hist GROUP BY customer_id
), country_counts AS (
  SELECT customer_id, country, count(*) AS n FROM hist WHERE country IS NOT NULL GROUP BY 1, 2
), modal AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC) AS rn
    FROM country_counts) WHERE rn = 1
), base AS (
  SELECT o.customer_id, o.lifetime_spend, o.avg_quantity_per_line,
         CAST(o.total_line_items AS BIGINT) AS total_line_items,
         coalesce(m.country, 'Unknown') AS country,
         CAST(s.recency AS BIGINT) AS recency, CAST(s.frequency AS BIGINT) AS frequency,
         CAST(coalesce(r.return_recency, 270) AS BIGINT) AS return_recency,
         CAST(coalesce(r.return_frequency, 0) AS BIGINT) AS return_frequency,
         coalesce(r.total_return_value, 0.0) AS total_return_value,
         coalesce(r.avg_return_value, 0.0) AS avg_return_value,
         CAST(coalesce(r.total_return_line_items, 0) AS BIGINT) AS total_return_line_items,
         coalesce(r.avg_return_quantity_per_line, 0.0) AS avg_return_quantity_per_line,
         CAST(s.tenure_days AS BIGINT) AS tenure_days,
         o.lifetime_spend / s.frequency AS aov,
         CAST(s.frequency AS DOUBLE) / greatest(s.tenure_days, 1) AS purchase_velocity,
         coalesce(r.total_return_value, 0.0) / greatest(o.lifetime_spend, 1.0) AS return_value_ratio,
         o.spend_cluster_unclassified, o.spend_cluster_0, o.spend_cluster_1, o.spend_cluster_2,
         CASE WHEN o.spend_cluster_0 >= o.spend_cluster_1 AND o.spend_cluster_0 >= o.spend_cluster_2 THEN 0
              WHEN o.spend_cluster_1 >= o.spend_cluster_2 THEN 1 ELSE 2 END AS dominant_cluster
  FROM overall o JOIN sales s ON o.customer_id = s.customer_id
  LEFT JOIN rets r ON o.customer_id = r.customer_id
  LEFT JOIN modal m ON o.customer_id = m.customer_id
), feats AS (
  SELECT b.*, coalesce(p.median_days, 32.0) AS median_days,
         CAST(coalesce(p.window_days, 160) AS INTEGER) AS window_days,
         b.recency / coalesce(p.median_days, 32.0) AS cluster_median_delta,
         b.lifetime_spend / greatest(b.recency, 1) AS financial_momentum,
         CAST(b.frequency * b.tenure_days AS BIGINT) AS lifespan_consistency
  FROM base b LEFT JOIN cadence_policy p ON p.cluster = b.dominant_cluster
), next_sale AS (
  SELECT c.customer_id, min(c.invoice_date) AS next_purchase
  FROM clean c, snap WHERE c.invoice_date > snap.s AND c.quantity > 0 GROUP BY c.customer_id
), labelled AS (
  SELECT f.*, CAST(CASE WHEN n.next_purchase <= snap.s + to_days(f.window_days) THEN 0 ELSE 1 END
                   AS INTEGER) AS is_churned
  FROM feats f CROSS JOIN snap LEFT JOIN next_sale n ON f.customer_id = n.customer_id
)
"""

FEATURE_SELECT_SQL = """customer_id, lifetime_spend, avg_quantity_per_line, total_line_items, country,
  recency, frequency, return_recency, return_frequency, total_return_value, avg_return_value,
  total_return_line_items, avg_return_quantity_per_line, tenure_days, aov, purchase_velocity,
  return_value_ratio, spend_cluster_unclassified, spend_cluster_0, spend_cluster_1, spend_cluster_2,
  cluster_median_delta, financial_momentum, lifespan_consistency"""


def with_clean_cte(clean_sql: str) -> str:
    return f"WITH clean AS ({clean_sql}),\n{_FEATURES_CTES}"


CUSTOMER_FEATURES_SQL = with_clean_cte(PREPARE_TRANSACTIONS_SQL) + f"SELECT {FEATURE_SELECT_SQL} FROM feats"

CHURN_LABELS_SQL = (with_clean_cte(PREPARE_TRANSACTIONS_SQL)
                    + "SELECT customer_id, CAST(dominant_cluster AS INTEGER) AS dominant_cluster, "
                      "window_days, is_churned FROM labelled")

CUSTOMER_MATRIX_SQL = (with_clean_cte(PREPARE_TRANSACTIONS_SQL)
                       + f"SELECT {FEATURE_SELECT_SQL}, is_churned FROM labelled")

SNAPSHOT_BOUNDARY_SQL = f"""
WITH clean AS ({PREPARE_TRANSACTIONS_SQL}),
snap AS (SELECT max(invoice_date) AS max_date, max(invoice_date) - INTERVAL 269 DAY AS s FROM clean)
SELECT any_value(snap.max_date) AS max_date, any_value(snap.s) AS snapshot,
       count(*) FILTER (WHERE c.invoice_date <= snap.s) AS history_rows,
       count(*) FILTER (WHERE c.invoice_date > snap.s) AS future_rows,
       count(DISTINCT c.customer_id) FILTER (WHERE c.invoice_date <= snap.s) AS history_customers,
       count(DISTINCT c.customer_id) FILTER (WHERE c.invoice_date > snap.s) AS future_customers
FROM clean c, snap
"""

MODAL_COUNTRY_SQL = f"""
WITH clean AS ({PREPARE_TRANSACTIONS_SQL}),
snap AS (SELECT max(invoice_date) - INTERVAL 269 DAY AS s FROM clean),
hist AS (SELECT c.* FROM clean c, snap WHERE c.invoice_date <= snap.s),
counts AS (SELECT customer_id, country, count(*) AS n FROM hist WHERE country IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn FROM counts)
SELECT h.customer_id, coalesce(r.country, 'Unknown') AS country,
       CAST(count(DISTINCT h.country) AS BIGINT) AS countries
FROM hist h LEFT JOIN ranked r ON h.customer_id = r.customer_id AND r.rn = 1
GROUP BY h.customer_id, r.country
"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot features per customer, 269 days before the last clean line."""
    clean = prepared(spark, data_dir)
    return FE.customer_features(clean, FE.snapshot_of(clean), read_cadence_policy(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant segment, its label window and the churn flag per customer."""
    clean = prepared(spark, data_dir)
    return FE.churn_labels(clean, FE.snapshot_of(clean), read_cadence_policy(spark, data_dir))


def build_customer_matrix(spark: SparkSession, clean: DataFrame, policy: DataFrame, out_dir: str,
                          cluster_ids: Sequence[int] = FE.DEFAULT_CLUSTER_IDS,
                          job: str = "customer_matrix") -> DataFrame:
    """Build, store and return the customer matrix from a stored clean table."""
    snapshot = FE.snapshot_of(clean)
    matrix = FE.customer_matrix(clean, snapshot, policy, cluster_ids)
    stored = write_and_reload(matrix, f"{out_dir}/customer_matrix")
    stats = stored.agg(F.count(F.lit(1)).alias("n"), F.avg("is_churned").alias("rate")).first()
    record_metrics(spark, f"{out_dir}/metrics", job,
                   {"customers": stats["n"], "churn_rate_pct": 100.0 * (stats["rate"] or 0.0),
                    "snapshot": snapshot.isoformat(sep=" ")})
    return stored


def customer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer analytical data set: features plus the churn label.

    Starts from the stored clean table and writes the matrix with its churn rate.  The
    folder is named by the files of that table and of the cadence policy: unchanged, the
    stored matrix is read as it is; changed, a new one is written beside it.
    """
    clean, policy = prepared(spark, data_dir), read_cadence_policy(spark, data_dir)
    out = output_path(spark, data_dir, f"matrix-{files_fingerprint(spark, clean, policy)}")
    if path_exists(spark, f"{out}/metrics"):
        return read_table(spark, f"{out}/customer_matrix")
    return build_customer_matrix(spark, clean, policy, out)


def leak_free_customer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer matrix that knows nothing of the time after its snapshot but the label.

    Mean prices, product segments and their order by purchase gap are learned from lines
    up to the snapshot.  Spend columns of segments that the fit does not have are 0.
    The segment model and its ids are stored beside the matrix.
    """
    raw, policy = read_invoice_lines(spark, data_dir), read_cadence_policy(spark, data_dir)
    snapshot = FE.snapshot_of(prepared(spark, data_dir))
    out = output_path(spark, data_dir, f"leak-free-{files_fingerprint(spark, raw, policy)}")
    if current_version(spark, f"{out}/customer_matrix"):
        return read_table(spark, f"{out}/customer_matrix")
    lines = write_and_reload(C.clean_lines(raw, learn_until=snapshot), f"{out}/clean_lines")
    past = FE.history(lines, snapshot)
    fitted = fit_segments(spark, C.drop_net_returned_pairs(past), out, job="leak_free_customer_matrix")
    ids = write_and_reload(renumber_by_cadence(past, fitted, policy), f"{out}/segment_ids")
    lookup = fitted.select("stock_code", F.col("cluster").alias("fitted_cluster")).join(ids, "fitted_cluster")
    segments = range(ids.count())
    matrix = FE.customer_matrix(C.attach_cluster(lines, lookup), snapshot, policy, segments, keep_cadence=True)
    every = range(max(DEFAULT_KS))
    matrix = matrix.withColumns({FE.spend_column(i): F.lit(0.0) for i in every if i not in segments})
    return write_and_reload(matrix.select(*FE.feature_columns(every), "dominant_cluster", "window_days", "is_churned"),
                            f"{out}/customer_matrix")


def snapshot_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot and how the clean log splits around it (one row)."""
    clean = prepared(spark, data_dir)
    latest = FE.latest_invoice_date(clean)
    snap = FE.snapshot_of(clean)
    s = ntz_literal(snap)
    before = F.col("invoice_date") <= s
    return clean.agg(
        ntz_literal(latest).alias("max_date"),
        s.alias("snapshot"),
        F.count_if(before).alias("history_rows"),
        F.count_if(~before).alias("future_rows"),
        F.count_distinct(F.when(before, F.col("customer_id"))).alias("history_customers"),
        F.count_distinct(F.when(~before, F.col("customer_id"))).alias("future_customers"),
    )


def modal_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most frequent country before the snapshot."""
    clean = prepared(spark, data_dir)
    return FE.modal_country(FE.history(clean, FE.snapshot_of(clean)))


def matrix_with_cadence(spark: SparkSession, data_dir: str):
    """(stored clean table, snapshot, lazy matrix with dominant segment and window)."""
    clean = prepared(spark, data_dir)
    snapshot = FE.snapshot_of(clean)
    matrix = FE.customer_matrix(clean, snapshot, read_cadence_policy(spark, data_dir), keep_cadence=True)
    return clean, snapshot, matrix


LABELLED_SQL_PREFIX = with_clean_cte(PREPARE_TRANSACTIONS_SQL)
