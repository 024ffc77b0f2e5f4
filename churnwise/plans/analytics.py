"""Analyses of the customer matrix: balance, medians, correlations, distributions,
fences, churn by segment and country, window sensitivity and a backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import ntz_literal
from churnwise.operators import features as FE
from churnwise.operators import stats as S
from churnwise.plans.cleaning import PREPARE_TRANSACTIONS_SQL
from churnwise.plans.customers import LABELLED_SQL_PREFIX, customer_matrix, matrix_with_cadence
from churnwise.plans.profiling import STANDARD_VIEW_CTE, standard_view
from churnwise.session import output_path
from churnwise.sources.sinks import write_and_reload
from churnwise.sources.tables import read_cadence_policy, read_invoice_lines

CORRELATION_COLUMNS = ["recency", "frequency", "lifetime_spend", "total_line_items", "aov", "tenure_days",
                       "purchase_velocity", "return_frequency", "return_value_ratio",
                       "cluster_median_delta", "financial_momentum", "lifespan_consistency", "is_churned"]
BOX_MEASURES = ["frequency", "lifetime_spend", "cluster_median_delta", "financial_momentum",
                "lifespan_consistency"]
DENSITY_MEASURES = ["tenure_days", "aov"]
MEDIAN_COLUMNS = ["recency", "frequency", "lifetime_spend", "aov", "tenure_days"]
SENSITIVITY_WINDOWS = [139, 158, 160, 269]
RECENCY_BINS = 40
BACKTEST_SNAPSHOTS = 6
BACKTEST_STEP_DAYS = 30
FENCE_QUANTILE = 0.9995
AOV_QUANTILE = 0.95

_M = LABELLED_SQL_PREFIX + ", m AS (SELECT * FROM labelled)\n"

CHURN_CLASS_BALANCE_SQL = _M + """
SELECT is_churned, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM m GROUP BY is_churned
"""

CHURN_CLASS_MEDIANS_SQL = _M + "SELECT is_churned, " + ", ".join(
    f"round_even(median({c}), 2) AS {c}" for c in MEDIAN_COLUMNS) + " FROM m GROUP BY is_churned"


def _spend_columns() -> list[str]:
    return [FE.spend_column(i) for i in [-1, *FE.DEFAULT_CLUSTER_IDS]]


def _correlation_sql() -> str:
    cols = sorted(CORRELATION_COLUMNS + _spend_columns())
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN stddev_samp({a}) = 0 OR "
                f"stddev_samp({b}) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp({a}, {b}) / "
                f"(stddev_samp({a}) * stddev_samp({b})))) END AS correlation FROM m")
    return _M + "\nUNION ALL\n".join(parts)


FEATURE_CORRELATIONS_SQL = _correlation_sql()

RECENCY_HISTOGRAM_SQL = _M + f"""
, r AS (SELECT CAST(min(recency) AS DOUBLE) AS lo, CAST(max(recency) AS DOUBLE) AS hi,
               (max(recency) - min(recency)) / {RECENCY_BINS}.0 AS w FROM m),
edges AS (
  SELECT CAST(b.range AS INTEGER) AS bin, r.w, CASE WHEN r.w > 0 THEN r.lo + (b.range - 1) * r.w ELSE r.lo END AS lower,
         CASE WHEN b.range = {RECENCY_BINS} THEN r.hi WHEN r.w > 0 THEN r.lo + b.range * r.w ELSE r.hi END AS upper
  FROM r, range(1, {RECENCY_BINS + 1}) b
), counts AS (
  SELECT m.is_churned, e.bin, count(*) AS n FROM m JOIN edges e
    ON CASE WHEN e.w > 0 THEN m.recency >= e.lower AND (m.recency < e.upper OR e.bin = {RECENCY_BINS}) ELSE e.bin = 1 END
  GROUP BY 1, 2
), labels AS (SELECT DISTINCT is_churned FROM m)
SELECT l.is_churned, e.bin, e.lower, e.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS customers
FROM labels l CROSS JOIN edges e LEFT JOIN counts c ON l.is_churned = c.is_churned AND e.bin = c.bin
"""


def _box_sql() -> str:
    longs = "\nUNION ALL ".join(f"SELECT '{c}' AS measure, is_churned, CAST({c} AS DOUBLE) AS x FROM m"
                                for c in BOX_MEASURES)
    return _M + f"""
, long AS ({longs}),
q AS (
  SELECT measure, is_churned, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM long GROUP BY 1, 2
)
SELECT q.measure, q.is_churned, q.n, q.q1, q.median, q.q3,
       min(l.x) FILTER (WHERE l.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.x) FILTER (WHERE l.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE l.x < q.q1 - 1.5 * (q.q3 - q.q1) OR l.x > q.q3 + 1.5 * (q.q3 - q.q1))
         AS outliers
FROM q JOIN long l ON q.measure = l.measure AND q.is_churned = l.is_churned
GROUP BY q.measure, q.is_churned, q.n, q.q1, q.median, q.q3
"""


BOX_STATS_SQL = _box_sql()


def _density_sql() -> str:
    longs = "\nUNION ALL ".join(f"SELECT '{c}' AS measure, is_churned, CAST({c} AS DOUBLE) AS x FROM m"
                                for c in DENSITY_MEASURES)
    return _M + f"""
, long AS ({longs}),
g AS (
  SELECT measure, is_churned, count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS h,
         min(x) AS lo, max(x) AS hi
  FROM long GROUP BY 1, 2 HAVING count(x) >= 2 AND stddev_samp(x) > 0
), grid AS (
  SELECT g.*, CAST(p.range AS INTEGER) AS point_no,
         (g.lo - 3 * g.h) + (p.range - 1) * ((g.hi + 3 * g.h) - (g.lo - 3 * g.h)) / 199.0 AS px
  FROM g, range(1, 201) p
)
SELECT grid.measure, grid.is_churned, grid.point_no, grid.px AS x,
       sum(exp(-((grid.px - l.x) / grid.h) * ((grid.px - l.x) / grid.h) / 2)) / (grid.h * sqrt(2 * pi()))
         / any_value(grid.n) AS density,
       grid.h AS bandwidth
FROM grid JOIN long l ON grid.measure = l.measure AND grid.is_churned = l.is_churned
GROUP BY grid.measure, grid.is_churned, grid.point_no, grid.px, grid.h
"""


FEATURE_DENSITY_SQL = _density_sql()

QUANTILE_FENCES_SQL = LABELLED_SQL_PREFIX + ", " + STANDARD_VIEW_CTE + f""",
v AS (SELECT quantity, CASE WHEN isnan(quantity * price) THEN NULL ELSE quantity * price END AS value
      FROM standard)
SELECT 'sales' AS side, 'quantity' AS measure, {FENCE_QUANTILE} AS quantile,
       quantile_cont(CAST(quantity AS DOUBLE), {FENCE_QUANTILE}) AS fence FROM v WHERE quantity >= 0
UNION ALL SELECT 'sales', 'value', {FENCE_QUANTILE}, quantile_cont(value, {FENCE_QUANTILE})
  FROM v WHERE quantity >= 0
UNION ALL SELECT 'returns', 'quantity', {FENCE_QUANTILE}, quantile_cont(CAST(abs(quantity) AS DOUBLE), {FENCE_QUANTILE})
  FROM v WHERE quantity < 0
UNION ALL SELECT 'returns', 'value', {FENCE_QUANTILE}, quantile_cont(abs(value), {FENCE_QUANTILE})
  FROM v WHERE quantity < 0
UNION ALL SELECT 'customers', 'aov', {AOV_QUANTILE}, quantile_cont(aov, {AOV_QUANTILE}) FROM labelled
"""

CHURN_BY_SEGMENT_COUNTRY_SQL = _M + """
SELECT CAST(dominant_cluster AS INTEGER) AS dominant_cluster, country, count(*) AS customers,
       CAST(sum(is_churned) AS BIGINT) AS churned, sum(is_churned) / count(*) AS churn_rate,
       avg(lifetime_spend) AS mean_lifetime_spend
FROM m GROUP BY dominant_cluster, country
"""

CHURN_WINDOW_SENSITIVITY_SQL = _M + """
, w AS (SELECT range AS window_days FROM range(139, 270) WHERE range IN (139, 158, 160, 269))
SELECT CAST(m.dominant_cluster AS INTEGER) AS dominant_cluster, CAST(w.window_days AS INTEGER) AS window_days,
       count(*) AS customers,
       count(*) FILTER (WHERE n.next_purchase IS NULL OR n.next_purchase > snap.s + to_days(CAST(w.window_days AS INTEGER))) AS churned,
       count(*) FILTER (WHERE n.next_purchase IS NULL OR n.next_purchase > snap.s + to_days(CAST(w.window_days AS INTEGER)))
         / count(*) AS churn_rate
FROM m CROSS JOIN snap CROSS JOIN w LEFT JOIN next_sale n ON m.customer_id = n.customer_id
GROUP BY 1, 2
"""


def matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_matrix(spark, data_dir)


def churn_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of churned and retained customers."""
    counts = matrix(spark, data_dir).groupBy("is_churned").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy(F.lit(0)))  # one row per label
    return counts.withColumn("pct", 100.0 * F.col("customers") / total)


def churn_class_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median recency, frequency, spend, order value and tenure per label."""
    long = S.long_measures(matrix(spark, data_dir), MEDIAN_COLUMNS, keep=["is_churned"])
    medians = S.exact_quantiles(long, ["is_churned", "measure"], "x", [0.5])
    return medians.groupBy("is_churned").agg(
        *[F.bround(F.max(F.when(F.col("measure") == c, F.col("_q")[0])), 2).alias(c) for c in MEDIAN_COLUMNS])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of main features, label and segment spends."""
    m = matrix(spark, data_dir)
    cols = CORRELATION_COLUMNS + [c for c in m.columns if c.startswith("spend_cluster_")]
    return S.pearson_pairs(m, cols)


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width recency bins per churn label, shared edges."""
    long = matrix(spark, data_dir).select("is_churned", F.lit("recency").alias("measure"),
                                          F.col("recency").cast("double").alias("x"))
    hist = S.equal_width_histogram(long, "measure", "x", {"recency": RECENCY_BINS}, ["is_churned"],
                                   count_name="customers")
    return hist.select("is_churned", "bin", "lower", "upper", "customers")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of key features per churn label."""
    long = S.long_measures(matrix(spark, data_dir), BOX_MEASURES, keep=["is_churned"])
    out = S.box_stats(long, ["measure", "is_churned"])
    return out.select("measure", "is_churned", "n", "q1", "median", "q3", "lower_whisker",
                      "upper_whisker", "outliers")


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves of tenure and order value per churn label."""
    long = S.long_measures(matrix(spark, data_dir), DENSITY_MEASURES, keep=["is_churned"])
    return S.gaussian_density(long, ["measure", "is_churned"]).select(
        "measure", "is_churned", "point_no", "x", "density", "bandwidth")


def fence_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (side, measure, x, quantile) rows the fences are taken over."""
    std = standard_view(read_invoice_lines(spark, data_dir))
    q = F.col("quantity")
    value = q * F.col("price")
    value = F.when(~F.isnan(value), value)
    side = F.when(q >= 0, F.lit("sales")).otherwise(F.lit("returns"))
    sign = F.when(q >= 0, F.lit(1)).otherwise(F.lit(-1))
    lines = std.select(side.alias("side"), (q * sign).cast("double").alias("quantity"),
                       (value * sign).alias("value"))
    long = S.long_measures(lines, ["quantity", "value"], keep=["side"]).withColumn("quantile",
                                                                                  F.lit(FENCE_QUANTILE))
    aov = matrix(spark, data_dir).select(F.lit("customers").alias("side"), F.lit("aov").alias("measure"),
                                         F.col("aov").alias("x"), F.lit(AOV_QUANTILE).alias("quantile"))
    return long.unionByName(aov)


def _fences(spark: SparkSession, data_dir: str, approximate: bool) -> DataFrame:
    inputs = fence_inputs(spark, data_dir).filter(F.col("x").isNotNull())
    frame = spark.createDataFrame([("sales", "quantity", FENCE_QUANTILE), ("sales", "value", FENCE_QUANTILE),
                                   ("returns", "quantity", FENCE_QUANTILE), ("returns", "value", FENCE_QUANTILE),
                                   ("customers", "aov", AOV_QUANTILE)], "side string, measure string, quantile double")
    levels = [FENCE_QUANTILE, AOV_QUANTILE]
    keys = ["side", "measure", "quantile"]
    both = (inputs.groupBy(*keys).agg(S.approx_quantiles("x", levels).alias("_q")) if approximate
            else S.exact_quantiles(inputs, keys, "x", levels))
    per = (both.withColumn("fence", F.when(F.col("quantile") == F.lit(FENCE_QUANTILE), F.col("_q")[0])
                             .otherwise(F.col("_q")[1]).cast("double")))
    return frame.join(F.broadcast(per), ["side", "measure", "quantile"], "left") \
                .select("side", "measure", "quantile", "fence")


def quantile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 99.95% fences of quantity and value for sales and returns, and p95 of order value."""
    return _fences(spark, data_dir, approximate=False)


def approx_quantile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fences from bounded-memory approximate quantiles."""
    return _fences(spark, data_dir, approximate=True)


def churn_by_segment_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and mean spend by dominant segment and country."""
    _, _, m = matrix_with_cadence(spark, data_dir)
    return (m.groupBy("dominant_cluster", "country")
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("is_churned").cast("bigint").alias("churned"),
                  F.avg("lifetime_spend").alias("mean_lifetime_spend"))
             .withColumn("churn_rate", F.col("churned") / F.col("customers"))
             .select("dominant_cluster", "country", "customers", "churned", "churn_rate", "mean_lifetime_spend"))


def churn_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per dominant segment under each candidate label window."""
    clean, snapshot, m = matrix_with_cadence(spark, data_dir)
    nxt = FE.next_purchase(clean, snapshot)
    s = ntz_literal(snapshot)
    joined = m.select("customer_id", "dominant_cluster").join(nxt, "customer_id", "left")
    churned = {w: F.count_if(F.col("next_purchase").isNull()
                             | (F.col("next_purchase") > s + F.make_dt_interval(days=F.lit(w))))
               for w in SENSITIVITY_WINDOWS}
    agg = joined.groupBy("dominant_cluster").agg(F.count(F.lit(1)).alias("customers"),
                                                 *[c.alias(f"w{w}") for w, c in churned.items()])
    rows = F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(f"w{w}").alias("churned"))
                     for w in SENSITIVITY_WINDOWS])
    return (agg.select("dominant_cluster", "customers", F.inline(rows))
               .select("dominant_cluster", "window_days", "customers", "churned",
                       (F.col("churned") / F.col("customers")).alias("churn_rate")))


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer matrix at six snapshots 30 days apart, written partitioned by
    snapshot, and its population, churn and core feature means per snapshot."""
    clean, snapshot0, _ = matrix_with_cadence(spark, data_dir)
    policy = read_cadence_policy(spark, data_dir)
    parts = []
    for j in range(BACKTEST_SNAPSHOTS):
        snap = snapshot0 - dt.timedelta(days=BACKTEST_STEP_DAYS * j)
        parts.append(FE.customer_matrix(clean, snap, policy).withColumns({
            "j": F.lit(j), "snapshot_at": ntz_literal(snap),
            "snapshot": F.lit(snap.strftime("%Y-%m-%dT%H-%M-%S"))}))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    path = output_path(spark, data_dir, "backtest_matrices")
    stored = write_and_reload(stacked, path, partition_by=["snapshot"])
    return (stored.groupBy("j", "snapshot_at")
                  .agg(F.count(F.lit(1)).alias("customers"), F.sum("is_churned").cast("bigint").alias("churned"),
                       F.avg("recency").alias("mean_recency"), F.avg("frequency").alias("mean_frequency"),
                       F.avg("lifetime_spend").alias("mean_lifetime_spend"))
                  .select(F.col("j").cast("int"), F.col("snapshot_at").alias("snapshot"), "customers", "churned",
                          "mean_recency", "mean_frequency", "mean_lifetime_spend"))


CHURN_BACKTEST_SQL = f"""
WITH clean AS ({PREPARE_TRANSACTIONS_SQL}),
snaps AS (
  SELECT t.range AS j, max(c.invoice_date) - INTERVAL 269 DAY - to_days(CAST(30 * t.range AS INTEGER)) AS s
  FROM clean c, range(0, {BACKTEST_SNAPSHOTS}) t GROUP BY t.range
), hist AS (SELECT s.j, s.s, c.* FROM clean c JOIN snaps s ON c.invoice_date <= s.s),
per AS (
  SELECT j, customer_id, any_value(s) AS s,
         date_sub('day', max(invoice_date) FILTER (WHERE quantity > 0), any_value(s)) AS recency,
         count(DISTINCT invoice) FILTER (WHERE quantity > 0) AS frequency,
         sum(monetary_value) AS spend,
         sum(CASE WHEN cluster = 0 THEN monetary_value ELSE 0 END) AS s0,
         sum(CASE WHEN cluster = 1 THEN monetary_value ELSE 0 END) AS s1,
         sum(CASE WHEN cluster = 2 THEN monetary_value ELSE 0 END) AS s2
  FROM hist GROUP BY j, customer_id HAVING count(*) FILTER (WHERE quantity > 0) > 0
), dom AS (
  SELECT *, CASE WHEN s0 >= s1 AND s0 >= s2 THEN 0 WHEN s1 >= s2 THEN 1 ELSE 2 END AS dc FROM per
), win AS (
  SELECT d.*, coalesce(p.window_days, 160) AS wd FROM dom d LEFT JOIN cadence_policy p ON p.cluster = d.dc
), nxt AS (
  SELECT s.j, c.customer_id, min(c.invoice_date) AS np
  FROM clean c JOIN snaps s ON c.invoice_date > s.s WHERE c.quantity > 0 GROUP BY 1, 2
), lab AS (
  SELECT w.*, CASE WHEN n.np <= w.s + to_days(CAST(w.wd AS INTEGER)) THEN 0 ELSE 1 END AS churned
  FROM win w LEFT JOIN nxt n ON w.j = n.j AND w.customer_id = n.customer_id
)
SELECT CAST(j AS INTEGER) AS j, any_value(s) AS snapshot, count(*) AS customers,
       CAST(sum(churned) AS BIGINT) AS churned, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       avg(spend) AS mean_lifetime_spend
FROM lab GROUP BY j
"""


RFM_MEASURES = {"recency": -1, "frequency": 1, "lifetime_spend": 1}  # direction in which a score rises


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5, 5 best) per customer.

    Quintile edges are approximate quantiles over all customers (four numbers
    per measure); a customer's score counts the edges it beats, so tied
    values share a score and no global ranking is needed.  Recent buyers score
    high on recency.
    """
    m = matrix(spark, data_dir)
    edges = m.agg(*[F.percentile_approx(F.col(c).cast("double"), [0.2, 0.4, 0.6, 0.8], S.APPROX_ACCURACY).alias(c)
                    for c in RFM_MEASURES]).first()
    scores = {}
    for c, sign in RFM_MEASURES.items():
        x = F.col(c).cast("double")
        above = sum(F.when(x > F.lit(float(e)), 1).otherwise(0) for e in edges[c])
        scores[f"{c[0]}_score" if c != "lifetime_spend" else "m_score"] = (
            (above + 1) if sign > 0 else (5 - above)).cast("int")
    out = m.select("customer_id", "recency", "frequency", "lifetime_spend", *[v.alias(k) for k, v in scores.items()])
    return out.withColumn("rfm_cell", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                               F.col("m_score").cast("string"))) \
              .withColumn("rfm_total", F.col("r_score") + F.col("f_score") + F.col("m_score"))
