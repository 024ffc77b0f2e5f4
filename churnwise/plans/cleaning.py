"""Cleaning stage: the clean transaction table, its audit and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import cleaning as C
from churnwise.operators.expand import expand_copies
from churnwise.schemas import CLEAN_LINE_COLUMNS, CLEAN_LINES, INVOICE_LINE_COLUMNS
from churnwise.session import output_path
from churnwise.sources.paths import files_fingerprint, path_exists
from churnwise.sources.sinks import read_table, record_metrics, write_and_reload
from churnwise.sources.tables import read_invoice_lines, read_segment_lookup

# DuckDB reference for the cleaning rules over tables named {source} and {lookup}.
CLEAN_LINES_SQL_TEMPLATE = r"""
WITH typed AS (
  SELECT invoice,
         regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS stock_code,
         CASE WHEN description IS NULL OR description IN ('nan', 'NaN') THEN '' ELSE description END
           AS description,
         quantity, invoice_date,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         customer_id, country
  FROM {source}
  WHERE customer_id IS NOT NULL
), kept AS (
  SELECT DISTINCT * FROM typed
  WHERE stock_code NOT IN ('POST', 'C2', 'M', 'BANK CHARGES', 'TEST001', 'TEST002', 'PADS',
                           'ADJUST', 'D', 'ADJUST2', 'SP1002')
), fill AS (
  SELECT stock_code, avg(price) AS fill_price FROM kept WHERE price > 0 GROUP BY stock_code
), priced AS (
  SELECT k.invoice, k.stock_code, k.description, k.quantity, k.invoice_date,
         CASE WHEN k.price IS NULL OR k.price = 0 THEN f.fill_price ELSE k.price END AS price,
         k.customer_id, k.country
  FROM kept k LEFT JOIN fill f ON k.stock_code = f.stock_code
)
SELECT p.invoice, p.stock_code, p.description, p.quantity, p.invoice_date, p.price,
       p.customer_id, p.country, p.quantity * p.price AS monetary_value,
       CAST(coalesce(l.cluster, -1) AS INTEGER) AS cluster
FROM priced p LEFT JOIN {lookup} l ON p.stock_code = l.stock_code
WHERE p.price > 0 AND NOT (abs(p.price) > 25000 OR abs(p.quantity) > 50000)
"""

PREPARE_TRANSACTIONS_SQL = CLEAN_LINES_SQL_TEMPLATE.format(source="invoice_lines",
                                                           lookup="segment_lookup")

CLEANING_AUDIT_SQL = r"""
WITH typed AS (
  SELECT invoice, regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS stock_code,
         CASE WHEN description IS NULL OR description IN ('nan', 'NaN') THEN '' ELSE description END
           AS description,
         quantity, invoice_date, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         customer_id, country
  FROM invoice_lines
), named AS (SELECT * FROM typed WHERE customer_id IS NOT NULL),
admin_kept AS (
  SELECT * FROM named WHERE stock_code NOT IN ('POST', 'C2', 'M', 'BANK CHARGES', 'TEST001',
    'TEST002', 'PADS', 'ADJUST', 'D', 'ADJUST2', 'SP1002')
), kept AS (SELECT DISTINCT * FROM admin_kept),
fill AS (SELECT stock_code, avg(price) AS fill_price FROM kept WHERE price > 0 GROUP BY stock_code),
priced AS (
  SELECT k.quantity,
         CASE WHEN k.price IS NULL OR k.price = 0 THEN f.fill_price ELSE k.price END AS price
  FROM kept k LEFT JOIN fill f ON k.stock_code = f.stock_code
), positive AS (SELECT * FROM priced WHERE price > 0),
final AS (SELECT * FROM positive WHERE NOT (abs(price) > 25000 OR abs(quantity) > 50000)),
counts AS (
  SELECT 0 AS step_no, 'raw' AS step, (SELECT count(*) FROM invoice_lines) AS rows_after
  UNION ALL SELECT 1, 'drop_anonymous', (SELECT count(*) FROM named)
  UNION ALL SELECT 2, 'normalize_text', (SELECT count(*) FROM named)
  UNION ALL SELECT 3, 'drop_admin_codes', (SELECT count(*) FROM admin_kept)
  UNION ALL SELECT 4, 'dedupe', (SELECT count(*) FROM kept)
  UNION ALL SELECT 5, 'keep_priced', (SELECT count(*) FROM positive)
  UNION ALL SELECT 6, 'drop_extremes', (SELECT count(*) FROM final)
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(coalesce(lag(rows_after) OVER (ORDER BY step_no) - rows_after, 0) AS BIGINT) AS rows_removed
FROM counts
"""

REJECTED_LINES_SQL = r"""
WITH typed AS (
  SELECT invoice, regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS stock_code,
         CASE WHEN description IS NULL OR description IN ('nan', 'NaN') THEN '' ELSE description END
           AS description,
         quantity, invoice_date, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         customer_id, country
  FROM invoice_lines
), named AS (SELECT * FROM typed WHERE customer_id IS NOT NULL),
kept AS (
  SELECT * FROM named WHERE stock_code NOT IN ('POST', 'C2', 'M', 'BANK CHARGES', 'TEST001', 'TEST002',
                                               'PADS', 'ADJUST', 'D', 'ADJUST2', 'SP1002')
), groups AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, count(*) AS n
  FROM kept GROUP BY ALL
), fill AS (SELECT stock_code, avg(price) AS fill_price FROM groups WHERE price > 0 GROUP BY stock_code),
priced AS (
  SELECT g.invoice, g.stock_code, g.description, g.quantity, g.invoice_date,
         CASE WHEN g.price IS NULL OR g.price = 0 THEN f.fill_price ELSE g.price END AS price,
         g.customer_id, g.country
  FROM groups g LEFT JOIN fill f ON g.stock_code = f.stock_code
)
SELECT *, 'anonymous' AS reason FROM typed WHERE customer_id IS NULL
UNION ALL
SELECT *, 'admin_code' FROM named WHERE stock_code IN ('POST', 'C2', 'M', 'BANK CHARGES', 'TEST001', 'TEST002',
                                                       'PADS', 'ADJUST', 'D', 'ADJUST2', 'SP1002')
UNION ALL
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, 'duplicate'
FROM groups, range(1, groups.n) AS copies
UNION ALL
SELECT *, 'unpriced' FROM priced WHERE NOT coalesce(price > 0, false)
UNION ALL
SELECT *, 'extreme' FROM priced WHERE price > 0 AND (abs(price) > 25000 OR abs(quantity) > 50000)
"""

AUDIT_STEPS = [(0, "raw", None), (1, "drop_anonymous", "anonymous"), (2, "normalize_text", None),
               (3, "drop_admin_codes", "admin_code"), (4, "dedupe", "duplicate"),
               (5, "keep_priced", "unpriced"), (6, "drop_extremes", "extreme")]


def run_cleaning(spark: SparkSession, raw: DataFrame, lookup: DataFrame | None, out_dir: str,
                 job: str = "prepare_transactions") -> DataFrame:
    """Clean ``raw``, store the result under ``out_dir`` and record row counts.

    Fails when the input or the cleaned result is empty.  Returns the stored table.
    """
    raw_rows = raw.count()
    if raw_rows == 0:
        raise ValueError("the raw invoice log is empty")
    clean = C.clean_lines(raw, lookup)
    if lookup is None:
        clean = clean.withColumn("cluster", F.lit(-1))
    stored = write_and_reload(clean.select(*CLEAN_LINE_COLUMNS), f"{out_dir}/clean_lines")
    clean_rows = stored.count()
    if clean_rows == 0:
        raise ValueError("cleaning removed every line of the invoice log")
    record_metrics(spark, f"{out_dir}/metrics", job,
                   {"raw_rows_count": raw_rows, "cleaned_rows_count": clean_rows,
                    "rows_removed": raw_rows - clean_rows})
    return stored


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw log into priced, de-duplicated customer lines with a segment.

    Writes the clean table and records raw, clean and removed row counts.  The table's
    folder is named by the input files (paths, sizes and modification times): while they
    are unchanged it is read as it is, and a changed input gets a folder of its own, so
    results returned earlier stay readable.  The counts are recorded last and mark the
    table as complete.
    """
    raw, lookup = read_invoice_lines(spark, data_dir), read_segment_lookup(spark, data_dir)
    out = output_path(spark, data_dir, f"cleaned-{files_fingerprint(spark, raw, lookup)}")
    if path_exists(spark, f"{out}/metrics"):
        return read_table(spark, f"{out}/clean_lines", CLEAN_LINES)
    return run_cleaning(spark, raw, lookup, out)


prepared = prepare_transactions  # what later stages start from


def tag_cleaning(raw: DataFrame) -> DataFrame:
    """Every raw line with the first cleaning rule that removes it (null: kept).

    Rows are returned with text normalised.  Equal rows surviving the admin
    filter are counted instead of repeated: ``copies`` is the number of raw
    rows a tagged row stands for (the extra copies carry reason
    ``duplicate``), so a huge group of copies costs one row here.
    """
    tx = C.normalize_text(C.typed_lines(raw))
    one = F.lit(1).cast("bigint")
    anonymous = (tx.filter(F.col("customer_id").isNull())
                   .withColumns({"reason": F.lit("anonymous"), "copies": one}))
    named = tx.filter(F.col("customer_id").isNotNull())
    admin = named.filter(C.is_admin_code()).withColumns({"reason": F.lit("admin_code"), "copies": one})
    # (a null code never passes the admin-code test; saying so here matches the
    # filter the planner infers for the join with the mean prices)
    groups = (named.filter(~C.is_admin_code() & F.col("stock_code").isNotNull())
                   .groupBy(*INVOICE_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    duplicates = (groups.filter(F.col("n") > 1)
                        .select(*INVOICE_LINE_COLUMNS, F.lit("duplicate").alias("reason"),
                                (F.col("n") - 1).alias("copies")))
    # Conditions name the count, so none is pushed beneath the grouping and all
    # branches read one and the same shuffle of the log.
    counted = F.col("n") > 0
    priced = C.impute_price(groups, known=counted)
    price = F.col("price")
    fate = (F.when(~F.coalesce(price > 0, F.lit(False)), F.lit("unpriced"))
             .when(C.is_extreme(), F.lit("extreme")))
    survivors = priced.select(*INVOICE_LINE_COLUMNS, F.when(counted, fate).alias("reason"), one.alias("copies"))
    return anonymous.unionByName(admin).unionByName(duplicates).unionByName(survivors)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and removed after each cleaning step.

    One tagged pass over the log and a single global aggregate give every
    step's count; no intermediate result is counted separately.
    """
    tagged = tag_cleaning(read_invoice_lines(spark, data_dir))
    reasons = [r for _, _, r in AUDIT_STEPS if r]
    sums = tagged.agg(F.sum("copies").alias("raw"),
                      *[F.sum(F.when(F.col("reason") == r, F.col("copies")).otherwise(0)).alias(r)
                        for r in reasons])
    rows, removed_so_far = [], F.lit(0).cast("bigint")
    for step_no, step, reason in AUDIT_STEPS:
        removed = F.coalesce(F.col(reason), F.lit(0)) if reason else F.lit(0)
        removed_so_far = removed_so_far + removed
        rows.append(F.struct(F.lit(step_no).alias("step_no"), F.lit(step).alias("step"),
                             (F.coalesce(F.col("raw"), F.lit(0)) - removed_so_far)
                             .cast("bigint").alias("rows_after"),
                             removed.cast("bigint").alias("rows_removed")))
    return sums.select(F.inline(F.array(*rows)))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line that cleaning removes, with the first rule that removed it.

    Also written as a quarantine table next to the clean table.
    """
    tagged = tag_cleaning(read_invoice_lines(spark, data_dir)).filter(F.col("reason").isNotNull())
    rejected = expand_copies(tagged).select(*INVOICE_LINE_COLUMNS, "reason")
    return write_and_reload(rejected, output_path(spark, data_dir, "rejected_lines"))
