"""Data audits of the raw invoice log: codes, copies, prices, nulls, spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import ADMIN_CODES, STANDARD_CODE_PATTERN
from churnwise.operators import cleaning as C
from churnwise.operators import stats as S
from churnwise.plans.cleaning import PREPARE_TRANSACTIONS_SQL, prepared
from churnwise.schemas import INVOICE_LINE_COLUMNS
from churnwise.sources.tables import read_invoice_lines

_ADMIN_SQL_LIST = ", ".join(f"'{c}'" for c in ADMIN_CODES)

# DuckDB reference: invoice lines of named customers with trimmed codes and
# normalised descriptions, restricted to standard product codes.
STANDARD_VIEW_CTE = r"""
standard AS (
  SELECT invoice, stock_code,
         CASE WHEN description IS NULL OR description IN ('nan', 'NaN') THEN '' ELSE description END
           AS description,
         quantity, invoice_date, price, customer_id, country
  FROM (SELECT * EXCLUDE (stock_code), regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS stock_code
        FROM invoice_lines WHERE customer_id IS NOT NULL)
  WHERE regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]*')
)
"""

STANDARD_CODE_LINES_SQL = "WITH " + STANDARD_VIEW_CTE + """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country FROM standard
"""

NONSTANDARD_CODES_SQL = rf"""
WITH named AS (
  SELECT regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS stock_code
  FROM invoice_lines WHERE customer_id IS NOT NULL
)
SELECT stock_code, count(*) AS line_count, stock_code IN ({_ADMIN_SQL_LIST}) AS in_admin_list
FROM named WHERE NOT regexp_full_match(stock_code, '[0-9]{{5}}[A-Za-z]*')
GROUP BY stock_code
"""

DUPLICATE_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       count(*) - 1 AS extra_copies
FROM invoice_lines
GROUP BY ALL
HAVING count(*) > 1
"""

IMPUTED_PRICES_SQL = rf"""
WITH kept AS (
  SELECT DISTINCT invoice, regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS stock_code,
         CASE WHEN description IS NULL OR description IN ('nan', 'NaN') THEN '' ELSE description END
           AS description,
         quantity, invoice_date, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         customer_id, country
  FROM invoice_lines WHERE customer_id IS NOT NULL
), named AS (SELECT * FROM kept WHERE stock_code NOT IN ({_ADMIN_SQL_LIST})),
per_code AS (
  SELECT stock_code, avg(price) FILTER (WHERE price > 0) AS fill_price,
         count(*) FILTER (WHERE price IS NULL OR price = 0) AS needing
  FROM named GROUP BY stock_code
)
SELECT stock_code, fill_price,
       CAST(CASE WHEN fill_price IS NULL THEN 0 ELSE needing END AS BIGINT) AS lines_filled,
       CAST(CASE WHEN fill_price IS NULL THEN needing ELSE 0 END AS BIGINT) AS lines_unfilled
FROM per_code WHERE needing > 0
"""

PREVIEW_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY invoice_date NULLS FIRST, invoice NULLS FIRST,
         stock_code NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST,
         customer_id NULLS FIRST, country NULLS FIRST) AS INTEGER) AS row_no,
       invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM invoice_lines
ORDER BY row_no LIMIT 5
"""

NULL_PROFILE_SQL = """
SELECT column_name, data_type, null_count, (SELECT count(*) FROM invoice_lines) - null_count
         AS non_null_count, (SELECT count(*) FROM invoice_lines) AS row_count
FROM (
  SELECT 'invoice' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE invoice IS NULL) AS null_count FROM invoice_lines
  UNION ALL SELECT 'stock_code', 'string', count(*) FILTER (WHERE stock_code IS NULL) FROM invoice_lines
  UNION ALL SELECT 'description', 'string', count(*) FILTER (WHERE description IS NULL) FROM invoice_lines
  UNION ALL SELECT 'quantity', 'bigint', count(*) FILTER (WHERE quantity IS NULL) FROM invoice_lines
  UNION ALL SELECT 'invoice_date', 'timestamp_ntz', count(*) FILTER (WHERE invoice_date IS NULL) FROM invoice_lines
  UNION ALL SELECT 'price', 'double', count(*) FILTER (WHERE price IS NULL) FROM invoice_lines
  UNION ALL SELECT 'customer_id', 'bigint', count(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines
  UNION ALL SELECT 'country', 'string', count(*) FILTER (WHERE country IS NULL) FROM invoice_lines
)
"""

DESCRIBE_PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.995, 0.999, 0.9995]
DESCRIBE_NAMES = ["p25", "p50", "p75", "p90", "p95", "p99", "p995", "p999", "p9995"]


def _describe_sql() -> str:
    qs = ", ".join(str(q) for q in DESCRIBE_PERCENTILES)
    cols = ", ".join(f"qs[{i + 1}] AS {n}" for i, n in enumerate(DESCRIBE_NAMES))
    return ("WITH " + STANDARD_VIEW_CTE + f""",
lines AS (SELECT quantity, price, quantity * price AS value FROM standard),
subsets AS (
  SELECT 'all' AS subset, * FROM lines
  UNION ALL SELECT 'returns', * FROM lines WHERE quantity < 0
  UNION ALL SELECT 'sales', * FROM lines WHERE quantity >= 0
), long AS (
  SELECT subset, 'quantity' AS measure, CAST(quantity AS DOUBLE) AS x FROM subsets
  UNION ALL SELECT subset, 'price', price FROM subsets
  UNION ALL SELECT subset, 'value', value FROM subsets
), frame AS (
  SELECT * FROM (VALUES ('all'), ('returns'), ('sales')) s(subset),
                (VALUES ('quantity'), ('price'), ('value')) m(measure)
), agg AS (
  SELECT subset, measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
         quantile_cont(x, [{qs}]) AS qs, max(x) AS max
  FROM long WHERE x IS NOT NULL GROUP BY subset, measure
)
SELECT f.subset, f.measure, CAST(coalesce(a.count, 0) AS BIGINT) AS count, a.mean, a.std, a.min,
       {cols.replace('qs[', 'a.qs[')}, a.max
FROM frame f LEFT JOIN agg a ON f.subset = a.subset AND f.measure = a.measure
""")


DESCRIBE_LINES_SQL = _describe_sql()

RETURN_LEAKAGE_SQL = "WITH " + STANDARD_VIEW_CTE + """,
v AS (SELECT quantity, quantity * price AS value FROM standard WHERE price IS NOT NULL AND NOT isnan(price))
SELECT abs(coalesce(sum(value) FILTER (WHERE quantity <= 0), 0)) AS returned_value,
       abs(coalesce(sum(value) FILTER (WHERE quantity >= 0), 0)) AS gross_sales,
       CASE WHEN abs(coalesce(sum(value) FILTER (WHERE quantity >= 0), 0)) = 0 THEN NULL
            ELSE round_even(100 * abs(coalesce(sum(value) FILTER (WHERE quantity <= 0), 0))
                            / abs(coalesce(sum(value) FILTER (WHERE quantity >= 0), 0)), 2) END
         AS returned_pct
FROM v
"""


def standard_view(raw: DataFrame, pattern: str = STANDARD_CODE_PATTERN) -> DataFrame:
    """Named customers' lines with trimmed codes that match the standard pattern."""
    tx = C.normalize_text(C.drop_anonymous(raw.select(*INVOICE_LINE_COLUMNS)))
    return C.keep_standard_codes(tx, pattern)


def standard_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose trimmed code is five digits plus optional letters."""
    return standard_view(read_invoice_lines(spark, data_dir))


def nonstandard_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct codes failing the standard pattern, with the lines each would remove."""
    raw = read_invoice_lines(spark, data_dir)
    named = C.normalize_stock_code(C.drop_anonymous(raw.select("stock_code", "customer_id")))
    return (named.filter(~C.is_standard_code())
                 .groupBy("stock_code").agg(F.count(F.lit(1)).alias("line_count"))
                 .withColumn("in_admin_list", C.is_admin_code()))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once as stored, with their number of extra copies."""
    raw = read_invoice_lines(spark, data_dir)
    return (raw.groupBy(*INVOICE_LINE_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("extra_copies"))
               .filter(F.col("extra_copies") > 0))


def imputed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code with a zero or missing price: the fill price and the lines it fills."""
    tx = C.typed_lines(read_invoice_lines(spark, data_dir))
    kept = C.dedupe_lines(C.drop_admin_codes(C.normalize_text(C.drop_anonymous(tx))))
    per_code = (kept.groupBy("stock_code")
                    .agg(F.avg(F.when(F.col("price") > 0, F.col("price"))).alias("fill_price"),
                         F.count_if(C.needs_price()).alias("_needing"))
                    .filter(F.col("_needing") > 0))
    filled = F.col("fill_price").isNotNull()
    return per_code.select("stock_code", "fill_price",
                           F.when(filled, F.col("_needing")).otherwise(0).cast("bigint").alias("lines_filled"),
                           F.when(filled, 0).otherwise(F.col("_needing")).cast("bigint").alias("lines_unfilled"))


def net_returned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product pairs whose returns cancel their purchases."""
    return C.net_returned_pairs(prepared(spark, data_dir))


PREVIEW_ORDER = ["invoice_date", "invoice", "stock_code", "description", "quantity", "price",
                 "customer_id", "country"]


def preview_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines in a fixed total order (a distributed top-n)."""
    raw = read_invoice_lines(spark, data_dir)
    top = raw.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(n)
    ranked = top.withColumn("row_no", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER])))
    return ranked.select(F.col("row_no").cast("int"), *INVOICE_LINE_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw log: type, null and non-null counts, row count."""
    return S.null_profile(read_invoice_lines(spark, data_dir))


def describe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, nine percentiles and max of quantity, price and
    line value for all lines, returns and sales of the standard-code view."""
    std = standard_view(read_invoice_lines(spark, data_dir))
    lines = std.select(F.col("quantity").cast("double").alias("quantity"), "price",
                       (F.col("quantity") * F.col("price")).alias("value"))
    subset = F.when(F.col("quantity") < 0, F.lit("returns")).otherwise(F.lit("sales"))
    tagged = lines.select(F.explode(F.array(F.lit("all"), subset)).alias("subset"), "*")
    long = S.long_measures(tagged, ["quantity", "price", "value"], keep=["subset"])
    known = long.filter(F.col("x").isNotNull() & ~F.isnan("x"))
    agg = (known.groupBy("subset", "measure")
               .agg(F.count("x").alias("count"), F.avg("x").alias("mean"),
                    F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"))
                .join(S.exact_quantiles(known, ["subset", "measure"], "x", DESCRIBE_PERCENTILES), ["subset", "measure"]))
    frame = spark.createDataFrame([(s, m) for s in ("all", "returns", "sales")
                                   for m in ("quantity", "price", "value")], "subset string, measure string")
    out = frame.join(F.broadcast(agg), ["subset", "measure"], "left")
    return out.select("subset", "measure", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      "mean", "std", "min", *[F.col("_q")[i].alias(n) for i, n in enumerate(DESCRIBE_NAMES)],
                      "max")


def return_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned value, gross sales and their ratio in percent, before price repair."""
    std = standard_view(read_invoice_lines(spark, data_dir))
    v = F.col("quantity") * F.col("price")
    lines = std.select("quantity", v.alias("value")).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.col("quantity")
    sums = lines.agg(F.abs(F.coalesce(F.sum(F.when(q <= 0, F.col("value"))), F.lit(0.0))).alias("returned_value"),
                     F.abs(F.coalesce(F.sum(F.when(q >= 0, F.col("value"))), F.lit(0.0))).alias("gross_sales"))
    return sums.withColumn("returned_pct", F.when(F.col("gross_sales") != 0, F.bround(
        100 * F.col("returned_value") / F.col("gross_sales"), 2)))




NET_RETURNED_PAIRS_SQL = f"""
WITH clean AS ({PREPARE_TRANSACTIONS_SQL})
SELECT customer_id, stock_code, CAST(sum(quantity) AS BIGINT) AS net_quantity,
       count(*) AS line_count, sum(monetary_value) AS net_value
FROM clean GROUP BY customer_id, stock_code HAVING sum(quantity) <= 0
"""
