"""Incremental jobs on Structured Streaming.

Sources are the Parquet tables of a data folder read as file streams.  Every
query keeps its progress in a checkpoint folder next to its output, so a
restart after a stop continues where it left off and never counts a line
twice.

Aggregates are kept in Spark's state store and written as a changelog: each
micro-batch appends the updated cumulative rows tagged with its batch id, and
readers take the latest row per key.  Appending is idempotent (a replayed
batch writes the same rows under the same id) and no earlier output is
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators import cleaning as C
from churnwise.operators.extracts import LateLineStore
from churnwise.plans.extracts import MERGE_LATE_LINES_SQL
from churnwise.session import output_path
from churnwise.sources.tables import late_lines_as_log, read_invoice_lines

LAYOUT = "v2"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, data_dir, "streams", LAYOUT, name)


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Large keyed state (distinct lines, customers) belongs in RocksDB, off the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A table of the data folder as a file stream.

    The table is either a folder ``<name>.parquet`` whose new files are picked
    up as they land, or a single file of that name in ``data_dir``.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_folder(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to drain its sources, raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _changelog_sink(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update"):
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return (df.writeStream.outputMode(output_mode).foreachBatch(append)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_rows(spark: SparkSession, path: str, key: list[str], columns: list[str]) -> DataFrame:
    """Current value per key from a changelog (the row of the highest batch id)."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*columns), "batch_id").alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in columns])


def clean_stream(lines: DataFrame) -> DataFrame:
    """Cleaning steps that need no look-back beyond the row: anonymous and admin
    lines dropped, text normalised, repeats dropped, line value added."""
    tx = C.drop_admin_codes(C.normalize_text(C.drop_anonymous(C.typed_lines(lines))))
    return C.with_monetary_value(tx.dropDuplicates(schemas.INVOICE_LINE_COLUMNS))


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean invoice lines as they arrive and append them to a clean table."""
    _use_rocksdb_state(spark)
    folder = _folder(spark, data_dir, "clean_lines")
    lines = stream_table(spark, data_dir, "invoice_lines", schemas.INVOICE_LINES)
    query = (clean_stream(lines).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
             .start(f"{folder}/table"))
    run_until_caught_up(query)
    return spark.read.schema(clean_stream(read_invoice_lines(spark, data_dir)).schema).parquet(f"{folder}/table")


def _recency_lines(lines: DataFrame) -> DataFrame:
    tx = C.normalize_stock_code(C.drop_anonymous(lines))
    return C.drop_admin_codes(tx).filter(F.col("quantity") > 0)


RECENCY_COLUMNS = ["first_purchase", "last_purchase", "sale_lines", "spend"]


def stream_customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last purchase, distinct invoices, sale lines and spend,
    kept current as lines stream in.

    Two stateful queries feed two customer-keyed changelogs: one aggregates all
    sale lines, the other counts distinct invoices after a keyed de-duplication
    of (customer, invoice); the result joins their latest rows.
    """
    _use_rocksdb_state(spark)
    folder = _folder(spark, data_dir, "customer_recency")
    lines = _recency_lines(stream_table(spark, data_dir, "invoice_lines", schemas.INVOICE_LINES))
    totals = lines.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("sale_lines"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0.0)).alias("spend"))
    invoices = (lines.select("customer_id", "invoice").dropDuplicates(["customer_id", "invoice"])
                     .groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices")))
    q1 = _changelog_sink(totals, f"{folder}/totals", f"{folder}/checkpoint_totals")
    q2 = _changelog_sink(invoices, f"{folder}/invoices", f"{folder}/checkpoint_invoices")
    run_until_caught_up(q1)
    run_until_caught_up(q2)
    t = latest_rows(spark, f"{folder}/totals", ["customer_id"], RECENCY_COLUMNS)
    i = latest_rows(spark, f"{folder}/invoices", ["customer_id"], ["invoices"])
    return t.join(i, "customer_id").select("customer_id", "first_purchase", "last_purchase", "invoices",
                                           "sale_lines", "spend")


DAILY_COLUMNS = ["lines", "gross_sales", "returned_value"]


def stream_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gross sales, returned value and return share; late lines of old days
    update those days (no watermark: one state row per calendar day)."""
    _use_rocksdb_state(spark)
    folder = _folder(spark, data_dir, "daily_returns")
    log = stream_table(spark, data_dir, "invoice_lines", schemas.INVOICE_LINES)
    late = late_lines_as_log(stream_table(spark, data_dir, "late_lines", schemas.LATE_LINES), keep_extracted_at=False)
    rows = log.select(*schemas.INVOICE_LINE_COLUMNS).unionByName(late)
    q, value = F.col("quantity"), F.col("quantity") * F.col("price")
    daily = rows.groupBy(F.to_date("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(q > 0, value)), F.lit(0.0)).alias("gross_sales"),
        F.coalesce(F.sum(F.when(q < 0, F.abs(value))), F.lit(0.0)).alias("returned_value"))
    run_until_caught_up(_changelog_sink(daily, f"{folder}/days", f"{folder}/checkpoint"))
    out = latest_rows(spark, f"{folder}/days", ["day"], DAILY_COLUMNS)
    return out.withColumn("return_pct", F.when(F.col("gross_sales") != 0,
                                               100.0 * F.col("returned_value") / F.col("gross_sales")))


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late extract batches into the stored log as they arrive.

    Each micro-batch is merged batch by batch in ``extracted_at`` order through
    the idempotent upsert of the log store, so a replayed micro-batch changes
    nothing.
    """
    folder = _folder(spark, data_dir, "late_lines")
    store = LateLineStore(spark, f"{folder}/store")
    store.initialise(read_invoice_lines(spark, data_dir))
    late = stream_table(spark, data_dir, "late_lines", schemas.LATE_LINES)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    query = (late.writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return store.table()


# DuckDB references for the final state of each stream.
STREAM_CLEAN_LINES_SQL = r"""
SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       quantity * price AS monetary_value
FROM (
  SELECT invoice, regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS stock_code,
         CASE WHEN description IS NULL OR description IN ('nan', 'NaN') THEN '' ELSE description END
           AS description,
         quantity, invoice_date, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, customer_id, country
  FROM invoice_lines WHERE customer_id IS NOT NULL
)
WHERE stock_code NOT IN ('POST', 'C2', 'M', 'BANK CHARGES', 'TEST001', 'TEST002', 'PADS', 'ADJUST', 'D',
                         'ADJUST2', 'SP1002')
"""

STREAM_CUSTOMER_RECENCY_SQL = r"""
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(DISTINCT invoice) AS invoices, count(*) AS sale_lines,
       coalesce(sum(quantity * price), 0.0) AS spend
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0
  AND regexp_replace(stock_code, '^\s+|\s+$', '', 'g') NOT IN ('POST', 'C2', 'M', 'BANK CHARGES', 'TEST001',
      'TEST002', 'PADS', 'ADJUST', 'D', 'ADJUST2', 'SP1002')
GROUP BY customer_id
"""

STREAM_DAILY_RETURNS_SQL = """
WITH rows AS (
  SELECT invoice_date, quantity, price FROM invoice_lines
  UNION ALL SELECT invoice_date, quantity, price FROM late_lines
)
SELECT CAST(invoice_date AS DATE) AS day, count(*) AS lines,
       coalesce(sum(quantity * price) FILTER (WHERE quantity > 0), 0.0) AS gross_sales,
       coalesce(sum(abs(quantity * price)) FILTER (WHERE quantity < 0), 0.0) AS returned_value,
       CASE WHEN coalesce(sum(quantity * price) FILTER (WHERE quantity > 0), 0.0) = 0 THEN NULL
            ELSE 100.0 * coalesce(sum(abs(quantity * price)) FILTER (WHERE quantity < 0), 0.0)
                 / sum(quantity * price) FILTER (WHERE quantity > 0) END AS return_pct
FROM rows GROUP BY 1
"""

STREAM_LATE_LINES_SQL = MERGE_LATE_LINES_SQL
