"""Streams continue after a stop without losing or repeating lines."""

from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.streaming import jobs
from churnwise.sources.tables import read_invoice_lines
from tests.compare import assert_frames_match


def test_restart_picks_up_new_files_only(spark, sf0001, tmp_path):
    log = read_invoice_lines(spark, sf0001).withColumn("_part", F.abs(F.xxhash64("invoice")) % 3)
    data = tmp_path / "data"
    table = str(data / "invoice_lines.parquet")
    log.filter("_part = 0").drop("_part").write.parquet(table)
    first = jobs.stream_customer_recency(spark, str(data)).count()
    assert first > 0
    for part in (1, 2):
        log.filter(f"_part = {part}").drop("_part").write.mode("append").parquet(table)
    again = jobs.stream_customer_recency(spark, str(data)).toPandas()
    repeat = jobs.stream_customer_recency(spark, str(data)).toPandas()

    full = read_invoice_lines(spark, sf0001)
    sales = jobs._recency_lines(full)
    expected = (sales.groupBy("customer_id")
                     .agg(F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"),
                          F.count_distinct("invoice").alias("invoices"), F.count(F.lit(1)).alias("sale_lines"),
                          F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0.0)).alias("spend"))
                     .toPandas())
    assert_frames_match(again, expected)
    assert_frames_match(repeat, expected)


def test_clean_stream_restart_does_not_repeat_lines(spark, sf0001, tmp_path):
    log = read_invoice_lines(spark, sf0001)
    data = tmp_path / "data"
    table = str(data / "invoice_lines.parquet")
    log.limit(3000).write.parquet(table)
    jobs.stream_clean_lines(spark, str(data))
    log.write.mode("append").parquet(table)
    out = jobs.stream_clean_lines(spark, str(data)).toPandas()
    expected = jobs.clean_stream(spark.read.schema(schemas.INVOICE_LINES).parquet(table)).toPandas()
    assert_frames_match(out, expected)
