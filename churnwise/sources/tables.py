"""Readers of the input tables, each with a declared schema.

A data folder holds one Parquet table per name (``invoice_lines.parquet``,
``late_lines.parquet``, ``segment_lookup.parquet``, ``cadence_policy.parquet``).
Declaring the schema avoids inference, fixes the timestamp type to
``timestamp_ntz`` and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise import schemas
from churnwise.session import scan_in_small_parts


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice log, as stored."""
    scan_in_small_parts(spark)
    return spark.read.schema(schemas.INVOICE_LINES).parquet(table_path(data_dir, "invoice_lines"))


def read_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later extract, as stored (customer ids are floats)."""
    scan_in_small_parts(spark)
    return spark.read.schema(schemas.LATE_LINES).parquet(table_path(data_dir, "late_lines"))


def read_segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SEGMENT_LOOKUP).parquet(table_path(data_dir, "segment_lookup"))


def read_cadence_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.CADENCE_POLICY).parquet(table_path(data_dir, "cadence_policy"))


def float_id_to_long(col: str) -> F.Column:
    """An account number written as a float becomes a bigint; null and NaN become null."""
    c = F.col(col).cast(T.DoubleType())
    return F.when(~F.isnan(c), c).cast(T.LongType())


def late_lines_as_log(late: DataFrame, keep_extracted_at: bool = True) -> DataFrame:
    """Late extract rows in the column order and types of the invoice log."""
    cols = [F.col(c) if c != "customer_id" else float_id_to_long("customer_id").alias("customer_id")
            for c in schemas.INVOICE_LINE_COLUMNS]
    if keep_extracted_at:
        cols.append(F.col("extracted_at"))
    return late.select(*cols)
