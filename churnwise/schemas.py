"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

INVOICE_LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity",
                        "invoice_date", "price", "customer_id", "country"]

INVOICE_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

LATE_LINES = T.StructType([
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("customer_id", T.DoubleType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

SEGMENT_LOOKUP = T.StructType([
    T.StructField("stock_code", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

CADENCE_POLICY = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("median_days", T.DoubleType()),
    T.StructField("window_days", T.IntegerType()),
])

CLEAN_LINE_COLUMNS = INVOICE_LINE_COLUMNS + ["monetary_value", "cluster"]

CLEAN_LINES = T.StructType(list(INVOICE_LINES.fields) + [
    T.StructField("monetary_value", T.DoubleType()),
    T.StructField("cluster", T.IntegerType()),
])
