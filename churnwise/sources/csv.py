"""Headered CSV exchange of the clean transaction table.

Text is quoted where needed with doubled quotes (RFC 4180), so commas, quotes
and line breaks inside descriptions survive; timestamps are written as
``yyyy-MM-dd HH:mm:ss``.  An empty description is written as ``""`` and read
back as the empty string, while a missing value stays null.  Files with
quoted line breaks are read whole, each by one task, so a table is written in
files of bounded length, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise import schemas
from churnwise.sources.paths import path_exists
from churnwise.sources.sinks import current_version, write_table

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
ROWS_PER_FILE = 500_000  # some 50 MB
_EMPTY_MARK = "\u0000empty\u0000"
_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "timestampNTZFormat": TIMESTAMP_FORMAT,
            "emptyValue": '""', "nullValue": "", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}


def write_transactions_csv(df: DataFrame, path: str) -> None:
    """Write the clean table as headered CSV files, as the new version of the table at ``path``."""
    write_table(df, path, fmt="csv", options={**_OPTIONS, "maxRecordsPerFile": ROWS_PER_FILE})


def read_transactions_csv(spark: SparkSession, path: str, schema=schemas.CLEAN_LINES) -> DataFrame:
    """Read headered CSV files with the declared columns and types.

    ``path`` is where ``write_transactions_csv`` wrote, or any folder or file of such CSV.
    A missing path fails instead of giving an empty table.
    """
    path = current_version(spark, path) or path
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no transaction table at {path}")
    raw = (spark.read.schema(schema).options(**{**_OPTIONS, "emptyValue": _EMPTY_MARK})
           .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    # A quoted empty field arrives as the marker; an unquoted empty field is null.
    return raw.select(*[F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])
