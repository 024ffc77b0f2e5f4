"""Writers: tables and models in versions, and an append-only metrics log.

Every write goes to a folder of its own.  Once it is complete, an empty file beside the
folder, whose name holds the folder's, makes it the current version.  A write that fails
midway leaves the earlier version current, and a retry simply writes the next one.  Nothing is
ever removed: results read from an earlier version stay readable.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READY = "_ready-"
VERSION = re.compile(r"v\d{8}-[0-9a-f]{12}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version stored at ``path``; none if there is no complete one."""
    ready = [n.removeprefix(READY) for n in _names(spark, path) if n.startswith(READY)]
    return f"{path.rstrip('/')}/{ready[-1]}" if ready else None


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder to write the next version to; it becomes current if the block ends without an error.

    A folder that holds anything but versions belongs to someone else and is refused.
    """
    names = _names(spark, path)
    foreign = [n for n in names if not VERSION.fullmatch(n.removeprefix(READY))]
    if foreign:
        raise FileExistsError(f"{path} holds {foreign[0]}, which churnwise did not write; choose another folder")
    last = max((int(n.removeprefix(READY)[1:9]) for n in names), default=0)
    version = f"v{last + 1:08d}-{uuid.uuid4().hex[:12]}"
    yield f"{path.rstrip('/')}/{version}"
    fs, p = _fs(spark, f"{path.rstrip('/')}/{READY}{version}")
    fs.create(p, False).close()


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, options: dict | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``path``; returns the version's folder."""
    with new_version(df.sparkSession, path) as folder:
        writer = df.write.format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "csv":
            writer = writer.option("header", True)
        if fmt == "parquet":
            writer = writer.option("compression", "zstd")
        if options:
            writer = writer.options(**options)
        writer.save(folder)
    return folder


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of the table at ``path``."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(folder)


def save_model(model, path: str, spark: SparkSession) -> str:
    """Save a Spark ML model or pipeline as the new current version at ``path``; returns the version's folder."""
    with new_version(spark, path) as folder:
        model.save(folder)
    return folder


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a stage's output as Parquet and continue from the stored copy.

    Reading back cuts the lineage: later stages, retries after a lost executor
    and other jobs start from the stored table instead of recomputing it.
    """
    folder = write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder) if not partition_by \
        else df.sparkSession.read.parquet(folder)


METRIC_SCHEMA = T.StructType([
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("job", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("text", T.StringType()),
])


def record_metrics(spark: SparkSession, path: str, job: str, metrics: dict) -> None:
    """Append a few named scalars (counts, scores, chosen parameters) to a metrics table."""
    now = dt.datetime.now().replace(microsecond=0)
    rows = []
    for name, value in metrics.items():
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            rows.append((now, job, name, float(value), None))
        else:
            rows.append((now, job, name, None, None if value is None else str(value)))
    # Each record goes to its own folder: appends from concurrent jobs to one
    # folder would share the committer's temporary directory.
    part = f"{path.rstrip('/')}/record={now.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame(rows, METRIC_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(part)
