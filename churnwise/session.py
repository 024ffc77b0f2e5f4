"""Spark session helpers and the shared work folder of a job."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "churnwise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume.

    The time zone is pinned to UTC; invoice times are wall-clock values without
    a zone and are handled as ``timestamp_ntz`` throughout.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


SCAN_BYTES = "spark.sql.files.maxPartitionBytes"


def scan_in_small_parts(spark: SparkSession) -> None:
    """Let a task read 16 MB of a file at most, unless the session sets a size of its own.

    An invoice line takes some 10 to 20 bytes in Parquet but over 200 in a grouping.  With
    Spark's usual 128 MB a task groups many millions of lines and spills them several times.
    """
    if SCAN_BYTES not in spark.conf.getAll:
        spark.conf.set(SCAN_BYTES, "16m")


def work_root(spark: SparkSession) -> str:
    """Folder on shared storage where jobs write their tables and models.

    Taken, in order, from ``spark.churnwise.workDir``, ``spark.checkpoint.dir`` or the
    context's checkpoint folder.  When none is set, a folder under the SQL
    warehouse is used and registered as the checkpoint folder, so that
    ``checkpoint()`` and the written tables land in the same shared place.
    """
    root = spark.conf.get("spark.churnwise.workDir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/churnwise"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """Short stable folder name for the outputs derived from one input folder."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(data_dir.rstrip("/")) or "data")
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of a job output for the tables in ``data_dir``."""
    return "/".join([work_root(spark), dataset_tag(data_dir), *parts])
