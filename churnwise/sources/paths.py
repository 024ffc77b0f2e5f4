"""File-system checks through Hadoop's FileSystem API (any scheme Spark can read)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def files_fingerprint(spark: SparkSession, *frames) -> str:
    """Fingerprint of the files behind DataFrames read from storage: paths, sizes
    and modification times (a listing, no data is read)."""
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for df in frames:
        for f in sorted(df.inputFiles()):
            p = jvm.org.apache.hadoop.fs.Path(f)
            st = p.getFileSystem(conf).getFileStatus(p)
            parts.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
