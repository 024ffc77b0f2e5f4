"""Turning counted rows back into individual rows without a hot task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 10_000


def expand_copies(df: DataFrame, copies_col: str = "copies", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Emit each row ``copies`` times.

    A row standing for very many copies is first split into chunks of at most
    ``chunk`` copies, and the chunks are spread over all partitions before
    they are expanded, so a huge group of equal rows is generated by many
    tasks instead of one.
    """
    n = F.col(copies_col)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    single = df.filter(n == 1)
    multi = (df.filter(n > 1)
               .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))))
               .withColumn("_size", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk))
               .repartition(parts)
               .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))))
               .drop("_chunk", "_size", "_copy"))
    return single.unionByName(multi).withColumn(copies_col, F.lit(1).cast("bigint"))
