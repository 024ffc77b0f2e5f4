"""Exact copies, found by progressive refinement: length, hash of the start, full hash.

Most texts differ from all others in length or in their first characters.  Each
level is a small grouping whose repeated keys decide which texts the next, dearer
level looks at; only texts that still have a possible twin are read and hashed whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_documents, stored

PREFIX = 256


def _repeated(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)


def repeated_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text that two or more rows share: text_sha256, keep_id, group_size.

    ``keep_id`` is the largest id of the group.  Null texts count as empty ones, and
    these too are equal to each other.  Null ids never win over others.  Groups of
    any size are counted with map-side combining; no group is gathered in one task.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    docs = documents.select(F.col(doc_id).alias("id"), body.alias("body"), F.octet_length(body).alias("size"),
                            F.xxhash64(F.substring(body, 1, PREFIX)).alias("start"))
    sizes = stored(_repeated(docs, "size"), "repeated-sizes")
    starts = stored(_repeated(docs.select("size", "start").join(sizes, "size", "left_semi"), "size", "start"),
                    "repeated-starts")
    left = docs.join(starts, ["size", "start"], "left_semi")
    return (left.select("id", F.sha2("body", 256).alias("text_sha256"))
            .groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1"))


def mark_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Say of every row which row of its group stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    A row whose text occurs once keeps itself.  Rows that repeat both id and text
    count towards the group's size and share one verdict.  A group whose ids are
    all null has a null ``keep_id`` and stays whole.  An empty table gives an empty
    result.
    """
    groups = stored(repeated_texts(documents, doc_id, text), "repeated-texts")
    marked = documents.select(F.col(doc_id).alias("doc_id"),
                              F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
    repeated = F.col("group_size").isNotNull()
    return (marked.join(groups, "text_sha256", "left")
            .select("doc_id", F.when(repeated, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.when(repeated, F.col("doc_id").eqNullSafe(F.col("keep_id"))).otherwise(F.lit(True)).alias("kept"),
                    "text_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return mark_copies(read_documents(spark, data_dir))
