"""Readers of the document tables and storage of intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import work_root


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages: page_id, url, html."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgements of some documents: doc_id, quality 0/1, toxic 0/1."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items that must not occur in training text: item_id, text."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding vectors: vec_id, embedding, label."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to its own new folder on shared storage and continue from there.

    A lost executor then costs a re-read, not a recomputation, and the planner
    knows the table's real size when it chooses joins.  Folders are never reused;
    they may be deleted once the results built from them have been written.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
