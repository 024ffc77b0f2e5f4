"""Turn raw documents into packed training sequences, one stored table per stage."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import exact_dedup, near_dedup, packing, quality_model, suffix_dedup
from churnwise.llm.tables import read_documents, read_labels, stored

LEAST_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    model = quality_model.train(docs, read_labels(spark, sf_dir))
    scored = quality_model.score(docs, model, score="quality_score")
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row``, a key that also tells apart rows with the same id or none.

    It is the row's file and its place there, so nothing has to be written.  A table that doesn't
    come straight from files is stored first.
    """
    try:
        place = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:
        return with_row_key(stored(docs, "keyed-documents"))
    return place.withColumn("row", F.struct(F.xxhash64("_file").alias("file"), F.col("_at").alias("at"))).drop("_file", "_at")


def without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Leave out the rows listed in ``dropped``; the list is stored, so the planner knows whether it is small."""
    return keyed.join(stored(dropped, "dropped-rows"), "row", "left_anti").drop("row")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact copies; one row with the largest id stays, or one without an id if none has any."""
    keyed = with_row_key(docs)
    ranked = keyed.select(F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "row").alias("doc_id"), "text")
    return without(keyed, exact_dedup.mark_copies(ranked).where(~F.col("kept")).select("doc_id.row"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates; one row with the least id of each class stays, or one without an id if none has any."""
    keyed = with_row_key(docs)
    ranked = keyed.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row").alias("doc_id"), "text")
    return without(keyed, near_dedup.near_duplicates(ranked).where("doc_id.row != class_id.row").select("doc_id.row"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings that also occur elsewhere; bytes of a character cut in two go with it."""
    whole_row = docs.select(F.struct(*(c for c in docs.columns if c != "text"), F.col("text").isNull().alias("_no_text")).alias("row"), "text")
    cut = suffix_dedup.remove_repeated_strings(whole_row, doc_id="row").withColumn("left", F.col("kept").cast("string"))
    whole = F.coalesce(F.try_validate_utf8("left"), F.replace(F.make_valid_utf8("left"), F.lit("\ufffd"), F.lit("")))
    text = F.when(F.col("doc_id._no_text"), F.lit(None)).when(F.col("n_removed") > 0, whole).otherwise(F.col("left"))
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cut.select("doc_id.*", text.alias("text"), "n_removed").withColumn("n_chars", n_chars).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("suffix dedup", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces with their token ids."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
