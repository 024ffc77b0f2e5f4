"""Stored tables and models: versions, failed writes, foreign folders and metrics."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.sources import csv
from churnwise.sources.csv import read_transactions_csv, write_transactions_csv
from churnwise.sources.sinks import current_version, read_table, record_metrics, save_model, write_and_reload, write_table


def numbers(spark, n):
    return spark.range(n, numPartitions=4).select(F.col("id").cast("int").alias("x"))


def failing_midway(spark, n):
    """Some tasks write their files, one raises an error."""
    return numbers(spark, n).select(F.when(F.col("x") == n - 1, F.raise_error(F.lit("made-up failure")).cast("int")).otherwise(F.col("x")).alias("x"))


def test_failed_writes_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(PySparkException):
        write_table(failing_midway(spark, 8), path)
    assert current_version(spark, path) is None
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    write_table(numbers(spark, 8), path)
    before = read_table(spark, path)
    with pytest.raises(PySparkException):
        write_table(failing_midway(spark, 20), path)
    assert read_table(spark, path).count() == 8
    assert write_and_reload(numbers(spark, 20), path).count() == read_table(spark, path).count() == 20
    assert before.count() == 8  # a result read earlier is not pulled away


def test_a_table_may_be_rewritten_from_itself(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(numbers(spark, 3), path)
    write_table(read_table(spark, path).withColumn("x", F.col("x") + 1), path)
    assert sorted(r["x"] for r in read_table(spark, path).collect()) == [1, 2, 3]


def test_foreign_folders_are_refused(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        write_table(numbers(spark, 1), str(tmp_path))
    assert [f.name for f in tmp_path.iterdir()] == ["keep.txt"]


def test_models_have_versions_too(spark, tmp_path):
    path = str(tmp_path / "model")
    rows = VectorAssembler(inputCols=["x"], outputCol="v").transform(numbers(spark, 9))
    for mean in (False, True):
        save_model(StandardScaler(inputCol="v", withMean=mean).fit(rows), path, spark)
        assert StandardScalerModel.load(current_version(spark, path)).getWithMean() is mean


def test_metrics_are_appended(spark, tmp_path):
    path = str(tmp_path / "metrics")
    record_metrics(spark, path, "clean", {"rows": 5, "note": "made up"})
    record_metrics(spark, path, "clean", {"rows": 6, "nothing": None})
    found = sorted((r["job"], r["metric"], r["value"], r["text"]) for r in spark.read.parquet(path).collect() if r["metric"] == "rows" or r["text"])
    assert found == [("clean", "note", None, "made up"), ("clean", "rows", 5.0, None), ("clean", "rows", 6.0, None)]
    assert spark.read.parquet(path).count() == 4


def test_csv_files_have_a_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    rows = [(str(i), "10001", 'a "b",\nc' if i % 2 else "", i, dt.datetime(2022, 1, 1), 2.0, 1, None, 2.0 * i, 0) for i in range(25)]
    path = str(tmp_path / "lines")
    write_transactions_csv(spark.createDataFrame(rows, schemas.CLEAN_LINES).coalesce(1), path)
    stored = read_transactions_csv(spark, path)
    assert len(stored.inputFiles()) == 3
    assert sorted(map(tuple, stored.collect())) == sorted(rows)
