"""Repeated passages of words: remove what an earlier document already said.

A window is 13 consecutive words.  A count-min sketch first finds the windows that
may occur more than once, usually a small part; only these are shuffled and grouped
exactly.  Grouping is one range partitioning by (window, document): a window that a
third of all documents hold is spread over many tasks, and the few windows that lie
on both sides of a boundary are settled from a small table afterwards.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.arrays import text_chunks, window_hashes, word_hashes, word_spans
from churnwise.llm.sketch import MaybeRepeated, bits_for, repeated_filter
from churnwise.llm.tables import read_documents, stored

WINDOW = 13


def _windows(column: pa.Array, size: int):
    for row, data, bounds in text_chunks(column):
        starts, ends, text = word_spans(data, bounds)
        words = word_hashes(data, starts, ends)
        hashes, at = window_hashes(words, text, size)
        yield row, words, text, hashes, at


def suspected_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Windows that the sketch reports: key_a, key_b (96 bits of hash), id, word."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def hashes(batches):
        for batch in batches:
            for *_, found, _ in _windows(batch.column("text"), size):
                yield found

    sketch = repeated_filter(docs.select("text"), hashes, bits_for(n_bytes // 6))

    def suspects(batches):
        repeated = None
        for batch in batches:
            repeated = repeated or MaybeRepeated(sketch.value)
            ids = batch.column("id").to_numpy()
            for row, words, text, found, at in _windows(batch.column("text"), size):
                hit = repeated(found)
                if hit.any():
                    second = window_hashes(words, text, size, seed=1)[0][hit]
                    found, at = found[hit], at[hit]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found.view(np.int64)), pa.array((second >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                        pa.array(ids[text[at] + row]), pa.array((at - np.searchsorted(text, text[at])).astype(np.int32)),
                    ], ["key_a", "key_b", "id", "word"])

    return docs.select("id", "text").mapInArrow(suspects, "key_a long, key_b int, id long, word int")


def _later_in_order(batches):
    """Of sorted rows, those whose window a smaller id holds.

    A partition's first window may have begun in the partition before.  Its rows with
    the least id seen here are ``open``; so is one row without a word that tells the
    least id of the partition's last window.
    """
    names, opened, last = ["key_a", "key_b", "id", "word", "open"], None, None
    for batch in batches:
        a, b, ids, word = (c.to_numpy() for c in batch.columns)
        if not len(a):
            continue
        opened = opened or (a[0], b[0], ids[0])
        new = np.r_[last is None or last[:2] != (a[0], b[0]), (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
        first = np.r_[last[2] if last else ids[0], ids[np.flatnonzero(new)]][np.cumsum(new)]
        is_open = (a == opened[0]) & (b == opened[1]) & (ids == opened[2])
        out = is_open | (ids > first)
        last = (a[-1], b[-1], first[-1])
        yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (a, b, ids, word, is_open)], names)
    if last:
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*last, None, True), types)], names)


def covered_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Windows that also start in a document with a smaller id: id, word (their first word)."""
    keys = ["key_a", "key_b"]
    ordered = suspected_windows(docs, size).repartitionByRange(*keys, "id").sortWithinPartitions(*keys, "id")
    later = stored(ordered.mapInArrow(_later_in_order, "key_a long, key_b int, id long, word int, open boolean"),
                   "later-windows")
    undecided = later.where("open")
    firsts = stored(undecided.groupBy(*keys).agg(F.min("id").alias("first")), "boundary-windows")
    settled = undecided.join(firsts, keys).where("word is not null and id > first")
    return later.where("not open").select("id", "word").unionByName(settled.select("id", "word"))


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             size: int = WINDOW) -> DataFrame:
    """Remove every word inside a window that a document with a smaller id also holds.

    Windows are judged on the texts as given, not on what is left of them.  Returns
    one row per input row: doc_id, n_words, n_removed, kept_sha256, kept_text (the
    kept words joined by single spaces).  Null texts have no words.  Rows without an
    id have no place in the order: they stay whole and remove nothing.  Ids must be
    unique, but a row may be repeated; its copies share one result, as neither has
    the smaller id.  An empty table gives an empty result.
    """
    docs = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    covered = stored(covered_windows(docs.where("id is not null"), size)
                     .groupBy("id").agg(F.collect_set("word").alias("words")), "covered-windows")

    def cut(batches):
        for batch in batches:
            n_words, n_removed, digests, texts = [], [], [], []
            for body, starts in zip(batch.column("text"), batch.column("words")):
                words = (body.as_py() or "").encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    edges[at] += 1
                    edges[at + size] -= 1
                    words = list(compress(words, np.cumsum(edges)[:-1] == 0))
                left = b" ".join(words)
                n_removed.append(n_words[-1] - len(words))
                digests.append(hashlib.sha256(left).hexdigest())
                texts.append(left.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return docs.join(covered, "id", "left").select("id", "text", "words").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are removed."""
    return remove_repeated_passages(read_documents(spark, data_dir)).drop("kept_text")
