"""Repeated byte strings across and within documents, by a distributed suffix array.

A string of 200 bytes is repeated when it also starts anywhere else.  Sorting the
suffixes at every byte would shuffle hundreds of bytes for each byte of text.  The
array is therefore sparse:

* Every 200-byte string has an anchor: the least, by hash, of its 32-byte grams.  Equal
  strings have equal anchors, so only suffixes that begin at an anchor are sorted, each
  with the bytes before it (one row for some 85 neighbouring strings).
* A count-min sketch of the anchors leaves out those that occur once: most text ends here.
* The suffixes are range-partitioned by their leading bytes at sampled splitters.  Each
  bucket is sorted by multikey quicksort, eight bytes at a time, and neighbours compared.
* An anchor at the edge of a bucket may go on in the next one.  Those few are compared
  across boundaries by a second, distributed grouping, so even an anchor that a third of
  all documents hold is spread over many buckets.
"""

from __future__ import annotations

import hashlib
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.arrays import BYTE_VALUES, ODD_A, ODD_B, mix, text_chunks
from churnwise.llm.sketch import MaybeRepeated, bits_for, repeated_filter
from churnwise.llm.tables import read_documents, stored

LENGTH, GRAM = 200, 32
POSITION_BITS = 28  # the rest of a 64-bit word holds the gram's hash
BUFFER_ROWS = 20_000


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from every position, by doubling."""
    h, n, factor = BYTE_VALUES[data], 1, int(ODD_B)
    while n < GRAM:
        h = h[:-n] * np.uint64(factor) + h[n:]
        n, factor = 2 * n, factor * factor % 2**64
    return mix(h)


def _window_least(h: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        h, n = np.minimum(h[:-n], h[n:]), 2 * n
    return np.minimum(h[:len(h) - (width - n)], h[width - n:])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH):
    """Runs of neighbouring ``length``-byte strings that share an anchor.

    Returns text number, first and last start of the strings, position and hash of
    the anchor.  Of equal grams in a string the leftmost counts.
    """
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)]
    place = np.uint64(POSITION_BITS)
    grams = _gram_hashes(data)
    keyed = (grams >> place << place) | np.arange(len(grams), dtype=np.uint64)
    at = (_window_least(keyed, length - GRAM + 1) & np.uint64(2**POSITION_BITS - 1)).astype(np.int64)
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(at)]
    whole = np.arange(len(at)) + length <= bounds[1:][text]
    change = np.flatnonzero((at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])) + 1
    first, last = np.r_[0, change], np.r_[change, len(at)] - 1
    ok = whole[first]
    first, last = first[ok], last[ok]
    return text[first], first, last, at[first], grams[at[first]]


def suspected_suffixes(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Anchored suffixes whose anchor may occur twice: suffix, before, text_key, start.

    ``before`` holds the bytes ahead of the anchor, ``start`` where they begin.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def hashes(batches):
        for batch in batches:
            for _, data, bounds in text_chunks(batch.column("text")):
                yield anchors(data, bounds, length)[-1]

    sketch = repeated_filter(texts.select("text"), hashes, bits_for(n_bytes // 80))

    def suffixes(batches):
        repeated = None
        for batch in batches:
            repeated = repeated or MaybeRepeated(sketch.value)
            keys = batch.column("text_key")
            for row, data, bounds in text_chunks(batch.column("text")):
                text, first, last, at, grams = anchors(data, bounds, length)
                hit = repeated(grams)
                if hit.any():
                    text, first, last, at = text[hit], first[hit], last[hit] + length, at[hit]
                    body = data.tobytes()
                    yield pa.RecordBatch.from_arrays([
                        pa.array([body[a:b] for a, b in zip(at.tolist(), last.tolist())], pa.binary()),
                        pa.array([body[a:b] for a, b in zip(first.tolist(), at.tolist())], pa.binary()),
                        keys.take(pa.array(text + row)), pa.array((first - bounds[text]).astype(np.int32)),
                    ], ["suffix", "before", "text_key", "start"])

    return texts.select("text_key", "text").mapInArrow(
        suffixes, "suffix binary, before binary, text_key binary, start int")


def _equal_strings(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings at these positions equal another of their group.

    Multikey quicksort: sort by one eight-byte word, go on with the next word only
    inside runs that are still equal, and leave a string as soon as it stands alone.
    """
    found = np.zeros(len(at), bool)
    alive = np.arange(len(at))
    for depth in [*range(0, length - 7, 8), length - 8]:
        words = data[at[alive, None] + np.arange(depth, depth + 8)].view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((words, group))
        alive, words, group = alive[order], words[order], group[order]
        run = np.cumsum(np.r_[True, (group[1:] != group[:-1]) | (words[1:] != words[:-1])][:len(alive)]) - 1
        keep = np.bincount(run)[run] > 1 if len(run) else run > 0
        alive, group = alive[keep], run[keep]
        if not len(alive):
            break
    found[alive] = True
    return found


def _bucket(rows: list[tuple[bytes, bytes, bytes, int]], length: int):
    """Repeated stretches of sorted rows that hold all suffixes of their anchors."""
    kinds, copies, kind_of, group = [], [], [], []
    for suffix, before, _, _ in rows:
        if not kinds or kinds[-1] != (suffix, before):
            group.append(group[-1] + (kinds[-1][0][:GRAM] != suffix[:GRAM]) if kinds else 0)
            kinds.append((suffix, before))
            copies.append(0)
        copies[-1] += 1
        kind_of.append(len(kinds) - 1)
    copies, group = np.array(copies), np.array(group)
    sizes = np.array([len(s) + len(b) for s, b in kinds])
    begins = np.r_[0, np.cumsum(sizes)]
    strings = sizes - length + 1
    kind = np.repeat(np.arange(len(kinds)), strings)
    offset = np.arange(len(kind)) - np.repeat(np.cumsum(strings) - strings, strings)
    repeated = copies[kind] > 1
    look = np.flatnonzero(~repeated | (np.bincount(group)[group] > 1)[kind])
    data = np.frombuffer(b"".join(b + s for s, b in kinds), np.uint8)
    ahead = np.array([len(b) for _, b in kinds])[kind[look]] - offset[look]  # equal strings have it equal
    repeated[look] |= _equal_strings(data, begins[kind[look]] + offset[look], group[kind[look]] * (length + 1) + ahead, length)
    edges = np.flatnonzero(np.diff(np.r_[False, repeated, False]) | np.r_[False, kind[1:] != kind[:-1], False])
    runs: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if repeated[a]:
            runs.setdefault(int(kind[a]), []).append((int(offset[a]), int(offset[b - 1]) + length))
    for (_, _, key, start), k in zip(rows, kind_of):
        for a, b in runs.get(k, ()):
            yield key, start + a, start + b, None, None, None


STRETCH = "text_key binary, start int, stop int, whole binary, ahead int, n int"
CROWD = 50_000


def _stretches(rows) -> pa.RecordBatch:
    types = (pa.binary(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int32())
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["text_key", "start", "stop", "whole", "ahead", "n"])


def _at_edge(rows: list[tuple[bytes, bytes, bytes, int]]):
    """Rows of an anchor that neighbouring buckets may share.

    Suffixes that are equal here are settled: all their strings are repeated.  Each
    different one is passed on once, for comparison with those of other buckets.
    """
    for (suffix, before), same in groupby(rows, key=itemgetter(0, 1)):
        same = list(same)
        whole = before + suffix
        if len(same) > 1:
            yield from ((key, start, start + len(whole), None, None, None) for _, _, key, start in same)
            yield None, None, None, whole, len(before), 2
        else:
            yield same[0][2], same[0][3], None, whole, len(before), 1


def _walk(batches, length: int, edges: bool):
    """Compare sorted suffixes anchor by anchor; with ``edges``, pass on the first and last anchor."""
    first, held = edges, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and held[-1][0][:GRAM] != row[0][:GRAM] and (first or len(held) >= BUFFER_ROWS):
                yield _stretches(_at_edge(held) if first else _bucket(held, length))
                first, held = False, []
            elif first and len(held) >= BUFFER_ROWS:
                yield _stretches(_at_edge(held))
                held = []
            held.append(row)
    tail = len(held)
    while edges and not first and tail and held[tail - 1][0][:GRAM] == held[-1][0][:GRAM]:
        tail -= 1
    if not first and tail:
        yield _stretches(_bucket(held[:tail], length))
    if edges:
        yield _stretches(_at_edge(held if first else held[tail:]))


def sort_buckets(suffixes: DataFrame, length: int = LENGTH) -> DataFrame:
    """Repeated stretches found inside the buckets of a range-partitioned suffix array.

    Suffixes of a bucket's first and last anchor that stand alone there come back with
    their bytes in ``whole``: the neighbouring buckets may hold more of the same.
    """
    order = ["suffix", "before", "text_key", "start"]
    return (suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(lambda batches: _walk(batches, length, edges=True), STRETCH))


def compare_across_boundaries(edges: DataFrame, length: int = LENGTH) -> DataFrame:
    """Settle the suffixes at bucket edges: text_key, start, stop.

    Only different suffixes are left, so an anchor's can meet in one task again.  An
    anchor with more than CROWD of them is compared string by string in a grouping
    that spreads over all tasks.
    """
    kinds = stored(edges.groupBy("whole", "ahead").agg(F.sum("n").alias("n"))
                   .withColumn("of", F.unhex(F.md5("whole")))
                   .withColumn("anchor", F.substring("whole", F.col("ahead") + 1, F.lit(GRAM))), "edge-suffixes")
    crowded = stored(kinds.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowded-anchors")
    rows = (kinds.join(crowded, "anchor", "left_anti").repartition("anchor")
            .select(F.substring("whole", F.col("ahead") + 1, F.length("whole")).alias("suffix"),
                    F.substring("whole", F.lit(1), F.col("ahead")).alias("before"), "of",
                    F.explode(F.array_repeat(F.lit(0), F.least("n", F.lit(2)).cast("int"))).alias("start"))
            .sortWithinPartitions("suffix", "before"))
    near = rows.mapInArrow(lambda batches: _walk(batches, length, edges=False), STRETCH)

    def strings(batches):
        for batch in batches:
            for whole, of, n in zip(*(c.to_pylist() for c in batch.columns)):
                count = len(whole) - length + 1
                digests = [hashlib.blake2b(whole[k:k + length], digest_size=16).digest() for k in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([of] * count, pa.binary()), pa.array(range(count), pa.int32()),
                     pa.array(digests, pa.binary()), pa.array([n] * count, pa.int64())], ["of", "at", "string", "n"])

    each = (kinds.join(crowded, "anchor", "left_semi").select("whole", "of", "n")
            .mapInArrow(strings, "of binary, at int, string binary, n long"))
    repeated = each.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    far = each.join(repeated, "string", "left_semi").select("of", F.col("at").alias("start"), (F.col("at") + length).alias("stop"))
    found = stored(near.where("whole is null").select(F.col("text_key").alias("of"), "start", "stop").unionByName(far)
                   .groupBy("of").agg(F.collect_set(F.struct("start", "stop")).alias("found")), "edge-repeats")
    return (edges.where("text_key is not null").select("text_key", F.col("start").alias("begin"), F.unhex(F.md5("whole")).alias("of"))
            .join(found, "of").select("text_key", "begin", F.explode("found").alias("s"))
            .select("text_key", (F.col("begin") + F.col("s.start")).alias("start"), (F.col("begin") + F.col("s.stop")).alias("stop")))


def repeated_stretches(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per text that has any: text_key and its repeated stretches (start, stop) in bytes."""
    sorted_out = stored(sort_buckets(suspected_suffixes(texts, length), length), "suffix-buckets")
    settled = compare_across_boundaries(sorted_out.where("whole is not null"), length)
    return (sorted_out.where("whole is null").select("text_key", "start", "stop").unionByName(settled).distinct()
            .groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("stretches")))


def remove_repeated_strings(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    Texts are judged as UTF-8 bytes as given, not on what is left of them; matches
    never run over the end of a document, but may lie within one.  Returns one row per
    input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256, kept (the bytes left; a cut may fall inside a character).  Null texts
    count as empty.  Rows are told apart by their place in the table, not by id, so
    repeated rows and rows without an id count like any others: a repeated text of at
    least ``length`` bytes goes entirely.  An empty table gives an empty result.
    """
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                            F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("text_key"))
    found = stored(repeated_stretches(docs.where(F.octet_length("text") >= length).select("text_key", "text"), length),
                   "repeated-stretches")

    def cut(batches):
        for batch in batches:
            rows = []
            for body, stretches in zip(batch.column("text"), batch.column("stretches")):
                whole = (body.as_py() or "").encode()
                kept, at, spans = [], 0, 0
                reach = -1
                for s in sorted((s["start"], s["stop"]) for s in stretches.as_py() or ()):
                    if s[0] > reach:
                        kept.append(whole[at:s[0]])
                        spans += 1
                    reach = at = max(reach, s[1])
                kept = b"".join([*kept, whole[at:]])
                rows.append((len(whole), len(whole) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string", "kept": "binary"}
    schema = docs.select("doc_id", *(F.lit(None).cast(t).alias(c) for c, t in added.items())).schema
    return docs.join(found, "text_key", "left").select("doc_id", "text", "stretches").mapInArrow(cut, schema)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings that also occur elsewhere are removed."""
    return remove_repeated_strings(read_documents(spark, data_dir)).drop("kept")
