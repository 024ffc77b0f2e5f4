"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle of a text sends out the arrivals of a Poisson process whose rate is its
weight; each arrival falls on a random register, which keeps the earliest shingle.  A
register of two texts agrees with the probability of their probability Jaccard
similarity.  A shingle weighs more the more different words it has, so runs of one word
say less.  The weight is the same in every text: a passage that one text repeats and
another holds once brings both together all the same.  A shingle stops once its next arrival comes later than all that the registers
hold, so a long text costs little more than one arrival per shingle.

Registers are grouped into bands; texts that share a band are candidates.  Candidates are
verified by the exact Jaccard similarity of their shingles, and linked texts form classes.
Within a band every text is first paired with the first and the last one only, which joins
most groups.  Where the others of a band still belong to several classes, all texts of
different classes are compared, so no link between classes stays unseen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.arrays import ODD_A, ODD_C, mix, text_chunks, window_hashes, word_hashes, word_spans
from churnwise.llm.components import components
from churnwise.llm.sketch import MaybeRepeated, bits_for, repeated_filter
from churnwise.llm.tables import read_documents, stored

SHINGLE, BANDS, ROWS = 5, 30, 5
BLOCK_SHINGLES = 1 << 19


def shingles(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE):
    """Distinct shingles of each text with their weights: text number, hash, weight.

    The weight is ``size`` plus the number of different words, so it differs by less than a factor of two.

    A text with fewer than ``size`` words has one shingle, all its words.
    """
    starts, ends, text = word_spans(data, bounds)
    words = word_hashes(data, starts, ends)
    found, at = window_hashes(words, text, size)
    of, weight = text[at], np.full(len(at), 2.0 * size)
    for k in range(1, size):
        seen = np.zeros(len(at), bool)
        for back in range(1, k + 1):
            seen |= words[at + k] == words[at + k - back]
        weight -= seen
    n_words = np.bincount(text, minlength=len(bounds) - 1)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        first = np.searchsorted(text, short)
        whole = [np.bitwise_xor.reduce(mix(words[a:a + n] + np.arange(n, dtype=np.uint64) * ODD_A))
                 for a, n in zip(first, n_words[short])]
        found, of = np.r_[found, np.array(whole, np.uint64)], np.r_[of, short]
        weight = np.r_[weight, np.full(len(short), 2.0 * size)]
    order = np.lexsort((found, of))
    found, of, weight = found[order], of[order], weight[order]
    new = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | (of[1:] != of[:-1])][:len(found)])
    return of[new], found[new], weight[new]


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash registers (texts x registers), each holding the shingle that arrived first."""
    earliest = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    time, turn = np.zeros(len(text)), 0
    while len(text):
        draw = mix(shingle + np.uint64((2 * turn + 1) * int(ODD_C) % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weight
        at = text * registers + (mix(draw ^ ODD_A) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        holder[at[won]] = shingle[won]
        go_on = time < earliest.reshape(texts, registers).max(axis=1)[text]
        text, shingle, weight, time = text[go_on], shingle[go_on], weight[go_on], time[go_on]
        turn += 1
    return holder.reshape(texts, registers)


def _bands(texts: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Band hashes of every text with a word: text_key, band."""
    def run(batches):
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                text, shingle, weight = shingles(data, bounds, size)
                some, text = np.unique(text, return_inverse=True)
                held = signatures(text, shingle, weight, len(some), bands * rows).reshape(-1, bands, rows)
                h = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), held.shape[:2])
                for k in range(rows):
                    h = mix((h ^ held[:, :, k]) * ODD_A)
                lists = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * bands, pa.array(h.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("text_key").take(pa.array(some + row)), lists], ["text_key", "bands"])

    return texts.mapInArrow(run, "text_key binary, bands array<long>").select("text_key", F.explode("bands").alias("band"))


def _key_hashes(keys: pa.Array) -> np.ndarray:
    """The first half of each 16-byte text key."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _shingle_sets(texts: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Distinct shingles of the texts in ``pairs``, as 32-bit hashes: text_key, shingles.

    A bit map of fixed size tells each task which texts are wanted, so the others are not
    shuffled; it may let a few more pass.
    """
    def twice(batches):
        for batch in batches:
            for column in batch.columns:
                yield np.repeat(_key_hashes(column), 2)

    wanted_keys = repeated_filter(pairs.select("a", "b"), twice, bits_for(2 * pairs.count()), depth=1)

    def run(batches):
        wanted = None
        for batch in batches:
            wanted = wanted or MaybeRepeated(wanted_keys.value)
            batch = batch.filter(pa.array(wanted(_key_hashes(batch.column("text_key")))))
            for row, data, bounds in text_chunks(batch.column("text")):
                text, shingle, _ = shingles(data, bounds, size)
                ends = np.searchsorted(text, np.arange(len(bounds)))
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array((shingle >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("text_key").slice(row, len(bounds) - 1), lists], ["text_key", "shingles"])

    return (texts.select("text_key", "text").mapInArrow(run, "text_key binary, shingles array<int>")
            .groupBy("text_key").agg(F.first("shingles").alias("shingles")))


def _open_groups(banded: DataFrame, shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts that may have unseen links to other classes: text_key, class, group.

    The first and the last text of a band were compared with all others, so only these
    others count.  Bands that have texts in common form one group.
    """
    others = (banded.join(shared, "band").where("text_key != first and text_key != last").select("band", "text_key")
              .join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
              .select("band", "text_key", F.coalesce("root", "text_key").alias("class")))
    others = stored(others, "inner-texts")
    several = (others.groupBy("band").agg(F.min("text_key").alias("hub"), F.min("class").alias("least"), F.max("class").alias("most"))
               .where("least != most").select("band", "hub"))
    groups = components(others.join(several, "band").select(F.col("text_key").alias("a"), F.col("hub").alias("b")))
    return groups.select(F.col("node").alias("text_key"), F.col("root").alias("group")).join(
        others.select("text_key", "class").distinct(), "text_key")


def _cell_links(cell: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links that join the classes of a cell: every asking text is compared with all that do not ask."""
    asks = cell.column("asks").to_numpy()
    label = cell.column("class").combine_chunks().dictionary_encode().indices.to_numpy()
    size = pc.list_value_length(cell.column("shingles")).to_numpy()
    kinds, shingle = np.unique(pc.list_flatten(cell.column("shingles")).to_numpy(), return_inverse=True)
    ends, held = np.cumsum(size), np.flatnonzero(~asks)
    of_held, starts = shingle[np.repeat(~asks, size)], np.cumsum(size[held]) - size[held]
    joined, own, links = np.arange(label.max() + 1), np.zeros(len(kinds), np.int32), []
    for k in np.flatnonzero(asks) if len(held) and len(joined) > 1 else ():
        mine = shingle[ends[k] - size[k]:ends[k]]
        own[mine] = 1
        both = np.add.reduceat(own[of_held], starts)
        own[mine] = 0
        near = held[both / (size[held] + size[k] - both) >= threshold]
        found, at = np.unique(joined[label[near]], return_index=True)
        new = found != joined[label[k]]
        links += [(k, other) for other in near[at[new]]]
        joined[np.isin(joined, found[new])] = joined[label[k]]
    keys, ends_of = cell.column("text_key").combine_chunks(), np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([keys.take(pa.array(ends_of[:, 0])), keys.take(pa.array(ends_of[:, 1]))], ["a", "b"])


def _links_between_classes(open_texts: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare all texts of different classes in each group: a, b, enough links to join what is similar.

    Texts outside a group's largest class ask, and all texts of the group answer.  Both sides
    are dealt out to blocks of bounded size, and each pair of blocks is a cell of its own.
    """
    open_texts = stored(open_texts.join(sets.select("text_key", F.size("shingles").alias("size")), "text_key"), "open-texts")
    blocks = lambda size: F.ceil(size / BLOCK_SHINGLES).cast("int")
    groups = (open_texts.groupBy("group", "class").agg(F.sum("size").alias("size"))
              .groupBy("group").agg(F.max_by("class", F.struct("size", "class")).alias("largest"), blocks(F.sum("size")).alias("answering"),
                                    blocks(F.sum("size") - F.max("size")).alias("asking")).where("asking > 0"))
    block = lambda count: F.pmod(F.xxhash64("text_key"), F.col(count)).cast("int")
    cell = lambda answers, asks, side: F.struct(F.xxhash64("group", answers, asks).alias("cell"), F.lit(side).alias("asks"))
    each = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    answers = F.transform(each("asking"), lambda k: cell(block("answering"), k, False))
    asks = F.transform(each("answering"), lambda k: cell(k, block("asking"), True))
    placed = (open_texts.join(groups, "group")
              .select("text_key", "class", F.explode(F.when(F.col("class") == F.col("largest"), answers).otherwise(F.concat(answers, asks))).alias("at"))
              .select("text_key", "class", "at.*").join(sets, "text_key"))

    def run(batches):
        held, last = [], None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            edges = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True][:len(cells) + 1]) if len(cells) else []
            for start, end in zip(edges[:-1], edges[1:]):
                if held and cells[start] != last:
                    yield _cell_links(pa.Table.from_batches(held), threshold)
                    held = []
                held.append(batch.slice(start, end - start))
                last = cells[start]
        if held:
            yield _cell_links(pa.Table.from_batches(held), threshold)

    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a binary, b binary")


def text_classes(texts: DataFrame, threshold: float = 0.8, size: int = SHINGLE, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Class of every text that is similar to another: node (its key), root (the least key of the class).

    With the default bands a pair at the threshold shares none, and may be missed, with a
    probability of about 1e-5; where all that two texts share are runs of one word, below 5e-3.
    """
    banded = stored(_bands(texts, size, bands, rows), "bands")
    shared = stored(banded.groupBy("band").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"))
                    .where("first != last"), "shared-bands")
    pairs = (banded.join(shared, "band").select("text_key", F.explode(F.array("first", "last")).alias("other"))
             .where("text_key != other").select(F.greatest("text_key", "other").alias("a"), F.least("text_key", "other").alias("b")))
    pairs = stored(pairs.distinct(), "candidates")
    sets = stored(_shingle_sets(texts, pairs, size), "shingle-sets")
    side = lambda name: sets.select(F.col("text_key").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    links = (pairs.join(side("a"), "a").join(side("b"), "b")
             .where(both / (F.size("of_a") + F.size("of_b") - both) >= threshold).select("a", "b"))
    classes = stored(components(links), "text-classes")
    more = stored(_links_between_classes(_open_groups(banded, shared, classes), sets, threshold), "links-between-classes")
    if more.isEmpty():
        return classes
    return stored(components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more)), "text-classes")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Put documents whose word shingles are similar into one class, directly or by a chain of links.

    Returns one row per input row: doc_id, class_id (the least id of the class) and
    class_size (rows).  Equal texts always share a class: null and empty texts count
    as equal, and repeated rows as copies.  Rows without an id belong to classes like
    others; a class of such rows only has a null class_id.  An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(body)).alias("text_key"), body.alias("text"))
    classes = text_classes(docs.select("text_key", "text"), threshold)
    placed = (docs.select("doc_id", "text_key").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
              .select("doc_id", F.coalesce("root", "text_key").alias("class")))
    placed = stored(placed, "classed-documents")
    groups = stored(placed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size")), "class-sizes")
    return placed.join(groups, "class").select("doc_id", "class_id", "class_size")


def classed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates(read_documents(spark, data_dir))
