"""Align the tokens of two tokenizers and say how well established each link is.

Both tokenizers cut the same bytes.  The incidence matrix of tokens and bytes of one, times
the transpose of the other's, links the tokens that overlap; these links fall into groups
wherever both tokenizers cut at the same byte.  Incidence matrices of token ids and groups then
give, by another product, how often two ids of a document share a group.

How many documents link two ids is counted over the whole corpus.  The most frequent pairs,
a table of bounded size, are looked up in every task; only the rare rest is joined.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.arrays import text_chunks
from churnwise.llm.sparse import Csr
from churnwise.llm.tables import read_documents, stored
from churnwise.functions.workers import keep_in_worker

TABLE_PAIRS = 1 << 21
CACHED_CHARS = 1 << 22
CUT = re.compile(r"(?<=\S) (?=\S)")
SPANS_SPACE = re.compile(r"\S ")


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, bytes_json: str, pieces_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(bytes_json), SentencePieceProcessor(model_proto=pieces_model)
        self.a.encode_special_tokens = True
        letter = byte_alphabet()
        names = [self.a.id_to_token(k) for k in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(letter[c] for c in name) if all(c in letter for c in name) else name.encode() for name in names]
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        ids = range(max(len(names), len(pieces)))
        self.names = np.array([f"{k}{mark}" for mark in ("", ",", "|", ";") for k in ids], object)
        self.kinds = len(ids)
        # no token of either runs on over a space, so both cut in front of every single one
        self.apart = not any(SPANS_SPACE.search(t.decode(errors="replace")) for t in self.bytes_a + self.bytes_b)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        return ([e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)],
                self.b.encode(texts, num_threads=1))


def shared_groups(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of every token of two tokenizations of the same bytes, given the tokens' sizes."""
    n = int(sizes_a.sum())
    covers = lambda sizes: Csr.of(np.repeat(np.arange(len(sizes)), sizes), np.arange(n), np.ones(n, np.int64), len(sizes), n)
    overlaps = covers(sizes_a) @ covers(sizes_b).transposed()
    first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    group_a = np.cumsum(np.r_[False, first[1:] > last[:-1]][:len(first)])
    group_b = np.zeros(len(sizes_b), np.int64)
    group_b[overlaps.columns] = group_a[overlaps.rows]
    return group_a, group_b


def _written(ids_a, group_a, ids_b, group_b, last_group, tools: Tokenizers) -> np.ndarray:
    """Every id with the mark that follows it, group by group, the first tokenizer's ids ahead."""
    groups = len(last_group)
    n_a, n_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    at_a = np.arange(len(ids_a)) + (np.cumsum(n_b) - n_b)[group_a]
    at_b = np.arange(len(ids_b)) + np.cumsum(n_a)[group_b]
    code = np.zeros(len(ids_a) + len(ids_b), np.int64)
    code[at_a], code[at_b] = ids_a + tools.kinds, ids_b + tools.kinds  # a comma
    ends = np.cumsum(n_a + n_b) - 1
    code[ends - n_b] += tools.kinds
    code[ends] += np.where(last_group, -1, 2) * tools.kinds
    return tools.names[code]


def _align(texts: list[str], tools: Tokenizers) -> tuple[np.ndarray, list[str], Csr]:
    """Of each text: numbers of tokens, tokens, groups and links; its groups in writing; links by ``a * kinds + b``."""
    whole = [(" " + t).encode() for t in texts]
    tokens = []
    for ids, table in zip(tools.encode(texts), (tools.bytes_a, tools.bytes_b)):
        tokens.append((ids, np.fromiter(map(len, ids), np.int64, len(ids))))
        for k, (found, body) in enumerate(zip(ids, whole)):
            if b"".join(map(table.__getitem__, found)) != body:
                whole[k] = b""
    kept = np.array(list(map(bool, whole)), bool)
    ids, of = [], []
    for found, counts in tokens:
        ids.append(np.fromiter(chain.from_iterable(x for x, k in zip(found, kept) if k), np.int64, int(counts[kept].sum())))
        of.append(np.repeat(np.flatnonzero(kept), counts[kept]))
    (ids_a, ids_b), (of_a, of_b) = ids, of
    group_a, group_b = shared_groups(tools.sizes_a[ids_a], tools.sizes_b[ids_b])
    groups = int(group_a[-1]) + 1 if len(group_a) else 0
    of_group = np.zeros(groups, np.int64)
    of_group[group_a] = of_a

    kinds_a, row_a = np.unique(of_a * tools.kinds + ids_a, return_inverse=True)  # ids of each text
    in_groups = lambda rows, group, height: Csr.of(rows, group, np.ones(len(rows), np.int64), height, groups)
    linked = in_groups(row_a, group_a, len(kinds_a)) @ in_groups(ids_b, group_b, tools.kinds).transposed()
    of_link, first = np.divmod(kinds_a[linked.rows], tools.kinds)
    links = Csr.of(of_link, first * tools.kinds + linked.columns, linked.values, len(texts), tools.kinds**2)

    names = _written(ids_a, group_a, ids_b, group_b, np.r_[of_group[1:] != of_group[:-1], True][:groups], tools)
    size = np.stack([np.bincount(x, minlength=len(texts)) for x in (of_a, of_b, of_group)])
    stops = np.cumsum(size[0] + size[1])
    written = ["".join(names[stop - n:stop]) for stop, n in zip(stops.tolist(), (size[0] + size[1]).tolist())]
    return np.c_[size.T, np.diff(np.r_[0, np.cumsum(links.values)][links.starts])], written, links


class Aligner:
    """Aligns texts from their pieces between single spaces; each distinct piece is aligned once."""

    def __init__(self, tools: Tokenizers):
        self.tools, self.held = tools, CACHED_CHARS + 1

    def _learn(self, pieces: set[str]) -> None:
        if self.held > CACHED_CHARS:
            self.number: dict[str, int] = {}
            self.sizes, self.written, self.links = _align([], self.tools)
            self.held = 0
        new = list(pieces.difference(self.number))
        sizes, written, links = _align(new, self.tools)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.sizes, self.links = np.r_[self.sizes, sizes], self.links + links
        self.written += written
        self.held += sum(map(len, new))

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns of ``align`` but the first."""
        cut = [(CUT.split(t) if self.tools.apart else [t]) if t else [] for t in texts]
        self._learn(set(chain.from_iterable(cut)))
        n = np.fromiter(map(len, cut), np.int64, len(cut))
        of = np.repeat(np.arange(len(cut)), n)
        piece = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64, len(of))
        altered = np.bincount(of, self.sizes[piece, 0] == 0, len(cut)) > 0
        piece, of = piece[~altered[of]], of[~altered[of]]
        ends = np.searchsorted(of, np.arange(len(cut) + 1))
        sizes = np.diff(np.r_[np.zeros((1, 4), np.int64), np.cumsum(self.sizes[piece], axis=0)][ends], axis=0)
        written = list(map(self.written.__getitem__, piece.tolist()))
        entry, pair, times = self.links.take(piece)
        links = Csr.of(of[entry], pair, times, len(cut), self.links.width)
        first, second = np.divmod(links.columns, self.tools.kinds)
        starts = pa.array(links.starts.astype(np.int32))
        return [*map(pa.array, sizes.T), pa.array([";".join(written[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string()),
                pa.ListArray.from_arrays(starts, pa.array(first << 32 | second)), pa.ListArray.from_arrays(starts, pa.array(links.values))]


def align(documents: DataFrame, bytes_path: str, pieces_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every text twice and link the tokens that share a group.

    ``bytes_path`` names a byte-level tokenizer of the ``tokenizers`` library, ``pieces_path`` a
    ``sentencepiece`` model.  Both see the text behind one space, and special tokens as plain text.
    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of
    tokens in a common group), groups (``a1,a2|b1;a3|b2``: ids in order), pairs (distinct
    linked ids, the first tokenizer's in the upper 32 bits) and times (links of each pair).

    Null and empty texts have no tokens; neither has a text that one of the tokenizers
    alters.  Repeated rows and ids get a result each; an empty table gives an empty one.
    """
    with open(bytes_path, encoding="utf-8") as f, open(pieces_path, "rb") as g:
        files = f.read(), g.read()
    version = hashlib.sha256(files[0].encode() + files[1]).hexdigest()
    shared = documents.sparkSession.sparkContext.broadcast(files)

    def run(batches):
        aligner = keep_in_worker("two tokenizers", version, lambda: Aligner(Tokenizers(*shared.value)))
        for batch in batches:
            for row, _, bounds in text_chunks(batch.column("text")):
                part = batch.slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *aligner(part.column("text").to_pylist())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                "n_links long, groups string, pairs array<long>, times array<long>")


def weigh_links(aligned: DataFrame, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Replace pairs and times by n_best and count_sum, from how many documents link two ids.

    ``count_sum`` adds up these counts over a document's links; ``n_best`` is the number of links
    whose count is the highest of all pairs with their first id.  ``aligned`` should be a stored
    table.  At most ``table_pairs`` pairs go to every task; rarer ones are joined, and none of
    these is frequent enough to burden a task.
    """
    spark = aligned.sparkSession
    aligned = aligned.withColumn("row", F.monotonically_increasing_id())
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "linked-pairs")
    highest = counts.groupBy(F.shiftright("pair", 32).cast("int").alias("id")).agg(F.max("n").alias("n")).toPandas()  # a row per id
    best = np.zeros(int(highest["id"].max()) + 1 if len(highest) else 1, np.int64)
    best[highest["id"]] = highest["n"]
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("size")).agg(F.count(F.lit(1)).alias("pairs")).orderBy(F.desc("size")).collect()
    least, held = 0, 0
    for r in sizes:
        held += r["pairs"]
        if held > table_pairs:
            least = 2 ** (r["size"] + 1)
            break
    table = counts.where(F.col("n") >= least).orderBy("pair").toPandas()
    shared = spark.sparkContext.broadcast((table["pair"].to_numpy(), table["n"].to_numpy(), best))
    others = [c for c in aligned.columns if c not in ("pairs", "times")]

    def weigh(batches):
        known, count, best = shared.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            ends = np.r_[0, np.cumsum(pairs.value_lengths().to_numpy())].astype(np.int64)
            pairs, of = pairs.flatten().to_numpy(), np.repeat(np.arange(len(batch)), np.diff(ends))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            n = np.where(found, count[at], 0) if len(known) else np.zeros(len(pairs), np.int64)
            total = lambda x: np.diff(np.r_[0, np.cumsum(x)][ends])
            rare = np.flatnonzero(~found)
            lists = pa.array(np.searchsorted(of[rare], np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(total(times * (found & (n == best[pairs >> 32])))), pa.array(total(times * n)),
                 pa.ListArray.from_arrays(lists, pa.array(pairs[rare])), pa.ListArray.from_arrays(lists, pa.array(times[rare]))],
                [*others, "n_best", "count_sum", "pairs", "times"])

    added = {"n_best": "long", "count_sum": "long", "pairs": "array<long>", "times": "array<long>"}
    schema = aligned.select(*others, *(F.lit(None).cast(t).alias(c) for c, t in added.items())).schema
    weighed = aligned.mapInArrow(weigh, schema)
    if not least:
        return weighed.drop("row", "pairs", "times")
    weighed = stored(weighed, "weighed-links")
    rare = (weighed.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
            .join(counts.where(F.col("n") < least), "pair")
            .join(F.broadcast(spark.createDataFrame(highest).select(F.col("id").alias("first"), F.col("n").alias("best"))),  # a row per id
                  F.shiftright("pair", 32) == F.col("first"))
            .groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    more = lambda c, m: (F.col(c) + F.coalesce(m, F.lit(0))).alias(c)
    return weighed.join(rare, "row", "left").select(*(c for c in others if c != "row"), more("n_best", "more_best"), more("count_sum", "more_sum"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual these links are."""
    files = os.environ["TOKENIZER_DIR"]
    aligned = align(read_documents(spark, data_dir), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    weighed = weigh_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-documents"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
