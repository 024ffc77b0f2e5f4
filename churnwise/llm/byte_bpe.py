"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

Text is split by a pattern, and each match is merged on its own: again and again the
adjacent pair with the least rank, the leftmost of equals.  A segment tree over the
byte positions keeps that minimum at its root; a merge changes three leaves, so even a
match of a million bytes costs O(n log n).
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_documents
from churnwise.functions.workers import keep_in_worker

# Unicode white space, spelled out because regular expression libraries differ on \s.
SPACE = "\t-\r \x85\xa0  -     　"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
SPACE_RUN = re.compile(f"[{SPACE}] | [{SPACE}]")
NONE = 1 << 62
END = -1  # in place of an id: merged into its left neighbour, or past the end
SHORT = 64  # bytes; longer matches are rare and merged one by one
CACHED = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks file: one base64 byte string and its id per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def key(at: int) -> int:
        """Rank of the pair that begins here, then its position: the least key is the leftmost minimum."""
        middle = after[at]
        rank = ranks.get(piece[at:after[middle]]) if middle < n else None
        return NONE if rank is None else rank << 40 | at

    tree = [NONE] * (2 * leaves)
    get = ranks.get
    for at in range(n - 1):
        rank = get(piece[at:at + 2])
        if rank is not None:
            tree[leaves + at] = rank << 40 | at
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(at: int, least: int) -> None:
        node = at + leaves
        tree[node] = least
        while node > 1:
            other = tree[node ^ 1]
            if other < least:
                least = other
            node >>= 1
            if tree[node] == least:
                break
            tree[node] = least

    while tree[1] != NONE:
        at = tree[1] & (1 << 40) - 1
        gone = after[at]
        after[at] = after[gone]
        if after[at] < n:
            before[after[at]] = at
        update(gone, NONE)
        update(at, key(at))
        if at:
            update(before[at], key(before[at]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class ShortMerger:
    """Merges many short matches at once: a row of the arrays, with its own segment tree, for each match."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {ranks[token[:k]] << 32 | ranks[token[k:]]: rank for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[x] for x in self.pairs.tolist()], np.int64)
        self.bytes = np.array([ranks.get(bytes([b]), END) for b in range(256)], np.int64)

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair of two ids, then its position; NONE for a pair that doesn't merge."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (left >= 0) & (right >= 0), self.merged[found] << 40 | at, NONE)

    def merge(self, matches: list[bytes], leaves: int) -> list[bytes]:
        """Ids, as bytes, of matches of at most ``leaves`` bytes (a power of two)."""
        rows, width = len(matches), leaves + 2
        sizes = np.fromiter(map(len, matches), np.int64, rows)
        text = np.frombuffer(b"".join(m.ljust(width, b"\0") for m in matches), np.uint8).reshape(rows, width)
        places = np.arange(width)
        ids = np.where(places < sizes[:, None], self.bytes[text], END)
        after, before = np.tile(places + 1, (rows, 1)), np.tile(places - 1, (rows, 1))
        tree = np.full((rows, 2 * leaves), NONE)
        tree[:, leaves:] = self._keys(ids[:, :leaves], ids[:, 1:leaves + 1], places[:leaves])
        level = leaves // 2
        while level:
            below = tree[:, 2 * level:4 * level]
            tree[:, level:2 * level] = np.minimum(below[:, ::2], below[:, 1::2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] != NONE)
        while len(live):
            least = tree[live, 1]
            at, merged = least & (1 << 40) - 1, least >> 40
            gone = after[live, at]
            right, left = after[live, gone], before[live, at]
            after[live, at], before[live, right] = right, at
            ids[live, at], ids[live, gone] = merged, END
            nodes = np.stack([gone, at, np.where(left < 0, gone, left)]) + leaves
            tree[live, nodes[0]] = NONE
            tree[live, nodes[1]] = self._keys(merged, ids[live, right], at)
            tree[live, nodes[2]] = np.where(left < 0, NONE, self._keys(ids[live, left], merged, left))
            while nodes[0, 0] > 1:
                tree[live, nodes >> 1] = np.minimum(tree[live, nodes], tree[live, nodes ^ 1])
                nodes >>= 1
            live = live[tree[live, 1] != NONE]
        kept = ids >= 0
        ends = np.cumsum(4 * kept.sum(axis=1)).tolist()
        found = ids[kept].astype("<i4").tobytes()
        return [found[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Ids of texts as bytes; each word is split, and each match merged, once."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.ranks, self.split, self.short = ranks, regex.compile(PATTERN).findall, ShortMerger(ranks)
        self.matches: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}  # by the word that follows a space

    def _merge(self, matches: set[str]) -> list[str]:
        """Add the ids of new matches; returns the long ones, which aren't worth keeping."""
        by_size, long = defaultdict(list), []
        for match in matches.difference(self.matches):
            content = match.encode()
            rank = self.ranks.get(content)
            if rank is not None:
                self.matches[match] = rank.to_bytes(4, "little")
            elif len(content) > SHORT:
                self.matches[match] = np.array(merge_bytes(content, self.ranks), "<i4").tobytes()
                long.append(match)
            else:
                by_size[1 << (len(content) - 1).bit_length()].append((match, content))
        for leaves, group in by_size.items():
            for k in range(0, len(group), 10_000):
                names, contents = zip(*group[k:k + 10_000])
                self.matches.update(zip(names, self.short.merge(contents, leaves)))
        return long

    def texts(self, texts: list[str]) -> list[bytes]:
        """A match begins at every single space between other characters, so there a text can be cut."""
        if len(self.matches) + len(self.words) > CACHED:
            self.matches.clear()
            self.words.clear()
        cut = []
        for text in texts:
            first, *words = [text] if SPACE_RUN.search(text) else text.split(" ")
            cut.append((self.split(first), words))
        fresh = {word: self.split(" " + word)
                 for word in set(chain.from_iterable(words for _, words in cut)).difference(self.words)}
        long = self._merge(set(chain(*(first for first, _ in cut), chain.from_iterable(fresh.values()))))
        match, word = self.matches.__getitem__, self.words.__getitem__
        self.words.update((w, b"".join(map(match, found))) for w, found in fresh.items())
        ids = [b"".join(chain(map(match, first), map(word, words))) for first, words in cut]
        for w in [w for w in fresh if len(w) > SHORT]:
            del self.words[w]
        for m in long:
            del self.matches[m]
        return ids


def encode(documents: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an array column; ``text`` itself is left out.

    No special tokens are added or recognised.  Null and empty texts have no tokens.
    Rows, ids and other columns pass through unchanged, repeated ones too.
    """
    table = read_ranks(ranks_path)
    version = hashlib.sha256(repr(sorted(table.items())).encode()).hexdigest()
    ranks = documents.sparkSession.sparkContext.broadcast(table)
    others = [c for c in documents.columns if c not in (text, ids)]

    def run(batches):
        encoder = keep_in_worker("byte pairs", version, lambda: Encoder(ranks.value))
        for whole in batches:
            for k in range(0, len(whole), 500):
                batch = whole.slice(k, 500)
                found = encoder.texts([t or "" for t in batch.column("_text").to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i) for i in range(len(others))), pa.ListArray.from_arrays(pa.array(ends), values)],
                    [*others, ids])

    rows = documents.select(*others, F.col(text).alias("_text"))
    schema = rows.select(*others, F.array(F.lit(0)).alias(ids)).schema
    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", content: str = "content") -> DataFrame:
    """Add the bytes that the token ids stand for; a null array gives no bytes."""
    tokens = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in read_ranks(ranks_path).items()})
    schema = encoded.withColumn(content, F.lit(b"")).schema

    def run(batches):
        token = tokens.value.__getitem__
        for batch in batches:
            column = batch.column(ids)
            found = [b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, content])

    return encoded.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = decode(encode(read_documents(spark, data_dir).select("doc_id", "text"), path), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"))
