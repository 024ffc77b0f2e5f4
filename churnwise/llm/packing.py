"""Pack tokenized documents into fixed-size training sequences with minimum slack.

Each window is filled by minimum bin slack: a subset-sum over the lengths that are
still waiting, held as the bits of one integer, finds the multiset that comes closest
to the window's size; walking the saved bits back gives how many of each length to
take.  The same choice then serves as many windows as the counts allow.

Packing is local to a task.  Only one window of each task stays partly filled, and
no text or token moves between machines.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_documents
from churnwise.functions.workers import keep_in_worker

CAPACITY, END_OF_TEXT = 4096, 2
POOL = 8_000
CACHED_WORDS = 400_000


class WordTokens(dict):
    """Token ids of words as little-endian bytes, looked up once per distinct word."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.encode_batch, self.model = tokenizer.encode_batch, tokenizer.model
        trial = ["Aa", "aa", "Zebra", "THE", "unlikeliest"]
        self.plain = self._encode(trial) == [self._merge(w) for w in trial]

    def _merge(self, word: str) -> bytes:
        """Ids of an ASCII word straight from the model: nothing to normalise but its case."""
        return array("I", [t.id for t in self.model.tokenize(word.lower())]).tobytes()

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word; hundreds go in one call, and token offsets tell them apart."""
        out = []
        groups = [words[k:k + 500] for k in range(0, len(words), 500)]
        for group, found in zip(groups, self.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            starts = np.cumsum([0, *(len(w) + 1 for w in group)])
            first = np.array([a for a, _ in found.offsets], np.int64)
            ends = 4 * np.searchsorted(first, starts)
            ids = np.array(found.ids, "<u4").tobytes()
            out += [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return out

    def add(self, words: set[str]) -> None:
        """Make sure that every one of ``words`` has its ids."""
        if len(self) > CACHED_WORDS:
            self.clear()
        others = []
        for w in words:
            if w not in self:
                if self.plain and w.isascii() and w.isalpha():
                    self[w] = self._merge(w)
                else:
                    others.append(w)
        for k in range(0, len(others), 10_000):
            self.update(zip(others[k:k + 10_000], self._encode(others[k:k + 10_000])))


def closest_fill(counts: Counter, capacity: int) -> Counter:
    """Multiset of waiting lengths whose sum comes closest to ``capacity`` from below.

    Starts from the longest waiting length, so that long pieces never pile up.
    """
    longest = max(counts)
    chosen = Counter({longest: 1})
    room = capacity - longest
    reach, steps = 1, []
    for size in sorted((s for s in counts if s <= room), reverse=True):
        for _ in range(min(counts[size] - chosen[size], room // size)):
            wider = (reach | reach << size) & ((2 << room) - 1)
            if wider == reach:
                break
            steps.append((size, reach))
            reach = wider
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    for size, before in reversed(steps):
        if not before >> total & 1:
            chosen[size] += 1
            total -= size
    return chosen


def _windows(waiting: dict[int, list], capacity: int, leave: int):
    """Fill windows until at most ``leave`` pieces wait."""
    counts = Counter({size: len(pieces) for size, pieces in waiting.items()})
    left = counts.total()
    while left > leave:
        chosen = closest_fill(counts, capacity)
        for _ in range(min(counts[s] // n for s, n in chosen.items())):
            yield [waiting[s].pop() for s, n in chosen.items() for _ in range(n)]
            left -= chosen.total()
            if left <= leave:
                break
        for size in chosen:
            counts[size] = len(waiting[size])
            if not counts[size]:
                del counts[size], waiting[size]


def pack(documents: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY, end_of_text: int = END_OF_TEXT) -> DataFrame:
    """Tokenize all documents and place them in sequences of at most ``capacity`` tokens.

    ``tokenizer_path`` names a tokenizer file of the ``tokenizers`` library whose
    tokens never span white space.  Every document ends with ``end_of_text``; a longer
    one is cut into whole sequences and one rest.  Returns one row per piece: doc_id,
    start (tokens of the document before it), length, ids (little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id, offset (in the sequence, without gaps).

    Null and empty texts are the end token alone.  Every input row is a document of its
    own, so repeated rows and ids are packed as often as they occur.  An empty table
    gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    tokenizer = documents.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_of_text], "<u4").tobytes()

    def sequences(batches):
        words = keep_in_worker("word tokens", version, lambda: WordTokens(tokenizer.value))
        waiting: dict[int, list] = defaultdict(list)
        number = TaskContext.get().partitionId() << 32

        def rows(groups):
            nonlocal number
            columns = [[] for _ in range(7)]
            for pieces in groups:
                offset = 0
                for who, start, ids, total in pieces:
                    for column, value in zip(columns, (who, start, len(ids) // 4, ids, total, number, offset)):
                        column.append(value)
                    offset += len(ids) // 4
                number += 1
                if len(columns[0]) >= 2_000:
                    yield columns
                    columns = [[] for _ in range(7)]
            if columns[0]:
                yield columns

        def batch_of(columns):
            types = (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        kind = pa.int64()
        for whole_batch in batches:
            kind = whole_batch.column("doc_id").type
            for k in range(0, len(whole_batch), 500):
                batch = whole_batch.slice(k, 500)
                texts = [(t or "").replace("\n", " ").split(" ") for t in batch.column("text").to_pylist()]
                words.add(set().union(*texts))
                full = []
                for who, parts in zip(batch.column("doc_id").to_pylist(), texts):
                    ids = b"".join(map(words.__getitem__, parts)) + end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = (who, at // 4, ids[at:at + 4 * capacity], len(ids) // 4)
                        if len(piece[2]) == 4 * capacity:
                            full.append([piece])
                        else:
                            waiting[len(piece[2]) // 4].append(piece)
                yield from map(batch_of, rows(full))
                if sum(map(len, waiting.values())) > POOL:
                    yield from map(batch_of, rows(_windows(waiting, capacity, POOL // 2)))
        yield from map(batch_of, rows(_windows(waiting, capacity, 0)))

    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(sequences, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, "
                                      "ids binary, doc_tokens long, sequence_id long, offset long")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace the token ids by their CRC-32."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_checksum(pack(read_documents(spark, data_dir), path))
