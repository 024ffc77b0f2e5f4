"""Find test-set passages in training documents with an FM-index per shard of text.

Each task indexes its documents shard by shard and searches all phrases of the test set
in the index at once.  A phrase is any ten consecutive words of a test item.  Words that
no item holds only separate stretches in the index, and stretches shorter than the
shortest phrase are left out: they cannot hold one.  Nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.arrays import hashed_words, text_chunks, word_spans
from churnwise.llm.fm_index import FmIndex
from churnwise.llm.tables import read_benchmark, read_documents, stored

PHRASE = 10
SHARD_BYTES = 1 << 23
BLOCK_BYTES = 1 << 25
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BETWEEN = np.ones(256, bool)  # all ASCII but digits and small letters
BETWEEN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Phrases:
    """All distinct phrases of some test items, in symbols: a word's place in ``words``, from 1."""
    words: np.ndarray
    rows: np.ndarray  # a phrase each; short ones are filled up with 0 in front
    first_item: np.ndarray  # of each phrase, in ``items``; one more closes the last
    items: np.ndarray
    names: np.ndarray


def _words(texts: pa.Array, limit: int):
    for row, data, bounds in text_chunks(texts, limit):
        yield row, len(bounds) - 1, *hashed_words(LOWER[data], bounds, BETWEEN)


def phrases_of(names: list[str | None], texts: list[str | None], size: int = PHRASE) -> Phrases:
    """Phrases of ``size`` words; an item with fewer words is one phrase."""
    parts = [(h, text + row) for row, _, h, text in _words(pa.array(texts, pa.string()), SHARD_BYTES)]
    hashes = np.concatenate([h for h, _ in parts] or [np.zeros(0, np.uint64)])
    item = np.concatenate([t for _, t in parts] or [np.zeros(0, np.int64)])
    words, symbol = np.unique(hashes, return_inverse=True)
    n_words = np.bincount(item, minlength=len(texts))
    begin = np.cumsum(n_words) - n_words
    place = np.arange(len(item)) - begin[item]
    last = np.flatnonzero(place >= np.minimum(size, n_words[item]) - 1)
    back = np.arange(size - 1, -1, -1)
    rows = np.where(back <= place[last, None], symbol[last[:, None] - np.minimum(back, place[last, None])] + 1, 0)
    rows, phrase = np.unique(rows, axis=0, return_inverse=True)
    held = np.unique(np.c_[phrase.ravel(), item[last]], axis=0)
    return Phrases(words, rows, np.searchsorted(held[:, 0], np.arange(len(rows) + 1)), held[:, 1], np.array(names, object))


def _occurrences(hashes: np.ndarray, text: np.ndarray, phrases: Phrases):
    """First word, length and phrase of every occurrence in these texts."""
    none = [np.zeros(0, np.int64)] * 3
    if not len(hashes) or not len(phrases.rows):
        return none
    symbol = np.searchsorted(phrases.words, hashes)
    symbol = np.where(phrases.words[np.minimum(symbol, len(phrases.words) - 1)] == hashes, symbol + 1, 0)
    sizes = np.count_nonzero(phrases.rows, axis=1)
    known = symbol > 0
    begin = np.flatnonzero(known & np.r_[True, ~known[:-1] | (text[1:] != text[:-1])])
    end = np.flatnonzero(known & np.r_[~known[1:] | (text[1:] != text[:-1]), True]) + 1
    long = end - begin >= sizes.min()
    begin, end = begin[long], end[long]
    if not len(begin):
        return none
    length = end - begin + 1  # and a 0 to close each stretch
    word = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
    closing = np.cumsum(length) - 1
    word[closing] = 0
    symbol = symbol[word]
    symbol[closing] = 0
    index = FmIndex(symbol, len(phrases.words) + 1)
    low, high = index.search(phrases.rows)
    times = high - low
    phrase = np.repeat(np.arange(len(times)), times)
    row = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times - low, times)
    return word[index.locate(row)], sizes[phrase], phrase


def _found(hashes: np.ndarray, text: np.ndarray, phrases: Phrases) -> dict[int, tuple[list, set]]:
    """Per text that has any: spans of words inside phrases, and the names of their items."""
    first, size, phrase = _occurrences(hashes, text, phrases)
    cover = np.bincount(first, minlength=len(text) + 1) - np.bincount(first + size, minlength=len(text) + 1)
    hit = np.flatnonzero(np.cumsum(cover) > 0)
    new = np.r_[True, (np.diff(hit) > 1) | (text[hit[1:]] != text[hit[:-1]])][:len(hit)]
    starts, stops = hit[new], hit[np.r_[new[1:], True][:len(hit)]] + 1
    of = text[starts]
    begin = np.searchsorted(text, of)
    found: dict[int, tuple[list, set]] = {}
    for t, span in zip(of.tolist(), zip((starts - begin).tolist(), (stops - begin).tolist())):
        found.setdefault(t, ([], set()))[0].append(span)
    for pair in np.unique(text[first] * len(phrases.rows) + phrase).tolist():
        t, p = divmod(pair, len(phrases.rows))
        found[t][1].update(phrases.names[phrases.items[phrases.first_item[p]:phrases.first_item[p + 1]]])
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
FOUND = "n_words long, spans array<struct<start: int, stop: int>>, items array<string>"


def _search(rows: DataFrame, phrases: Phrases) -> DataFrame:
    """Add what these phrases find to the spans and items of each row."""
    shared = rows.sparkSession.sparkContext.broadcast(phrases)
    columns, shard_bytes = rows.columns, SHARD_BYTES

    def run(batches):
        for batch in batches:
            for row, n, hashes, text in _words(batch.column("text"), shard_bytes):
                part = batch.slice(row, n)
                spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
                for at, (new, names) in _found(hashes, text, shared.value).items():
                    both = merged([*((s["start"], s["stop"]) for s in spans[at]), *new])
                    spans[at] = [{"start": start, "stop": stop} for start, stop in both]
                    items[at] = sorted(names.union(items[at]) - {None})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(np.bincount(text, minlength=n)),
                     pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))], columns)

    return rows.mapInArrow(run, rows.schema)


def find_passages(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", size: int = PHRASE) -> DataFrame:
    """Find every run of ``size`` consecutive words of a test item in the documents.

    Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.  An item
    with fewer words must occur whole.  Returns one row per input row: doc_id, text,
    n_words, spans (start, stop: words to remove, counted from 0, merged where they
    overlap or touch) and items (sorted ids, as strings, of the items found).

    Null and empty texts have no words.  Repeated documents get equal results.  Items that
    share an id count as one; items without an id are searched for but not listed.
    Without documents the result is empty, without items nothing is found.  The test set
    is searched in blocks of about BLOCK_BYTES, one at a time in a task's memory.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text")).where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                            F.array().cast("array<struct<start: int, stop: int>>").alias("spans"),
                            F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()  # about BLOCK_BYTES
        rows = _search(rows if not block else stored(rows, "searched-documents"),
                       phrases_of([r["name"] for r in held], [r["text"] for r in held], size))
    return rows


def remove_passages(found: DataFrame) -> DataFrame:
    """Cut the spans that ``find_passages`` reports out of ``text``; what lies between cut words goes with them."""
    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for k, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    body = texts[k].encode()
                    data = LOWER[np.frombuffer(body, np.uint8)]
                    starts, ends, _ = word_spans(data, np.array([0, len(data)]), BETWEEN)
                    cuts = [0, *(int(x) for s in spans for x in (starts[s["start"]], ends[s["stop"] - 1])), len(body)]
                    texts[k] = b"".join(body[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return found.mapInArrow(run, found.schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats the test set, and which items it gives away."""
    found = find_passages(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))
