"""Test-set passages in documents against brute force on small made-up texts."""

import random
import re

import numpy as np
import pytest

from churnwise.llm import decontamination
from churnwise.llm.fm_index import FmIndex

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, size=10):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        held = words_of(item)
        windows = {tuple(held[k:k + size]) for k in range(max(len(held) - size + 1, 1))} - {()}
        for k in range(len(words)):
            for w in windows:
                if tuple(words[k:k + len(w)]) == w:
                    hit.update(range(k, k + len(w)))
                    names.add(name)
    return len(words), sorted(hit), sorted(names - {None})


@pytest.mark.parametrize("symbols, kinds", [(1, 2), (40, 3), (900, 4), (900, 300)])
def test_index_finds_every_occurrence(symbols, kinds):
    rng = np.random.default_rng(symbols)
    text = rng.integers(0, kinds, symbols)
    text[-1] = 0
    index = FmIndex(text, kinds, sample=3)
    phrases = [rng.integers(1, kinds, n) for n in (1, 2, 3, 4) for _ in range(20)]
    for phrase, low, high in zip(phrases, *index.search(np.array([np.r_[[0] * (4 - len(p)), p] for p in phrases]).astype(int))):
        places = [k for k in range(symbols - len(phrase) + 1) if (text[k:k + len(phrase)] == phrase).all()]
        assert sorted(index.locate(np.arange(low, max(low, high)))) == places


@pytest.mark.parametrize("block_bytes, shard_bytes", [(1 << 25, 1 << 23), (600, 2_000)])
def test_passages_of_test_items(spark, monkeypatch, block_bytes, shard_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(7)
    say = lambda n, kinds=40: " ".join(rng.choice(["Word", "wORD", "ünï", "漢字", "it's"]) + str(rng.randrange(kinds)) for _ in range(n))
    items = [(k, say(rng.randint(1, 30))) for k in range(40)]
    items += [(100, None), (101, ""), (102, " .! "), (None, say(12)), (3, items[3][1]), (7, say(15)), (103, "same " * 14)]
    texts = [None, "", " ,; ", "one", "same " * 12, "same " * 8] + [say(rng.randint(1, 60), 90) for _ in range(20)]
    for _ in range(60):
        held = words_of(rng.choice(items)[1])
        cut = held[rng.randint(0, 3):len(held) - rng.randint(0, 3)]
        texts.append(say(rng.randint(0, 20)) + rng.choice([" ", "-", "\n"]) + ", ".join(w.upper() if w.isascii() else w for w in cut) + " " + say(rng.randint(0, 9)))
    texts += texts[-9:]
    docs = spark.createDataFrame([(i % 70 or None, t, "x", [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, items string, spans array<int>").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark)
    rows = found.collect()
    strings = [(None if n is None else str(n), t) for n, t in items]
    key = lambda r: (r[0] or 0, r[1] or "")
    want = sorted(((i % 70 or None, t, *brute_force(t, strings)) for i, t in enumerate(texts)), key=key)
    got = sorted(((r["doc_id"], r["text"], r["n_words"], [w for s in r["spans"] for w in range(s["start"], s["stop"])], r["items"])
                  for r in rows), key=key)
    assert got == want
    assert sum(bool(r[3]) for r in want) > 30
    left = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(found.where("doc_id > 30")).collect()}
    hits = {r[0]: r for r in want if (r[0] or 0) > 30}
    for i, text in left.items():
        gone = set(hits[i][3])
        assert words_of(text) == [w for k, w in enumerate(words_of(hits[i][1])) if k not in gone] or not gone


def test_without_documents_or_items(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "long, text string"
    empty = spark.createDataFrame([], "item_id " + none)
    assert decontamination.find_passages(docs, empty).select("n_words", "spans", "items").collect() == [(2, [], [])]
    assert decontamination.find_passages(spark.createDataFrame([], "doc_id " + none), empty).count() == 0
