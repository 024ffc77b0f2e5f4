"""Repeated passages and suffixes against brute force on small made-up texts."""

import hashlib
import random
import re

import pytest

from churnwise.llm import passage_dedup, suffix_dedup

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Texts that share passages of many lengths, with odd rows among them."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["é", "ß…", "x\x1cy", "a b", "漢字"]
    say = lambda k: rng.choices(words, k=k)
    shared = [say(rng.randint(5, 60)) for _ in range(12)]
    texts: list[str | None] = [None, "", " \n\t", "one", "same same " * 40, "same same " * 40]
    while len(texts) < n:
        parts = [rng.choice(shared) if rng.random() < 0.5 else say(rng.randint(0, 30)) for _ in range(rng.randint(1, 8))]
        texts.append(rng.choice([" ", "\n", " \x0b", "\t"]).join(w for p in parts for w in p))
    texts += rng.choices(texts, k=n // 8)
    return texts


def cut_words(rows, size):
    seen = {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        for k in range(len(words) - size + 1):
            seen.setdefault(tuple(words[k:k + size]), i)
    out = []
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - size + 1):
            if i is not None and seen[tuple(words[k:k + size])] < i:
                gone.update(range(k, k + size))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return out


@pytest.fixture
def shuffle_partitions(spark, partitions):
    """Many small partitions put the same passage on both sides of boundaries."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield partitions
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("seed, partitions", [(1, 1), (2, 60)])
def test_words_of_earlier_passages_go(spark, seed, shuffle_partitions):
    rows = [(i, t) for i, t in enumerate(made_up_texts(seed, 150))] + [(None, "w1 w2 w3 " * 9), (3, "one")]
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, words string, word int").repartition(5)
    got = passage_dedup.remove_repeated_passages(df).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(map(tuple, got), key=order) == sorted(cut_words(rows, 13), key=order)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert passage_dedup.remove_repeated_passages(empty).count() == 0


def cut_bytes(rows, size):
    places = {}
    for n, (_, text) in enumerate(rows):
        body = (text or "").encode()
        for k in range(len(body) - size + 1):
            places[body[k:k + size]] = places.get(body[k:k + size], 0) + 1
    out = []
    for i, text in rows:
        body = (text or "").encode()
        gone = [False] * len(body)
        for k in range(len(body) - size + 1):
            if places[body[k:k + size]] > 1:
                gone[k:k + size] = [True] * size
        kept = bytes(b for b, g in zip(body, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(body), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return out


@pytest.mark.parametrize("seed, partitions, crowd", [(3, 1, 50_000), (4, 60, 50_000), (5, 60, 1)])
def test_repeated_strings_go(spark, monkeypatch, seed, shuffle_partitions, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    rows = [(i, t) for i, t in enumerate(made_up_texts(seed, 120))] + [(None, "w1 w2 w3 " * 30), (3, "one"), (7, "a" * 900)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, suffix string, start int").repartition(5)
    got = suffix_dedup.remove_repeated_strings(df).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted(((*r[:5], bytes(r[5])) for r in got), key=order) == sorted(cut_bytes(rows, 200), key=order)


def test_no_strings_without_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0
