"""Near-duplicate classes against brute force, on made-up texts and on a document table."""

import random
from collections import defaultdict

import numpy as np
import pytest

from churnwise.llm import near_dedup
from churnwise.llm.components import components


def classes_of(texts, threshold=0.8):
    """Every pair compared: rows in one class if linked by similar texts."""
    def grams(t):
        w = (t or "").encode().split()
        return frozenset(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))) if w else frozenset()

    sets = list(map(grams, texts))
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            union = len(sets[i] | sets[j])
            if (texts[i] or "") == (texts[j] or "") or union and len(sets[i] & sets[j]) / union >= threshold:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(texts))]


def test_classes_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one two", "one two", "two one", " \n"]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(6, 250))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 4])):
            base = list(base)
            for _ in range(rng.randint(1, 3)):
                base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    texts += rng.choices(texts, k=10)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, a string, band int")
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(df.repartition(5)).collect()}
    expected = classes_of(texts)
    assert [found[i]["class_id"] for i in range(len(texts))] == expected
    assert [found[i]["class_size"] for i in range(len(texts))] == [expected.count(c) for c in expected]


def test_large_group_of_edited_copies(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 50_000)  # several blocks
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    base, texts = rng.choices(words, k=200), []
    for _ in range(1000):
        copy = list(base)
        for at in rng.sample(range(200), 3):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(df).collect()}
    assert [found[i] for i in range(len(texts))] == classes_of(texts)


def test_passages_that_one_text_repeats(spark):
    """Made-up pairs: the second text has a few words changed and half its passages 30 times."""
    rng = random.Random(11)
    words, texts = [f"w{i}" for i in range(9000)], []
    for _ in range(150):
        lines = [" ".join(rng.choices(words, k=30)) for _ in range(10)]
        edited = [*lines[:-1], lines[-1] + " " + " ".join(rng.choices(words, k=4))]
        texts += ["\n".join(lines), "\n".join(edited[:5] + [line for line in edited[5:] for _ in range(30)])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(df).collect()}
    expected = classes_of(texts)
    assert sum(expected[i] == i - 1 for i in range(1, 300, 2)) > 100
    assert [found[i] for i in range(len(texts))] == expected


def test_shingles_weigh_their_different_words():
    data = np.frombuffer(b"a b c d e a a a a a", np.uint8)
    _, shingle, weight = near_dedup.shingles(data, np.array([0, len(data)]))
    assert len(shingle) == 6 and sorted(weight) == [6, 7, 8, 9, 10, 10]


def test_registers_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(0)
    h = rng.integers(0, 2**63, 300, dtype=np.uint64)
    w = rng.integers(1, 5, 300).astype(float)
    v = np.where(np.arange(300) < 220, w, 0)
    pick = np.flatnonzero(v)
    held = near_dedup.signatures(np.r_[np.zeros(300, int), np.ones(len(pick), int)], np.r_[h, h[pick]], np.r_[w, v[pick]], 2, 4000)
    expected = sum(1 / np.maximum(w / w[i], v / v[i]).sum() for i in pick)
    assert np.mean(held[0] == held[1]) == pytest.approx(expected, abs=0.03)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, k) for k in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    rng.shuffle(links)
    found = defaultdict(set)
    for r in components(spark.createDataFrame(links, "a long, b long")).collect():
        found[r["root"]].add(r["node"])
    assert found == {0: set(range(61)), 100: set(range(100, 150)), 200: {200, 201}}


def test_no_documents(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
