"""Exact copies against a dictionary of texts, on made-up rows."""

import hashlib
import random

from churnwise.llm import exact_dedup


def test_copies_equal_a_dictionary_of_texts(spark):
    rng = random.Random(6)
    long = "same start " * 60
    kinds = [None, "", " ", "a", "b", "A", long, long + "x", long + "y", "é", "e\u0301"]
    texts = [rng.choice(kinds) for _ in range(200)] + [f"only {k}" for k in range(40)]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    got = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(5)).collect()
    groups: dict[str, list[int]] = {}
    for k, t, _ in rows:
        groups.setdefault(t or "", []).append(k)
    want = [(k, max(groups[t or ""]), len(groups[t or ""]), k == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
            for k, t, _ in rows]
    assert sorted(map(tuple, got)) == want


def test_rows_without_an_id_and_no_rows(spark):
    make = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.mark_copies(
        make([(None, "a"), (3, "a"), (None, "b"), (None, "b"), (None, "c")])).collect()}
    assert got == {(None, 3, 2, False), (3, 3, 2, True), (None, None, 2, True), (None, None, 1, True)}
    assert exact_dedup.mark_copies(make([])).count() == 0
