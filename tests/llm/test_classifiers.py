"""Trained classifiers on held-out labels, and on odd rows made up for the test."""

import numpy as np
import pytest

from churnwise.llm import quality_model, toxicity
from churnwise.llm.tables import read_labels


@pytest.fixture(scope="module")
def sf01(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def accuracy(found, labels, label):
    rows = found.where("held_out").join(labels, "doc_id").select("score", "predicted", label).collect()
    ones, zeros = ([r["score"] for r in rows if r[label] == c] for c in (1, 0))
    better = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))
    return better, sum(r["predicted"] == r[label] for r in rows) / len(rows)


def test_quality_of_documents_held_out(spark, sf01):
    found = quality_model.score_documents(spark, sf01)
    auc, right = accuracy(found, read_labels(spark, sf01), "quality")
    assert auc > 0.98 and right > 0.97


def test_toxicity_of_documents_held_out(spark, sf01):
    found = toxicity.score_documents(spark, sf01)
    auc, right = accuracy(found, read_labels(spark, sf01), "toxic")
    assert auc > 0.98 and right > 0.95


ROWS = [(1, "You utter nincompoop. Good day to all.", 1, 0), (2, "A calm walk in the park.", 0, 1),
        (None, None, None, None), (3, "", 0, None), (4, "Good day. Then: nincompoop again!", 1, 0),
        (5, "x" * 300_000, 0, 1), (2, "A calm walk in the park.", 0, 1)]


@pytest.mark.parametrize("times", [0, 1, 40])
def test_odd_rows_are_scored(spark, times):
    """Made-up texts and labels; ``times`` repeats them until there is enough to learn from."""
    rows = [(i and i + 10 * k, t, toxic, good, "x") for k in range(times) for i, t, toxic, good in ROWS]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int, score string")
    documents, labels = table.select("doc_id", "text", "score"), table.select("doc_id", "toxic", "quality")
    for module in (quality_model, toxicity):
        found = module.score(documents, module.train(documents, labels)).collect()
        assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    if times == 40:
        text = ROWS[0][1]
        hit = next(r for r in found if r["doc_id"] == 1)
        assert text[hit["worst_start"]:hit["worst_end"]] == "You utter nincompoop."
        assert hit["score"] > 0.5 > next(r for r in found if r["doc_id"] == 2)["score"]


def test_dictionary_sees_the_end_of_long_texts():
    rng = np.random.default_rng(4)
    start = lambda: "".join(map(chr, rng.integers(33, 127, 9 * quality_model.PIECE)))
    phrase = "a phrase that only the ends of these made-up texts have in common"
    assert phrase.encode() in quality_model._dictionary([start() + phrase * 5 for _ in range(40)], 20_000)
