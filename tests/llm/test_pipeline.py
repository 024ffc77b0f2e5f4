"""The whole corpus pipeline, stage by stage."""

import random

import pytest

import corpus_pipeline
from churnwise.llm.tables import read_documents, stored


def test_stages_hand_on_document_tables(spark, sf001):
    docs = read_documents(spark, sf001)
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001), "pipeline-test")
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] == left[4] > left[0] / 2
    assert docs.where("n_chars != char_length(text) or not is_valid_utf8(text)").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == left[4]


def test_repeated_rows_and_rows_without_an_id(spark):
    rng = random.Random(2)
    made_up = lambda n: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))
    twice, nameless, shared, one, other = made_up(60), made_up(60), made_up(40), made_up(60), made_up(60)
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (3, one + shared), (None, other + shared)]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = lambda df: sorted((r["doc_id"] or 0, r["text"]) for r in df.collect())
    once = sorted((i or 0, t) for i, t in set(rows))
    assert left(corpus_pipeline.keep_one_copy(spark, docs, "")) == once
    near = stored(corpus_pipeline.keep_one_near_copy(spark, docs, ""), "pipeline-test")
    assert left(near) == once
    assert left(corpus_pipeline.cut_repeated_strings(spark, near, "")) == sorted([(1, twice), (0, nameless), (3, one), (0, other)])


@pytest.mark.parametrize("texts", [[], [None, None, "", "short"]])
def test_empty_table_and_null_texts(spark, texts):
    docs = spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stored(stage(spark, docs, ""), "pipeline-test")
    left = sorted((r["doc_id"], r["text"]) for r in docs.collect())
    assert left in ([], [(0, None), (3, "short")], [(2, ""), (3, "short")], [(1, None), (3, "short")])
    assert bool(left) == bool(texts)
    pieces = corpus_pipeline.pack_sequences(spark, docs, "")
    assert pieces.select("doc_id").distinct().count() == len(left)
