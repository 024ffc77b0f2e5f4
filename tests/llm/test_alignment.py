"""Linked tokens of two tokenizers against a plain double loop."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnwise.llm import alignment
from churnwise.llm.sparse import Csr
from churnwise.llm.tables import stored


def test_products_of_sparse_matrices():
    rng = np.random.default_rng(2)
    for shape in ((1, 1, 1), (5, 7, 3), (20, 30, 25), (4, 0, 6)):
        a, b = rng.integers(0, 3, shape[:2]), rng.integers(0, 3, shape[1:])
        sparse = lambda m: Csr.of(*np.nonzero(m), m[np.nonzero(m)], *m.shape)
        got = sparse(a) @ sparse(b)
        dense = np.zeros((shape[0], shape[2]), int)
        dense[got.rows, got.columns] = got.values
        assert (dense == a @ b).all()
        assert (sparse(a).transposed().starts == sparse(a.T).starts).all()


def linked(text, a, b):
    """Groups of ids, by walking both tokenizations to the next common end."""
    if not text:
        return []
    letters = alignment.byte_alphabet()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends = lambda tokens: np.cumsum([len(t) for t in tokens]).tolist()
    common = sorted(set(ends(bytes_a)) & set(ends(bytes_b)))
    groups = [([], []) for _ in common]
    for side, ids, stops in ((0, ids_a, ends(bytes_a)), (1, ids_b, ends(bytes_b))):
        for i, stop in zip(ids, stops):
            groups[next(k for k, c in enumerate(common) if c >= stop)][side].append(i)
    return groups


@pytest.mark.parametrize("table_pairs", [1 << 21, 40, 0])
def test_links_and_their_weights(spark, table_pairs):
    files = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model")
    texts = [None, "", " ", "\n\n", "a", "Hello world, hello tokenizers!", "Hello world, hello tokenizers!", "naïve café — 漢字かな 🙂🙂",
             "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "x▁y", "<|endoftext|> and <s> </s>", "  two  spaces\tand tabs ",
             "1234567890 3.14159", "the cat and the hat and the bat", "tokenizers tokenize tokens", "don't we'll I'm", "\x00\x01"]
    texts += [" ".join(t.split()[::-1]) for t in texts[5:] if t] * 2
    docs = spark.createDataFrame([(k % 30, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, groups string, n_a int").repartition(4)
    aligned = stored(alignment.align(docs, *paths), "alignment-test")
    got = alignment.weigh_links(aligned, table_pairs).collect()

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    groups = [linked(t, a, b) for t in texts]
    links = [Counter((x, y) for g in gs for x in g[0] for y in g[1]) for gs in groups]
    count = Counter(p for c in links for p in c)
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    want = [(k % 30, sum(len(g[0]) for g in gs), sum(len(g[1]) for g in gs), len(gs), sum(c.values()),
             ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in gs),
             sum(n for p, n in c.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in c.items()))
            for k, (gs, c) in enumerate(zip(groups, links))]
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(bool(gs) for gs in groups) > 30 and not linked("x▁y", a, b)


def test_without_documents(spark):
    files = os.environ["TOKENIZER_DIR"]
    empty = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align(empty, os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    assert alignment.weigh_links(aligned).count() == 0
