"""Tokenizing and packing against the tokenizer libraries themselves."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from churnwise.llm import byte_bpe, packing

ODD = [None, "", " ", "  ", "a", " a  b\n\n c \n", "it's we'll I'D\x1cx\x85y​z　", "x" * 5000, "ab" * 3000,
       "Ångström Ångström ΣΑΣ İ", "<|endoftext|> 12345 ١٢٣", "日本語のテキスト。", "👩‍👩‍👧 ok", "\t\tq \t r", "end  "]


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()
    texts = ODD + [r["text"] for r in docs] + ODD[:4]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, ids string, start int").repartition(3)


def test_byte_ids_equal_the_library_and_decode_back(rows, documents):
    import tiktoken

    path = os.path.join(folder(), "byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(documents, path), path).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r["doc_id"]][1] or ""
        assert r["ids"] == library.encode_ordinary(text), text[:80]
        assert bytes(r["content"]) == text.encode()


def test_leftmost_pair_of_least_rank_merges_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    assert byte_bpe.merge_bytes(b"aaab", ranks) == [2, 3]
    assert byte_bpe.merge_bytes(b"aab", ranks) == [4]


def test_merging_many_matches_at_once_equals_merging_each():
    ranks = byte_bpe.read_ranks(os.path.join(folder(), "byte_bpe_50k.tiktoken"))
    draw = random.Random(3)
    matches = [bytes(draw.choices(b"aeinrst h" if i % 2 else range(256), k=draw.randint(1, 16))) for i in range(2000)]
    matches += [b"a" * 16, b"ab" * 8, matches[0]]
    found = byte_bpe.ShortMerger(ranks).merge(matches, 16)
    assert [np.frombuffer(x, "<i4").tolist() for x in found] == [byte_bpe.merge_bytes(m, ranks) for m in matches]


def test_every_token_is_packed_once(rows, documents):
    from tokenizers import Tokenizer

    path = os.path.join(folder(), "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents, path).collect():
        assert r["length"] * 4 == len(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]].append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(texts[i])
        assert np.frombuffer(b"".join(p for _, p, _ in pieces), "<u4").tolist() == ids
        assert {n for *_, n in pieces} == {len(ids)}
        assert [s for s, *_ in pieces] == [sum(len(p) // 4 for _, p, _ in pieces[:k]) for k in range(len(pieces))]
    filled = []
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
        filled.append(at)
    assert sum(n < 4090 for n in filled) <= 2 * 3


def test_closest_fill_is_the_best_subset_with_the_longest_piece():
    from collections import Counter
    from itertools import combinations

    rng = random.Random(5)
    for _ in range(60):
        sizes = [rng.randint(1, 40) for _ in range(9)]
        chosen = packing.closest_fill(Counter(sizes), 64)
        assert not chosen - Counter(sizes)
        rest = sorted(sizes)[:-1]
        best = max(s for k in range(len(rest) + 1) for c in combinations(rest, k) if (s := sum(c) + max(sizes)) <= 64)
        assert sum(s * n for s, n in chosen.items()) == best


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, os.path.join(folder(), "word_bpe_49k.json")).count() == 0
    assert byte_bpe.encode(none, os.path.join(folder(), "byte_bpe_50k.tiktoken")).count() == 0
