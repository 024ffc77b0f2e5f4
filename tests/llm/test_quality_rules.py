"""Measures of texts and verdicts on hosts, against plain Python on made-up rows."""

import random
import re
from collections import Counter


from churnwise.llm import quality_rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def measures(text: str | None):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    count, repeated = Counter(windows), set()
    for k, w in enumerate(windows):
        if count[w] > 1:
            repeated.update(range(k, k + 5))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_verdicts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "same " * 30, "x\ny\nx\n\n\nx", "# $% <b> a|b & *", "é 漢字 🙂 a b\u2003c",
             " ".join(f"w{k}" for k in range(4000)), "a b c d e f " * 700]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d\t", "e# "]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    rows = [(k, t, None if k % 7 == 0 else f"host{k % 3}", "x") for k, t in enumerate(texts)]
    rows.append(rows[5])
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string, rate string")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = measures(texts[r["doc_id"]])
        assert tuple(r)[1:6] == want, texts[r["doc_id"]]
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r["kept"] == (not r["base_failed"] and r["host_rate"] <= 0.5)


def test_bad_hosts_take_their_good_documents_along(spark):
    good = " ".join(f"word{k}" for k in range(40))
    rows = [(k, "junk" if k % 10 else good, "bad") for k in range(100)] + [(k, good, "fine") for k in range(100, 200)] + [(200, "junk", "new")]
    got = {r["doc_id"]: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[0]["kept"] and not got[0]["base_failed"] and got[100]["kept"]
    assert 0.45 < got[200]["host_rate"] < 1  # one failure says little about a host


def test_no_documents(spark):
    assert quality_rules.judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
