"""URL verdicts where one of them is rare."""

import re

from churnwise.llm import url_filter


def test_rare_verdict_is_learnt_and_all_labelled_urls_counted(spark, monkeypatch):
    counted, count = [], url_filter.suffix_statistics
    monkeypatch.setattr(url_filter, "suffix_statistics", lambda labelled: counted.append(labelled.count()) or count(labelled))
    urls = [f"https://a{i}.org/x{i}" for i in range(400)] + ["https://b.com/de/1", "https://c.net/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = {r["page_id"]: r for r in url_filter.judge(pages, sample_rows=20, rounds=2).collect()}
    assert len(judged) == 402 and judged[400]["verdict"] == "block"
    assert judged[401]["score"] is not None
    assert counted == [401]


def plain_parts(url):
    _, found, rest = (url or "").partition("://")
    at = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    path = re.split("[?#]", rest[at:])[0]
    return (re.sub("[A-Z]", lambda m: m[0].lower(), rest[:at]), path) if found else ("", "")


def plain_rule(host, path):
    fits = [r for r, _ in url_filter.RULES for domain, _, start in [r.partition("/")]
            if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start)]
    return max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    hosts = ["org", "example.org", "A.Example.ORG", "notorg", "x.com", "com", "b.com.", "", "é.com", "user@x.com:80", "ÉX.org"]
    tails = ["", "/", "/es/", "/es", "/en/1", "/en/12/x", "/en/2", "/fr/a?b=/de/", "/de/#x", "?q=/de/", "#/fr/", "/DE/", "/a\nb", "//fr/", "/de/" + "x" * 9000]
    urls = [f"http://{h}{t}" for h in hosts for t in tails] + [None, "", "x.com/de/", "://org/", "a://b://c/d", "https:/org/"]
    urls += urls[:5]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_filter.judge(pages, rounds=2).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path = plain_parts(urls[r["page_id"]])
        rule = plain_rule(host, path)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), urls[r["page_id"]]
        assert r["verdict"] == dict(url_filter.RULES)[rule] if rule else r["verdict"] in ("allow", "block")


def test_no_pages(spark):
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0
