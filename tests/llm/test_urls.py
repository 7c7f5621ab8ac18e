import random
import re

import pytest

from riskflow.llm.urls import DEFAULT_RULES, Rule, judge


def plain(url, rules, default="allow"):
    """The rules read one by one, without an automaton."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for rule in rules:
        h, slash, p = rule.pattern.partition("/")
        glob = lambda text: ".*".join(map(re.escape, text.split("*")))
        fits = re.fullmatch(r"(.*\.)?" + glob(h), host, re.S) and re.match(glob(slash + p), path, re.S)
        if fits and (best is None or len(rule.pattern) > len(best.pattern)):
            best = rule
    return host, path, best and best.pattern, best.verdict if best else default


URLS = [None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://A.NET/x", "http://knet/",
        "http://example.net/en/1", "http://example.net/en", "http://blog.example.com/de/x?y=/fr/",
        "http://a.org/fr/", "http://a.org?x=http://b.net/", "http://a.com/x.net/", "http://É.net/é#z",
        "ftp://x://y.net/", "http://example.com/de/" + "x" * 50_000]


@pytest.mark.parametrize("rules", [
    DEFAULT_RULES,
    [Rule("*shop.com/*/buy", "block"), Rule("com", "allow"), Rule("a*c.com/x", "block")],
    [Rule("example.com/" + "de/" * k, "block") for k in range(40)],
    [],
])
def test_automaton_equals_reading_rules_one_by_one(spark, rules):
    rng = random.Random(3)
    parts = ["example", "net", "com", "org", "shop", "abc", "de", "en", "fr", "buy", "x"]
    urls = URLS + ["http://" + ".".join(rng.choices(parts, k=rng.randint(1, 4))) + "/"
                   + "/".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(500)]
    rows = [(i, u, "clash") for i, u in enumerate(urls)] + [(None, "http://a.net/", "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge(pages, rules).collect()}
    assert len(got) == len(rows)
    for i, url, _ in rows:
        assert got[i] == plain(url, rules), url
    assert judge(pages.limit(0), rules).count() == 0
