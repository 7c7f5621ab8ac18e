import random
import re
from collections import Counter, defaultdict

from conftest import tables
from riskflow.llm.decontamination import contaminated_documents, find_passages, without_passages


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)) if len(words) >= 5 else Counter([tuple(words)])


def plain(texts, items):
    """Every window of every text against every item: (doc, item) -> best similarity."""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    out = {}
    for item, text in items:
        want = split(text)
        target = shingles(want)
        for doc, body in texts:
            words = split(body)
            for i in range(max(1, len(words) - len(want) + 1)) if want else ():
                window = shingles(words[i:i + len(want)])
                shared = sum((window & target).values())
                score = shared / sum((window | target).values())
                if score >= 0.8:
                    out[doc, item] = max(score, out.get((doc, item), 0))
    return out


def test_windows_equal_a_plain_search(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["Ab", "ab", "é", "the", "of", "x1"]) + str(rng.randint(0, 40))
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 5, 6, 20, 40, 41])))) for i in range(30)]
    items += [(30, None), (31, ""), (32, items[4][1]), (33, "a a a a a a a a a a a a")]
    texts = [(0, None), (1, ""), (2, "ab"), (3, "a " * 400)]
    for d in range(4, 60):
        words = [word() for _ in range(rng.randint(0, 60))]
        part = (rng.choice(items)[1] or "").upper().split()
        for _ in range(rng.randint(0, 2) if part else 0):
            part[rng.randrange(len(part))] = word()
        texts.append((d, " ".join(words + part + words[::-1])))
    docs = spark.createDataFrame([(*t, 9) for t in texts + texts[-2:]], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(*i, 9) for i in items], "item_id long, text string, doc_id int")
    want = plain(texts, items)
    for at_once in (1000, 7):
        got = defaultdict(list)
        for r in find_passages(docs, bench, items_at_once=at_once).collect():
            got[r.doc_id, r.item_id].append(r.similarity)
        assert {k: max(v) for k, v in got.items()} == want
        clean = without_passages(docs, bench, items_at_once=at_once)
        assert clean.schema == docs.schema
        assert {r.doc_id for r in clean.collect()} == {d for d, _ in texts} - {d for d, _ in want}
    assert len(want) > 20
    assert find_passages(docs, bench.limit(0)).count() == 0 == find_passages(docs.limit(0), bench).count()


def test_a_text_shorter_than_the_item_is_compared_whole(spark):
    words = [f"w{i}" for i in range(38)]
    texts = [(1, " ".join(words[:-2])), (2, " ".join(words[5:])), (3, " ".join(words[:-8])), (4, "w0 w1")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    got = sorted(map(tuple, find_passages(docs, bench).collect()))
    assert got == [(1, 7, 0, 36, 32 / 34), (2, 7, 0, 33, 29 / 34)]
    assert sorted(r.doc_id for r in without_passages(docs, bench).collect()) == [3, 4]


def test_documents(spark):
    got = contaminated_documents(spark, tables("0.01"))
    bench = {r.item_id: r.text for r in spark.read.parquet(tables("0.01") + "/benchmark.parquet").collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(tables("0.01") + "/documents.parquet").collect()}
    verbatim = {(d, i) for d, t in texts.items() for i, b in bench.items() if b in (t or "")}
    assert verbatim and verbatim <= {(r.doc_id, r.item_id) for r in got.collect()}
