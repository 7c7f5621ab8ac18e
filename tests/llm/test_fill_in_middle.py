import hashlib
import re

from conftest import tables
from riskflow.llm.fill_in_middle import arranged, arranged_documents, restored


def plain(doc, text):
    """The example of one text, cut and joined as Python strings."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return doc, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [None, "", "a", " ", "é", "Word", "two words", "a<P>b", "<S>", "<", "<P", "P>", "ab<", "naïve café 漢字 🙂🙂", "a\nb\r\tc",
         "x" * 5000, "<M<P<S", "1,2;3", "long text " * 40_000]


def test_examples_equal_plain_strings_and_restore(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(400)] + [(None, "no key", "clash"), (3, " ", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = restored(arranged(docs)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted((plain(*r[:2]) for r in rows), key=repr)
    texts = {r[0]: r[1] or "" for r in rows}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert r.restored == texts[r.doc_id] and r.restored_sha256 == sha(r.restored) and r.output_sha256 == sha(r.output)
    assert restored(arranged(docs.limit(0))).count() == 0


def test_stored_documents_restore(spark):
    for sf in ("0.001", "odd"):
        docs = spark.read.parquet(tables(sf) + "/documents.parquet").selectExpr("doc_id", "sha2(ifnull(text, ''), 256) as sha")
        got = arranged_documents(spark, tables(sf))
        assert sorted(map(tuple, got.select("doc_id", "restored_sha256").collect()), key=repr) == \
            sorted(map(tuple, docs.collect()), key=repr)
