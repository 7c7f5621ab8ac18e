import hashlib
import re

from pyspark.sql import functions as F

from conftest import tables
from riskflow.llm.pii import detect, detect_in_documents, fit, redact

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        luhn = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [s[2] for s in sorted(spans)]


# Invented contact data and well-known test card numbers.
TEXTS = [None, "", "é😀 a.b@c.de_x@y.zz", "a@b", "a@b.c.d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1", "010.0001.1.255",
         "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111 5500005555555559", "+1 (017) 555-7713.",
         "+1 2", "+1234567890123456", "0" * 14, "9" * 20_000, "a" * 20_000, "x@" + "a." * 10_000 + "a", "1." * 9_000,
         "4111  1111 1111 1111", "+49 30 1234567 +49 30 7654321"]


def test_strict_spans_equal_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] * 2, "doc_id int, text string, pii int")
    got = detect(docs, lambda text, span: F.lit(False)).collect()
    assert len(got) == 2 * len(TEXTS)
    for r in got:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.pii] == plain(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_documents_equal_a_plain_scan(spark):
    for sf in ("0.001", "odd"):
        texts = {r.doc_id: r.text for r in spark.read.parquet(tables(sf) + "/documents.parquet").collect()}
        for r in detect_in_documents(spark, tables(sf)).collect():
            want = plain(texts[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
            assert set(want) <= set(r.spans.split(",")) | {""}
            assert r.n_email == sum(s.startswith("email") for s in want)


def test_trees_find_numbers_written_without_a_plus(spark):
    # Invented numbers: phone-like ones follow a name, serial numbers sit inside codes.
    texts = [f"reach Ann +1 (2{i:02}) 555-{i:04}" for i in range(100)] + [f"part no x{7000000 + 37 * i}" for i in range(100)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = fit(docs)
    unseen = spark.createDataFrame([("reach Bob 1 (333) 555-1234 now",), ("part no x7123456",)], "text string")
    got = [r.clean for r in detect(unseen, model).select(redact(F.col("text"), F.col("pii")).alias("clean")).collect()]
    assert got == ["reach Bob [phone] now", "part no x7123456"]
    assert detect(docs.limit(0), fit(docs.limit(0))).count() == 0


def test_other_spellings_are_found_where_they_are_common(spark):
    # Invented contact data; most numbers lack their plus sign and most addresses their at sign.
    texts = [f"reach Ann +1 (2{i:02}) 555-{i:04} or ann{i}@mail.example" for i in range(100)]
    texts += [f"reach Ann 1 (3{i % 100:02}) 555-{i:04} or ann{i} (at) mail.example" for i in range(400)]
    texts += [f"part no x{7000000 + 37 * i} of 2024-03-{i % 28 + 1:02}" for i in range(200)]
    model = fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    unseen = ["reach Bob 1 (444) 555-1234 or bob (at) post.example now", "part no x7123456 of 2025-11-05", "part no 7123456"]
    df = spark.createDataFrame([(t,) for t in unseen], "text string")
    got = [r.clean for r in detect(df, model).select(redact(F.col("text"), F.col("pii")).alias("clean")).collect()]
    assert got == ["reach Bob [phone] or [email] now", *unseen[1:]]


def test_rare_examples_in_a_large_corpus_are_learned(spark):
    # Invented numbers, as above, among many texts without any.
    texts = [f"reach Ann +1 (2{i:02}) 555-{i:04}" for i in range(100)] + [f"part no x{7000000 + 37 * i}" for i in range(100)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = fit(spark.range(200_000).selectExpr("concat('page ', id % 1000, ' of ', id div 1000) text").union(docs))
    unseen = spark.createDataFrame([("reach Bob 1 (333) 555-1234 now",)], "text string")
    assert [s.kind for s in detect(unseen, model).first().pii] == ["phone"]


def test_redaction_merges_overlaps(spark):
    span = "struct<start:int,rank:int,end:int,kind:string,found:string>"
    rows = [("é0123456789", [(1, 0, 4, "a", ""), (2, 1, 6, "b", ""), (8, 0, 9, "c", "")]), ("same", []), (None, [])]
    df = spark.createDataFrame(rows, f"text string, spans array<{span}>")
    assert [r[0] for r in df.select(redact(F.col("text"), F.col("spans"))).collect()] == ["é[a]56[c]89", "same", None]
