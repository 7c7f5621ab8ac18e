import random
import time

from pyspark.sql import functions as F

from riskflow.llm.pii import detect, redact
from riskflow.llm.secret_scan import scan
from riskflow.llm.spans import SPAN, apart, cut, in_blocks, meeting


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)

    def some(n, rank):
        starts = [rng.randrange(400) for _ in range(n)]
        return [(s, rank, s + rng.randrange(1, 12), "k", str(i)) for i, s in enumerate(starts)]

    rows = [(i, some(rng.randrange(60), 4), some(rng.randrange(25), rng.randrange(6))) for i in range(40)]
    df = spark.createDataFrame([*rows, (40, [], []), (41, some(600, 4), some(3, 0))], f"id int, a array<{SPAN}>, b array<{SPAN}>")
    for r in df.select("a", "b", meeting(F.col("a"), F.col("b")).alias("m"), apart(F.col("a"), F.col("b")).alias("n")).collect():
        hit = [s for s in r.a if any(o.start < s.end and s.start < o.end for o in r.b)]
        assert r.m == sorted(hit) and r.n == sorted(s for s in r.a if s not in hit)


def test_cut_equals_a_slice(spark):
    text = "".join(random.Random(1).choice("aé😀\n") for _ in range(5000))
    places = [(0, 0), (0, 5000), (-5, 3), (1023, 1025), (1024, 2048), (4999, 5010), (5000, 5001), (10, 4000), (7, 3)]
    df = spark.createDataFrame([(text, a, b) for a, b in places], "text string, a int, b int")
    got = [r[0] for r in df.select(cut(in_blocks(F.col("text")), F.col("a"), F.col("b"))).collect()]
    assert got == [text[max(a, 0):max(b, 0)] for a, b in places]


def test_a_text_with_very_many_matches(spark):
    # Invented addresses and keys, as in a long log file.
    n = 40_000
    mails = spark.createDataFrame([(" ".join(f"u{i}@mail.example" for i in range(n)),)], "text string")
    begun = time.monotonic()
    found = detect(mails, lambda blocks, span: F.length(cut(blocks, span["start"] - 2, span["start"])) > 5)
    row = found.select(F.size("pii").alias("n"), redact(F.col("text"), F.col("pii")).alias("clean")).first()
    assert row.n == n and row.clean == " ".join(["[email]"] * n)
    keys = spark.createDataFrame([(" ".join(f"{i:016x}" for i in range(n)),)], "text string")
    spans = scan(keys)[0].first().secrets
    assert [s.start for s in spans] == list(range(0, 17 * n, 17))
    assert time.monotonic() - begun < 120  # comparing or copying all spans for each takes many minutes
