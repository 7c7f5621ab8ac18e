import re
from collections import Counter, defaultdict

import numpy as np

from conftest import tables
from riskflow.llm.collocations import Summary, collocations, document_collocations, frequent_phrases


def plain(rows, threshold=10, top=2000):
    """Every phrase counted in dictionaries."""
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= threshold}
        covered = {part for p, n in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * n >= 50 * f[part]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words_of[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def texts(rows, spark):
    return spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, size int")


def test_phrases_equal_plain_counts(spark):
    rng = np.random.default_rng(4)
    vocabulary = ["New", "york", "City", "a", "b", "É", "漢", "x.", "y\n", "\t", "", "über,", "c;d", "\x0b", "\x1c"]
    rows = [(" ".join(rng.choice(vocabulary, rng.integers(0, 60))), [None, "en", "de", "und", ""][rng.integers(5)]) for _ in range(400)]
    rows += [(None, "en"), ("", None), (" ", "fr"), ("z " * 200_000, "en"), ("a a a a a a a a a a a a", "sv"), ("w" * 100_000, "en")]
    got = sorted(map(tuple, collocations(texts(rows, spark)).collect()))
    assert got == plain(rows)
    assert sorted(map(tuple, collocations(texts(rows, spark), top=3).collect())) == plain(rows, top=3)
    assert collocations(texts(rows, spark).limit(0)).count() == 0


def test_small_summaries_lose_no_frequent_phrase(spark):
    rng = np.random.default_rng(5)
    rows = [(" ".join(map(str, rng.zipf(1.3, 3000) % 5000)), "en") for _ in range(20)]
    wide, narrow = (sorted(map(tuple, frequent_phrases(texts(rows, spark), capacity=c).collect())) for c in (1 << 21, 500))
    assert narrow == wide
    counts = rng.zipf(1.5, 20_000).clip(max=10_000)
    occurrences = rng.permutation(np.repeat(np.arange(20_000, dtype=np.uint64), counts))
    summary = Summary(threshold=1000, capacity=len(occurrences) // 1000 + 1)
    for part in np.array_split(occurrences, 300):
        summary.merge(*np.unique(part, return_counts=True))
    kept = summary.frequent()
    assert summary.capacity == len(occurrences) // 1000 + 1 and summary.error > 0
    assert set(np.flatnonzero(counts >= 1000)) <= set(kept.tolist())


def test_stored_documents(spark):
    for sf in ("0.001", "odd"):
        rows = spark.read.parquet(tables(sf) + "/documents.parquet").select("text", "lang").collect()
        assert sorted(map(tuple, document_collocations(spark, tables(sf)).collect())) == plain(rows)
