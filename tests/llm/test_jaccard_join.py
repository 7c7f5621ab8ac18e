import random
import re

import pytest
from pyspark.sql import functions as F

from conftest import tables
from riskflow.llm.jaccard_join import _missing, _missing_among, similar_documents, similar_groups


def plain(rows, percent=80):
    """All pairs, compared on sets of word tuples."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(rows)))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i
    holders = {}
    for i, s in enumerate(sets):
        for token in s if rows[i][0] is not None else ():
            holders.setdefault(token, []).append(i)
    for j in {(a, b) for found in holders.values() for b in found for a in found if a < b}:
        a, b = sets[j[0]], sets[j[1]]
        if 100 * len(a & b) >= percent * len(a | b):
            component[root(j[0])] = root(j[1])
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            smallest[root(i)] = min(doc, smallest.get(root(i), doc))
    return sorted(((doc, len(s), smallest[root(i)] if doc is not None else None)
                   for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=repr)


@pytest.mark.parametrize("percent", [80, 50])
def test_groups_equal_all_pairs(spark, percent):
    rng = random.Random(percent)
    word = lambda: rng.choice(["Ab", "é", "the", "of", "x"]) + str(rng.randint(0, 60))
    common = [word() for _ in range(30)]
    texts = [None, "", " ", "one two", "ONE two", "one two three", "a a a a a a a"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([4, 6, 10, 30, 100, 300]))] + rng.choice([[], common])
        for _ in range(rng.randint(1, 8)):  # copies with a few changed words, around the threshold
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = rng.choice([base, copy])
    ids = rng.sample(range(1000), len(texts))
    rows = [*zip(ids, texts)]
    rows += [rows[20], (None, texts[20]), (1001, texts[20])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int").repartition(4)
    assert sorted(map(tuple, similar_groups(docs, percent).collect()), key=repr) == plain(rows, percent)


def test_group_bound_holds_for_every_size_in_between(spark):
    sizes = spark.range(1, 160)
    n, low, m, high = (F.col(c) for c in ("n", "low", "m", "high"))
    for percent in (80, 50):
        near = (sizes.toDF("n").join(sizes.toDF("m"), F.least(n, m) * 100 >= F.greatest(n, m) * percent)
                .withColumn("low", F.explode(F.sequence(F.greatest(m - 6, F.ceil(n * percent / 100)), m)))
                .withColumn("high", F.explode(F.sequence(m, F.least(m + 6, F.floor(n * 100 / percent))))))
        assert near.where(_missing_among(n, low, high, percent) > _missing(n, m, percent)).isEmpty()
        assert not near.where(F.least(_missing(n, low, percent), _missing(n, high, percent)) > _missing(n, m, percent)).isEmpty()


def test_documents_equal_all_pairs(spark):
    for sf in ("0.001", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(tables(sf) + "/documents.parquet").select("doc_id", "text").collect()]
        assert sorted(map(tuple, similar_documents(spark, tables(sf)).collect()), key=repr) == plain(rows)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
