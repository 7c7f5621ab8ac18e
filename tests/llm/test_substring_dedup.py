import hashlib
import random
import re
from collections import Counter

import pytest

from conftest import tables
from riskflow.llm.substring_dedup import remove_repeated_passages, remove_repeats


def plain(texts, span):
    """Every window of every text counted as words: (words, removed, kept text) per text."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i:i + span]) for w in split for i in range(len(w) - span + 1))
    out = []
    for words in split:
        covered = [False] * len(words)
        for i in range(len(words) - span + 1):
            if windows[tuple(words[i:i + span])] > 1:
                covered[i:i + span] = [True] * span
        out.append((len(words), sum(covered), " ".join(w for w, c in zip(words, covered) if not c)))
    return out


@pytest.mark.parametrize("span", [3, 8, 35])
def test_removal_equals_counting_all_windows(spark, span):
    rng = random.Random(span)
    word = lambda: rng.choice(["é", "x", "The", "the", "of", "字"]) + str(rng.randint(0, 9))
    passages = [[word() for _ in range(rng.choice([span - 1, span, span + 1, 3 * span]))] for _ in range(12)]
    texts = [None, "", " \n", "a " * (span + 4), "b " * span, "ab ab " * span]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < .5 else [word() for _ in range(rng.randint(0, 50))]
                 for _ in range(rng.randint(0, 5))]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(w for p in parts for w in p))
    texts += [texts[20]] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, hash int")
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs.repartition(5), span).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, span)
    assert remove_repeats(docs.limit(0), span).count() == 0


def test_documents_equal_counting_all_windows(spark):
    for sf in ("0.01", "odd"):
        rows = spark.read.parquet(tables(sf) + "/documents.parquet").select("doc_id", "text").collect()
        want = Counter((r.doc_id, n, removed, hashlib.sha256(kept.encode()).hexdigest())
                       for r, (n, removed, kept) in zip(rows, plain([r.text for r in rows], 35)))
        assert Counter(map(tuple, remove_repeated_passages(spark, tables(sf)).collect())) == want
