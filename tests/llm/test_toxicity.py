import random

from conftest import tables
from riskflow.llm import toxicity


def test_unseen_misspellings_score_like_the_word(spark):
    # Invented texts; one mild insult stands for toxic language.
    rng = random.Random(1)
    plain = ["river", "table", "window", "garden", "yellow", "morning", "paper", "silver"]
    text = lambda extra: " ".join(rng.choices(plain, k=40) + extra)
    rows = [(text(["blockhead"] * 3) if i % 4 == 0 else text([]), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    unseen = [text(["blockheadd"] * 3), text(["blokhead"] * 3), text([]), None, "", "x " * 50_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(unseen)], "doc_id int, text string, toxicity int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, model).collect()}
    assert scores[0] > 0.5 and scores[1] > 0.5 and all(scores[i] < 0.5 for i in (2, 3, 4, 5))
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_one_class_or_no_labels(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    docs = spark.createDataFrame([("some words",)], "text string")
    toxic = spark.createDataFrame([("some words", 1), ("others", 1)], "text string, toxic int")
    assert toxicity.score(docs, toxicity.fit(toxic)).first().toxicity < 1e-9
    assert toxicity.score(docs, toxicity.fit(empty)).first().toxicity < 1e-9


def test_held_out_documents(spark):
    scored = toxicity.score_documents(spark, tables("0.1"))
    labels = spark.read.parquet(tables("0.1") + "/labels.parquet").select("doc_id", "toxic")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) > 0.93 * len(rows)
    toxic, clean = ([r.score for r in rows if r.toxic == c] for c in (1, 0))
    assert sum(a > b for a in toxic for b in clean) > 0.88 * len(toxic) * len(clean)
