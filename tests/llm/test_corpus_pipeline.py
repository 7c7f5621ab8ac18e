import re

import corpus_pipeline
from conftest import tables


def test_stages_take_effect_and_keep_clean_documents(spark):
    folder = tables("0.01")
    docs = spark.read.parquet(folder + "/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    bench = [r.text for r in spark.read.parquet(folder + "/benchmark.parquet").collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = {r.doc_id: r.text for r in kept.collect()}
        assert len(rows) > 0.7 * len(texts), name
        if name == "similar documents":
            assert len(set(rows.values())) == len(rows)
        if name == "benchmark decontamination":
            leaked = {d for d, t in texts.items() if any(b in t for b in bench)}
            assert leaked and not leaked & set(rows)
        if name == "personal data":
            assert not any(re.search(r"[\w.]+@\w+\.\w+", t) for t in rows.values()) and len(rows) == len(texts)
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_columns_with_the_names_of_results_are_kept(spark):
    docs = spark.read.parquet(tables("0.001") + "/documents.parquet").selectExpr("*", "doc_id * 2 toxicity", "'mine' pii")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables("0.001"))
        assert kept.count() and not kept.where("toxicity <> doc_id * 2 or pii <> 'mine'").count(), name


def test_odd_and_empty_tables(spark):
    assert corpus_pipeline.run(spark, tables("odd")).count() > 0
    docs = spark.read.parquet(tables("odd") + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables("odd")).count() == 0
