"""Cleaning and packing a text corpus for language-model training, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written and
reread as the next stage's ``docs``.  ``tables_dir`` holds ``documents``, ``labels`` and
``benchmark`` as ``<name>.parquet``.  All stages but the last keep the columns of
``documents``; the last returns packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import decontamination, jaccard_join, packing, pii, toxicity
from riskflow.llm.links import stored


# private column names: documents may have columns named toxicity or pii
SCORE, SPANS = "_toxicity_score", "_pii_spans"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.5 or more."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit(toxicity.training_rows(docs, labels))
    return toxicity.score(docs, model, output=SCORE).where(F.col(SCORE) < 0.5).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar documents.

    Repeated rows collapse; a document without an id belongs to no group and stays.
    """
    groups = jaccard_join.similar_groups(docs)
    kept = stored(groups.where("doc_id = component_id").select("doc_id").distinct(), "kept-documents")
    return (docs.join(kept, "doc_id").select(docs.columns).dropDuplicates(["doc_id", "text"])
            .union(docs.where("doc_id is null")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; ``n_chars`` follows the new text."""
    found = pii.detect(docs, pii.fit(docs), output=SPANS)
    clean = found.withColumn("text", pii.redact(F.col("text"), F.col(SPANS)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids into sequences of 1024."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result but the last is stored before the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
