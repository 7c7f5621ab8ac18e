"""Secret scans over content-addressed blobs.

Every version of a text is addressed by the SHA-256 of its content.  A ledger remembers
which rule versions have read which blob and what they found; a scan reads only the pairs
of blob and rule version that the ledger lacks, and joins the findings back to every path
that holds the blob.  A text copied a million times is read once, and a changed rule
rereads the blobs for that rule alone.

The scan is made of DataFrame functions only.  Defined results: a null text reads as
empty; repeated rows get the same findings; other columns are carried along unread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.links import stored
from riskflow.llm.spans import SPAN, count_kind, find_spans, joined


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern and the check that a match must pass.

    ``revision`` is raised when the check changes; the pattern is part of the version.
    """

    kind: str
    pattern: str
    passes: Callable[[Column], Column] | None = None
    revision: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(f'{self.revision} {self.pattern}'.encode()).hexdigest()[:16]}"

    def spans(self, text: Column, rank: int) -> Column:
        found = find_spans(text, self.pattern, self.kind, rank)
        return F.filter(found, lambda s: self.passes(s["found"])) if self.passes else found


_ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
           r"([A-Za-z0-9+/_.=-]+)")

RULES = (
    SecretRule("assign", _ASSIGN, lambda m: F.length(F.regexp_extract(m, _ASSIGN, 2)) >= 12),
    # a shorter run of these characters fails at every start inside it, so the patterns
    # ask for the length at once
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)
LEDGER = f"blob string, findings map<string, array<{SPAN}>>"


def scan(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES,
         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Scan the texts of ``versions`` and return ``(findings, ledger)``.

    ``findings`` is ``versions`` without its text, with the columns ``blob`` and ``secrets``
    (an array of spans) in place of any of those names.  The returned ledger holds the blobs
    of this call with all they are known to hold; pass it to the next call, united with
    older ones as needed.
    """
    address = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    paths = versions.drop("blob", "secrets").withColumn("blob", address)
    blobs = (paths.select("blob", F.coalesce(F.col(text), F.lit("")).alias("content"))
             .dropDuplicates(["blob"]))
    if ledger is None:
        known = blobs.withColumn("known", F.lit(None).cast(f"map<string, array<{SPAN}>>"))
    else:
        read = (ledger.select("blob", F.explode("findings")).groupBy("blob", "key")
                .agg(F.first("value").alias("value")).groupBy("blob")
                .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("known")))
        known = blobs.join(read, "blob", "left")
    entries = []
    for rank, rule in enumerate(rules):
        before = F.col("known")[rule.version]
        entries += [F.lit(rule.version),
                    F.when(before.isNotNull(), before).otherwise(rule.spans(F.col("content"), rank))]
    fresh = stored(known.select("blob", F.create_map(*entries).alias("findings") if entries else
                                F.map_from_arrays(F.array(), F.array()).cast(LEDGER.split("findings ")[1])
                                .alias("findings")), "secret-ledger")
    secrets = F.array_sort(F.flatten(F.map_values("findings")))
    found = paths.drop(text).join(fresh.select("blob", secrets.alias("secrets")), "blob")
    return found.select(*paths.drop(text).columns, "secrets"), fresh


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by kind and position.

    ``base_sha256`` digests the assignments, access keys and hex keys; ``spans`` lists those
    and the private-key headers.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found, _ = scan(documents)
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *(count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
