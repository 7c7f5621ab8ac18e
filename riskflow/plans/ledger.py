"""The transaction ledger: one current row for every transaction of the raw log.

The log holds repeated deliveries and corrected versions of transactions.  Rows are folded
in steps that all aggregate before they shuffle: equal rows, then the versions of a
transaction that were loaded at the same time, then the transaction.  An id that was
delivered a million times so reaches its task as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.session import cut_lineage, finished, work_folder
from riskflow.sources.tables import read_table

KEY = "transaction_id"


def row_versions(txns: DataFrame) -> DataFrame:
    """The different rows of the log, each with its number of copies ``n_copies``."""
    return txns.groupBy(*txns.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def current_transactions(versions: DataFrame) -> DataFrame:
    """One row per transaction id with its status and the values of its current row.

    The version loaded last is current.  ``status`` is ``conflicting`` if several different
    rows were loaded last (the values are null then), ``no_client`` if the current row names
    no client, else ``clean``.
    """
    values = [c for c in versions.columns if c not in (KEY, "n_copies")]
    loads = versions.groupBy(KEY, F.col("loaded_at").alias("_at")).agg(
        F.count(F.lit(1)).alias("_different"), F.sum("n_copies").alias("_rows"), F.max(F.struct(*values)).alias("_row"))
    last = F.max(F.struct("_at", "_different", "_row")).alias("_last")
    folded = loads.groupBy(KEY).agg(last, F.sum("_rows").alias("n_rows"), F.sum("_different").alias("n_versions"))
    one = F.col("_last._different") == 1
    status = (F.when(~one, "conflicting").when(F.col("_last._row.client_id").isNull(), "no_client").otherwise("clean"))
    return folded.select(KEY, status.alias("status"), "n_rows", "n_versions",
                         *(F.when(one, F.col(f"_last._row.{c}")).alias(c) for c in values),
                         F.col("_last._at").alias("_latest"))


def set_aside(versions: DataFrame, current: DataFrame) -> DataFrame:
    """Rows that are not in the ledger, with the reason: outdated, conflicting or no_client."""
    affected = current.where("status <> 'clean' or n_versions > 1").select(KEY, "status", "_latest")
    reason = F.when(F.col("loaded_at") < F.col("_latest"), "outdated").otherwise(F.col("status"))
    return versions.join(affected, KEY).withColumn("reason", reason).where("reason <> 'clean'").drop("status", "_latest")


def transaction_ledger(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean the log into ``<output>/ledger`` and ``<output>/quarantine``; returns every id's status.

    Both tables replace those of an earlier run.  Unknown clients and products, null amounts
    and refunds stay in the ledger as they are.
    """
    path = output or work_folder(spark, "transactions", tables_dir)
    versions = cut_lineage(row_versions(read_table(spark, tables_dir, "txns")))
    current = cut_lineage(current_transactions(versions))
    finished(set_aside(versions, current)).parquet(f"{path}/quarantine")
    result = current.drop("_latest")
    finished(result.where("status = 'clean'").drop("status")).parquet(f"{path}/ledger")
    return result
