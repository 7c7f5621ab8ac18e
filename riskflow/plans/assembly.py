"""Assembly jobs: from borrowers, transactions and products to the client table.

Each public function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the source
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import assemble as asm
from riskflow.operators.point_in_time import known_at
from riskflow.session import finished, work_folder
from riskflow.sources.tables import PROFILE_NAMES, distinct_rows, read_distinct, read_table


def load_sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Borrowers, transactions and products read under their declared schemas."""
    return (read_table(spark, tables_dir, "borrowers"),
            read_table(spark, tables_dir, "txns"),
            read_table(spark, tables_dir, "loan_products"))


def build_client_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client table as a lazy plan (no write): one row per distinct borrower."""
    borrowers = read_distinct(spark, tables_dir, "borrowers")
    txns = read_table(spark, tables_dir, "txns")
    products = read_table(spark, tables_dir, "loan_products")
    activity, present = asm.client_activity(txns, products)
    return asm.assemble_client_table(borrowers, activity, present)


def write_client_table(df: DataFrame, path: str) -> None:
    """Store the client table as Parquet, replacing any earlier version at ``path``."""
    finished(df).parquet(path)


def assemble_dataset(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Flagship job: build the client table, store it and return the stored rows.

    Columns: every borrowers column unchanged, then ``n_transactions``, ``total_spent``,
    ``avg_ticket``, ``days_since_last`` (defaults 0, 0, 0 and 999 for clients without
    transactions), ``spent_<category>`` per category in name order, ``avg_interest_rate``
    and ``max_tenor`` (null for clients without categorised spend).
    """
    path = output_path or work_folder(spark, "client_table", tables_dir)
    write_client_table(build_client_table(spark, tables_dir), path)
    return spark.read.parquet(path)


def point_in_time_client_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The client table as it was known when each borrower applied, stored and read back.

    Only transactions loaded by ``applied_at`` count, and recency is measured from then, so a
    default model trained on it learns nothing that came later.  Columns are those of
    :func:`assemble_dataset`, with a ``spent_<category>`` column for every category of the
    catalogue.
    """
    borrowers, txns, products = load_sources(spark, tables_dir)
    borrowers = distinct_rows(borrowers, "borrowers")
    categories = asm.product_categories(products)
    activity, _ = asm.client_activity(known_at(txns, borrowers, "applied_at"), products, categories)
    path = output_path or work_folder(spark, "client_table_at_application", tables_dir)
    write_client_table(asm.assemble_client_table(borrowers, activity, categories), path)
    return spark.read.parquet(path)


def aggregate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client transaction count, spend, mean ticket and recency (no defaults)."""
    return asm.aggregate_transactions(read_table(spark, tables_dir, "txns"))


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its product's category, interest rate and tenor."""
    return asm.enrich_transactions(read_table(spark, tables_dir, "txns"),
                                   read_table(spark, tables_dir, "loan_products"))


def _activity(spark: SparkSession, tables_dir: str):
    return asm.client_activity(read_table(spark, tables_dir, "txns"),
                               read_table(spark, tables_dir, "loan_products"))


def application_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct applications in the form of the client table.

    An applicant has the profile of the application and the activity that the client table
    would give its client id, whether or not it is a borrower.
    """
    applications = read_distinct(spark, tables_dir, "applications").select("app_id", "client_id", *PROFILE_NAMES, "target")
    activity, present = _activity(spark, tables_dir)
    return asm.assemble_client_table(applications, activity, present)


def spend_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per client and product category, one column per category."""
    activity, present = _activity(spark, tables_dir)
    return asm.spend_pivot(activity, present)


def avg_interest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean product interest rate per client over its transactions."""
    activity, _ = _activity(spark, tables_dir)
    return activity.select("client_id", "avg_interest_rate")


def max_tenor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest product tenor per client."""
    activity, _ = _activity(spark, tables_dir)
    return activity.select("client_id", "max_tenor")


def product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spend, mean rate and longest tenor for clients with categorised spend."""
    activity, present = _activity(spark, tables_dir)
    return asm.product_mix(activity, present)


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction summary of every distinct borrower, defaults filled."""
    borrowers = read_distinct(spark, tables_dir, "borrowers").select("client_id")
    summary = asm.aggregate_transactions(read_table(spark, tables_dir, "txns"))
    return asm.fill_activity_defaults(borrowers.join(summary, "client_id", "left")).select(
        "client_id", *asm.TXN_SUMMARY_COLUMNS)


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the three sources and of the client table."""
    borrowers, txns, products = load_sources(spark, tables_dir)
    client = build_client_table(spark, tables_dir)
    parts = []
    for name, df in [("borrowers", borrowers), ("txns", txns), ("loan_products", products),
                     ("client_table", client)]:
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REQUIRED_COLUMNS = ["client_id", "gender", "n_transactions"]


def dataset_checks_of(client: DataFrame) -> DataFrame:
    """Check rows for a client table: required columns present, no missing target."""
    spark = client.sparkSession
    rows = [(f"has_{c}", 0 if c in client.columns else 1) for c in REQUIRED_COLUMNS]
    present = spark.createDataFrame(rows, "check_name string, failures long")
    if "target" in client.columns:
        nulls = client.agg(F.count_if(F.col("target").isNull()).alias("failures"))
    else:
        nulls = client.agg(F.count(F.lit(1)).alias("failures"))
    nulls = nulls.select(F.lit("target_not_null").alias("check_name"),
                         F.col("failures").cast("long"))
    return present.unionByName(nulls).select(
        "check_name", (F.col("failures") == 0).alias("passed"), "failures")


def require_checks(checks: DataFrame) -> None:
    """Raise when any check failed, stopping downstream stages."""
    failed = checks.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['check_name']} ({r['failures']})" for r in failed)
        raise ValueError(f"client table failed checks: {names}")


def dataset_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks over the assembled client table."""
    return dataset_checks_of(build_client_table(spark, tables_dir))
