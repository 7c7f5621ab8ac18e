"""Storage jobs: the client table as CSV, reports as JSON, source profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import metrics as M
from riskflow.plans import assembly, evaluation, monitoring
from riskflow.session import work_folder
from riskflow.sources import files
from riskflow.sources.tables import SCHEMAS, read_table


def sink_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the client table as headered CSV (replacing earlier output) and read it back."""
    path = output or work_folder(spark, "client_table_csv", tables_dir)
    client = assembly.build_client_table(spark, tables_dir)
    files.write_csv(client, path)
    return files.read_csv(spark, path, client.schema)


def load_client_table(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The client table from the first existing location among ``paths``.

    Its schema is the client table's: borrower columns, activity, one spend column per
    catalogue category and the product mix.  The categories are read from the header.
    """
    for p in paths:
        if files.path_exists(spark, p):
            header = spark.read.option("header", "true").csv(p).columns
            return files.read_csv(spark, p, client_table_schema(header))
    raise FileNotFoundError("none of the candidate locations exists: " + ", ".join(paths))


def client_table_schema(columns: list[str]):
    from pyspark.sql import types as T
    known = {f.name: f.dataType for f in SCHEMAS["borrowers"].fields}
    known.update({"n_transactions": T.LongType(), "total_spent": T.DoubleType(),
                  "avg_ticket": T.DoubleType(), "days_since_last": T.IntegerType(),
                  "avg_interest_rate": T.DoubleType(), "max_tenor": T.IntegerType()})
    fields = []
    for c in columns:
        t = known.get(c, T.DoubleType() if c.startswith("spent_") else None)
        if t is None:
            raise ValueError(f"unexpected client-table column {c}")
        fields.append(T.StructField(c, t, True))
    return T.StructType(fields)


DRIFT_SCHEMA = ("column_name string, column_type string, test string, statistic double, "
                "cutoff double, drifted boolean")


def sink_json_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the drift report and the classification report as JSON; read the drift one back."""
    path = output or work_folder(spark, "reports", tables_dir)
    table = monitoring.drift_table(spark, tables_dir)
    files.write_json(table.coalesce(1), f"{path}/drift_table")
    scored = evaluation.borrower_risk(spark, tables_dir)
    _, threshold, _ = M.optimal_threshold_values(M.threshold_sweep(scored))
    report = M.classification_report(M.confusion_counts(scored, threshold))
    files.write_json(report.coalesce(1), f"{path}/classification_report")
    return files.read_json(spark, f"{path}/drift_table", DRIFT_SCHEMA)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values; and the table's repeated rows.

    Distinct counts compare values exactly (all NaN count as one value); the repeated-row
    count is the row count minus the number of distinct whole rows.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_dist_{c}"))
    stats = df.agg(*aggs)
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_d"))
    s = stats.first()
    d = distinct_rows.first()["_d"]
    rows = [(table_name, c, s["_n"], s[f"_null_{c}"], s[f"_dist_{c}"], s["_n"] - d)
            for c in df.columns]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, n_rows long, n_null long, "
              "n_distinct long, n_repeated_rows long")


def source_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of borrowers, transactions and products: nulls, distinct values, repeats."""
    out = None
    for name in ("borrowers", "txns", "loan_products"):
        part = profile(read_table(spark, tables_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out
