"""Declared schemas of the source tables and the readers that enforce them.

Every job reads its inputs through :func:`read_table`, which checks the stored schema
against the declared one, so that a renamed or retyped column fails at load time rather
than deep inside a plan.  Parquet scans keep predicate and projection pushdown: callers
select and filter on the returned frame and Catalyst pushes both into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sixteen applicant profile columns shared by borrowers and applications, in table order.
PROFILE_COLUMNS = [
    ("gender", T.StringType()),
    ("contract_type", T.StringType()),
    ("income_type", T.StringType()),
    ("education", T.StringType()),
    ("family_status", T.StringType()),
    ("occupation", T.StringType()),
    ("region_rating", T.IntegerType()),
    ("own_car", T.BooleanType()),
    ("n_children", T.IntegerType()),
    ("age_years", T.IntegerType()),
    ("employed_years", T.DoubleType()),
    ("income", T.DoubleType()),
    ("credit_amount", T.DoubleType()),
    ("annuity", T.DoubleType()),
    ("balance", T.DoubleType()),
    ("ext_score", T.DoubleType()),
]

PROFILE_NAMES = [name for name, _ in PROFILE_COLUMNS]
STRING_PROFILE = [n for n, t in PROFILE_COLUMNS if isinstance(t, T.StringType)]
NUMERIC_PROFILE = [n for n, t in PROFILE_COLUMNS if not isinstance(t, T.StringType)]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "borrowers": _struct([("client_id", T.LongType()), *PROFILE_COLUMNS,
                          ("applied_at", T.TimestampType()), ("target", T.IntegerType())]),
    "txns": _struct([
        ("transaction_id", T.LongType()), ("client_id", T.LongType()),
        ("product_id", T.LongType()), ("amount", T.DecimalType(18, 2)),
        ("days_since", T.IntegerType()), ("channel", T.StringType()),
        ("memo", T.StringType()), ("posted_at", T.TimestampType()),
        ("loaded_at", T.TimestampType())]),
    "loan_products": _struct([
        ("product_id", T.LongType()), ("product_name", T.StringType()),
        ("category", T.StringType()), ("interest_rate", T.DoubleType()),
        ("tenor_months", T.IntegerType()), ("launched_at", T.TimestampType())]),
    "applications": _struct([("app_id", T.LongType()), ("client_id", T.LongType()),
                             *PROFILE_COLUMNS, ("submitted_at", T.TimestampType()),
                             ("target", T.IntegerType())]),
    "score_requests": _struct([("request_id", T.LongType()),
                               ("received_at", T.TimestampType()),
                               ("body", T.StringType())]),
    "models": _struct([
        ("model_version", T.StringType()), ("stage", T.StringType()),
        ("base_score", T.DoubleType()), ("threshold", T.DoubleType()),
        ("feature_names", T.ArrayType(T.StringType())), ("created_at", T.TimestampType())]),
    "model_nodes": _struct([
        ("model_version", T.StringType()), ("tree_id", T.IntegerType()),
        ("node_id", T.IntegerType()), ("feature", T.StringType()),
        ("split_value", T.DoubleType()), ("missing_left", T.BooleanType()),
        ("left_id", T.IntegerType()), ("right_id", T.IntegerType()),
        ("leaf_value", T.DoubleType()), ("cover", T.DoubleType())]),
}

# Key that identifies copies: rows equal in these columns are whole-row repeats.
COPY_KEYS = {
    "borrowers": ["client_id"],
    "applications": ["app_id"],
    "score_requests": ["request_id"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    got = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in got:
            raise ValueError(f"{name}: column {field.name} is missing")
        if got[field.name] != field.dataType:
            raise ValueError(f"{name}: column {field.name} has type "
                             f"{got[field.name].simpleString()}, expected "
                             f"{field.dataType.simpleString()}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table stored as Parquet and check it against its declared schema.

    A missing file raises an error (never an empty frame).  Columns come back in the
    declared order.
    """
    path = table_path(tables_dir, name)
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"source table {name} not found at {path}")
    df = spark.read.parquet(path)
    declared = SCHEMAS.get(name)
    if declared is None:
        return df
    _check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated rows of a table whose copies share a key.

    Deduplicating on the key rather than on every column shuffles only the key; the
    partial aggregation of ``dropDuplicates`` collapses hot keys map-side before the
    shuffle, so a key holding many copies does not overload one task.
    """
    keys = COPY_KEYS.get(name)
    if keys:
        return df.dropDuplicates(keys)
    return df.dropDuplicates()


def read_distinct(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """:func:`read_table` followed by :func:`distinct_rows`."""
    return distinct_rows(read_table(spark, tables_dir, name), name)
