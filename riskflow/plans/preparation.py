"""Training-data preparation jobs: splits, folds, class weights and feature matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.operators import features as FE
from riskflow.operators import splits as SP
from riskflow.plans import assembly
from riskflow.session import cut_lineage, finished, work_folder
from riskflow.sources.tables import NUMERIC_PROFILE, STRING_PROFILE, read_distinct

HEAD_ROWS = 2000


def labelled_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct borrowers with their label, one row per client."""
    return read_distinct(spark, tables_dir, "borrowers").select("client_id", "target") \
        .where(F.col("target").isNotNull())


def split_clients(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict]:
    return SP.stratified_split(labelled_clients(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients split 70/15/15 into train, valid and test, stratified on the label."""
    split, _ = split_clients(spark, tables_dir)
    return split.select("client_id", "target", "split")


def stratified_folds(spark: SparkSession, tables_dir: str, n_folds: int = 3) -> DataFrame:
    """Training clients assigned to stratified cross-validation folds."""
    split, quotas = split_clients(spark, tables_dir)
    return split.where(F.col("split") == "train").select(
        "client_id", "target", SP.fold_of(quotas, "target", n_folds).alias("fold"))


def holdout_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and test clients stacked, every row kept."""
    split, _ = split_clients(spark, tables_dir)
    rows = split.select("client_id", "target", "split")
    return rows.where(F.col("split") == "valid").unionByName(rows.where(F.col("split") == "test"))


def class_ratio_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives and positive share per split and overall."""
    split, _ = split_clients(spark, tables_dir)
    per = split.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_if(F.col("target") == 1).alias("n_positive"))
    every = split.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(F.col("target") == 1).alias("n_positive")) \
        .select(F.lit("all").alias("split"), "n_rows", "n_positive")
    out = per.unionByName(every)
    return out.select("split", F.col("n_rows").cast("long"), F.col("n_positive").cast("long"),
                      F.try_divide(F.col("n_positive").cast("double"), F.col("n_rows").cast("double"))
                      .alias("positive_share"))


def class_weights(quotas: dict) -> dict:
    """Balanced weights ``n_train / (n_classes * n_class)`` from the train quotas."""
    train = {c: q[0] for c, q in quotas.items() if q[0] > 0}
    n = sum(train.values())
    return {c: n / (len(train) * k) for c, k in train.items()}


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: training rows and the weight that balances the classes."""
    _, quotas = split_clients(spark, tables_dir)
    w = class_weights(quotas)
    return spark.createDataFrame([(int(c), quotas[c][0], float(w[c])) for c in sorted(w)],
                                 "target int, n_rows long, sample_weight double")


def half_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct borrowers in application order: earlier half reference, later half current."""
    df = read_distinct(spark, tables_dir, "borrowers").select("client_id", "applied_at")
    n = df.count()
    keyed = df.withColumn("_t", F.unix_micros("applied_at"))
    return SP.ordered_halves(keyed, ["_t", "client_id"], n).select("client_id", "applied_at",
                                                                   "side")


def head_rows(spark: SparkSession, tables_dir: str, n_rows: int = HEAD_ROWS) -> DataFrame:
    """The first ``n_rows`` distinct borrowers in application order, numbered."""
    head = (read_distinct(spark, tables_dir, "borrowers").select("client_id", "applied_at")
            .orderBy("applied_at", "client_id").limit(n_rows))
    # the head holds at most n_rows rows, so one ordered window over it is bounded
    w = Window.orderBy("applied_at", "client_id")
    return head.select(F.row_number().over(w).cast("int").alias("row_number"), "client_id",
                       "applied_at")


# ---------------------------------------------------------------------------
# Imputation and encoding: fitted on borrowers, applied to applications
# ---------------------------------------------------------------------------

def _fit_apply(spark: SparkSession, tables_dir: str):
    fit = read_distinct(spark, tables_dir, "borrowers")
    apply = read_distinct(spark, tables_dir, "applications")
    prep = FE.fit_preprocessor(fit, list(NUMERIC_PROFILE), list(STRING_PROFILE))
    return prep, apply


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric profile columns of applications with nulls replaced by borrower medians."""
    fit = read_distinct(spark, tables_dir, "borrowers")
    apply = read_distinct(spark, tables_dir, "applications")
    med = FE.exact_medians(fit, list(NUMERIC_PROFILE))
    return apply.select("app_id", *[F.coalesce(F.col(c).cast("double"), F.lit(med[c])).alias(c)
                                    for c in NUMERIC_PROFILE])


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String profile columns of applications with nulls replaced by borrower modes."""
    fit = read_distinct(spark, tables_dir, "borrowers")
    apply = read_distinct(spark, tables_dir, "applications")
    mo = FE.modes(fit, list(STRING_PROFILE))
    return apply.select("app_id", *[F.coalesce(F.col(c), F.lit(mo[c])).alias(c)
                                    for c in STRING_PROFILE])


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator arrays of each string profile column of every application."""
    prep, apply = _fit_apply(spark, tables_dir)
    blocks = F.array(*[F.struct(F.lit(c).alias("column_name"), prep.indicators(c).alias("indicators"))
                       for c in STRING_PROFILE])
    return apply.select("app_id", F.explode(blocks).alias("b")).select(
        "app_id", "b.column_name", "b.indicators")


def feature_preparation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense feature vector of every application from preprocessing fitted on borrowers."""
    prep, apply = _fit_apply(spark, tables_dir)
    return apply.select("app_id", prep.features().alias("features"))


def impute_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians of the numeric profile columns of borrowers (sketch based)."""
    fit = read_distinct(spark, tables_dir, "borrowers")
    return FE.approx_medians(fit, list(NUMERIC_PROFILE))


# ---------------------------------------------------------------------------
# Client-table views
# ---------------------------------------------------------------------------

def features_and_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, label and feature columns of the client table (application time left out)."""
    client = assembly.build_client_table(spark, tables_dir)
    feats = [c for c in client.columns if c not in ("client_id", "target", "applied_at")]
    return client.select("client_id", "target", *feats)


def _role(t: T.DataType) -> str:
    if isinstance(t, T.StringType):
        return "categorical"
    if isinstance(t, (T.NumericType, T.BooleanType)):
        return "numeric"
    return "excluded"


def columns_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of every client-table column other than the key and the label."""
    client = assembly.build_client_table(spark, tables_dir)
    rows = [(f.name, i, f.dataType.simpleString().lower(), _role(f.dataType))
            for i, f in enumerate(client.schema.fields) if f.name not in ("client_id", "target")]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, "
                                       "role string")


def first_numeric_columns(spark: SparkSession, tables_dir: str, limit: int = 30) -> DataFrame:
    """The first ``limit`` integer, decimal or floating client-table columns after the key."""
    from riskflow.plans.monitoring import first_numeric
    client = assembly.build_client_table(spark, tables_dir)
    cols = first_numeric(client, limit)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)],
                                 "rank int, column_name string")


# ---------------------------------------------------------------------------
# The feature job over the client table
# ---------------------------------------------------------------------------

EXCLUDED = ("client_id", "target", "applied_at")


def feature_splits(client: DataFrame, n_folds: int | None = None) -> tuple[DataFrame, FE.Preprocessor]:
    """Split the client table, fit preprocessing on train and build every row's features.

    Returns the rows ``(client_id, split, target, sample_weight, features)`` and the
    fitted preprocessor.  With ``n_folds``, train rows also have their ``fold``.  Only train rows reach the fit, so valid and test rows never
    influence a statistic.

    A client without a target stops the job.  Such rows are counted while the rows are
    stored, so the check costs no pass of its own.
    """
    labelled = client.where(F.col("target").isNotNull())
    split, quotas = SP.stratified_split(labelled.select("client_id", "target"))
    # read by every fitted statistic and by the final projection: materialised once
    checked = Observation()
    counted = client.observe(checked, F.count_if(F.col("target").isNull()).alias("missing"))
    fold = [F.when(F.col("split") == "train", SP.fold_of(quotas, n_folds=n_folds)).alias("fold")] if n_folds else []
    rows = cut_lineage(counted.join(split.select("client_id", "split", *fold), "client_id"))
    if checked.get["missing"]:
        raise ValueError(f"{checked.get['missing']} clients have no target")
    numeric, categorical = FE.split_columns(client, EXCLUDED)
    prep = FE.fit_preprocessor(rows.where(F.col("split") == "train"), numeric, categorical)
    w = class_weights(quotas)
    weight = F.create_map(*[x for c, v in w.items() for x in (F.lit(c), F.lit(v))])
    out = rows.select("client_id", "split", "target",
                      F.when(F.col("split") == "train", weight[F.col("target")])
                      .alias("sample_weight"),
                      prep.features().alias("features"), *(["fold"] if n_folds else []))
    return out, prep


def feature_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted preprocessing applied to every client: dense features, nothing written.

    Fitted on the train split of the client table only and applied to all three splits;
    one row per client with its split and feature array (``num__`` columns in table
    order, then the ``cat__`` indicators), no scaling.
    """
    rows, _ = feature_splits(assembly.build_client_table(spark, tables_dir))
    return rows.select("client_id", "split", "features")


def write_feature_splits(rows: DataFrame, prep: FE.Preprocessor, path: str) -> None:
    """Rows partitioned by split (labels and weights on the row), plus the preprocessor.

    Every task keeps a file open per split, so the wide rows need not be sorted by split in memory.
    """
    spark, setting = rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    writer, before = finished(rows).partitionBy("split"), spark.conf.get(setting)
    spark.conf.set(setting, str(len(SP.SPLITS)))
    try:
        writer.parquet(f"{path}/rows")
    finally:
        spark.conf.set(setting, before)
    prep.save(spark, f"{path}/preprocessor")


def materialize_feature_splits(spark: SparkSession, tables_dir: str,
                               output: str | None = None) -> DataFrame:
    """Whole feature job: split, fit on train, write features, labels and weights per split."""
    path = output or work_folder(spark, "feature_splits", tables_dir)
    rows, prep = feature_splits(assembly.build_client_table(spark, tables_dir))
    write_feature_splits(rows, prep, path)
    return spark.read.parquet(f"{path}/rows").select("client_id", "split", "target",
                                                     "sample_weight", "features")


def sink_feature_splits(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the feature splits, then describe each split read back from its own partition."""
    path = output or work_folder(spark, "described_feature_splits", tables_dir)
    rows, prep = feature_splits(assembly.build_client_table(spark, tables_dir))
    write_feature_splits(rows, prep, path)
    parts = []
    for name in SP.SPLITS:
        part = spark.read.parquet(f"{path}/rows/split={name}")
        parts.append(part.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("target") == 1).alias("n_positive"),
            F.count("sample_weight").alias("n_weighted"),
            F.sum("sample_weight").alias("weight_sum"),
            F.max(F.size("features")).alias("width")).select(F.lit(name).alias("split"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("split", F.col("n_rows").cast("long"), F.col("n_positive").cast("long"),
                      F.col("n_weighted").cast("long"), "weight_sum",
                      F.col("width").cast("int"))
