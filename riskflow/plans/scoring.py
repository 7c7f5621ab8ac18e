"""Scoring, decision, evaluation and explanation jobs for registered tree models.

The registry (``models``) names a version per stage; ``model_nodes`` holds its trees.
Every job loads the Production model once, compiles it into a column expression and
scores whole tables in one projection (see :mod:`riskflow.operators.trees`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.operators import metrics as M
from riskflow.operators import shap as S
from riskflow.operators import trees as TR
from riskflow.operators.requests import validate_requests as _validate
from riskflow.session import cut_lineage, work_folder
from riskflow.sources import model_store
from riskflow.sources.tables import read_distinct, read_table

SHAP_TOP = 20


def production_model(spark: SparkSession, tables_dir: str) -> TR.TreeEnsemble:
    """The version registered at stage Production, with its trees."""
    return TR.load_stage(read_table(spark, tables_dir, "models"),
                         read_table(spark, tables_dir, "model_nodes"), "Production")


def all_models(spark: SparkSession, tables_dir: str) -> list[TR.TreeEnsemble]:
    return TR.load_ensembles(read_table(spark, tables_dir, "models"),
                             read_table(spark, tables_dir, "model_nodes"))


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every distinct application with the Production model and decide."""
    ens = production_model(spark, tables_dir)
    apps = read_distinct(spark, tables_dir, "applications")
    scored = TR.score(apps, ens, keep=["app_id", "client_id"])
    return scored.select("app_id", "client_id", F.lit(ens.version).alias("model_version"),
                         "probability", "threshold", "decision")


def decision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly decisions of the Production model on new applications.

    One row per calendar month of ``submitted_at`` (UTC): applications scored, refusals,
    refusal rate, mean probability, and the share of applications without a usable
    bureau score (a common cause of shifts in the refusal rate).
    """
    ens = production_model(spark, tables_dir)
    apps = read_distinct(spark, tables_dir, "applications")
    scored = TR.score(apps, ens, keep=["submitted_at", "ext_score"])
    no_bureau = F.col("ext_score").isNull() | F.isnan("ext_score")
    return (scored.groupBy(F.date_format("submitted_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_applications"),
                 F.count_if(F.col("decision") == 1).alias("n_refused"),
                 F.avg("probability").alias("mean_probability"),
                 F.avg(no_bureau.cast("double")).alias("no_bureau_share"))
            .select("month", "n_applications", "n_refused",
                    (F.col("n_refused") / F.col("n_applications")).alias("refusal_rate"),
                    "mean_probability", "no_bureau_share"))


def decide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grant or refuse every distinct borrower at the Production model's saved threshold."""
    ens = production_model(spark, tables_dir)
    borrowers = read_distinct(spark, tables_dir, "borrowers")
    scored = TR.score(borrowers, ens, keep=["client_id"])
    return scored.select("client_id", "probability", "threshold", "decision",
                         F.when(F.col("decision") == 1, F.lit("refused"))
                         .otherwise(F.lit("granted")).alias("outcome"))


def staging_swap_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions on applications that promoting the Staging model would change.

    One row for each pair of Production and Staging decision (0 grant, 1 refuse), with the
    applications concerned, how many have a known outcome and the default rate of those.
    All four pairs are present.
    """
    nodes, models = (read_table(spark, tables_dir, name) for name in ("model_nodes", "models"))
    decided = read_distinct(spark, tables_dir, "applications")
    kept = decided.columns
    for stage in ("Production", "Staging"):
        scored = TR.score(decided, TR.load_stage(models, nodes, stage), keep=kept)
        kept = [*kept, f"{stage.lower()}_decision"]
        decided = scored.withColumnRenamed("decision", kept[-1])
    pair = ["production_decision", "staging_decision"]
    counts = decided.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_applications"), F.count("target").alias("n_known"),
                                        F.count_if(F.col("target") == 1).alias("n_defaults"))
    pairs = spark.range(4).selectExpr("int(id div 2) as production_decision", "int(id % 2) as staging_decision")
    return (pairs.join(counts, pair, "left").na.fill(0, ["n_applications", "n_known", "n_defaults"])
            .withColumn("default_rate", F.try_divide("n_defaults", "n_known")))


def checked_requests(spark: SparkSession, tables_dir: str, ens: TR.TreeEnsemble) -> DataFrame:
    requests = read_distinct(spark, tables_dir, "score_requests")
    return _validate(requests, len(ens.feature_names))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct request with its clean id and vector, or its reject reason."""
    ens = production_model(spark, tables_dir)
    return checked_requests(spark, tables_dir, ens).select(
        "request_id", "received_at", "client_id", "features", "reason")


def accepted_requests(spark: SparkSession, tables_dir: str, ens: TR.TreeEnsemble) -> DataFrame:
    return checked_requests(spark, tables_dir, ens).where(F.col("reason").isNull())


def score_requests(valid: DataFrame, ens: TR.TreeEnsemble) -> DataFrame:
    """Score validated requests whose vectors follow the model's feature order."""
    scored = TR.score(valid, ens, value_of=TR.vector_by_position(ens, "features"),
                      keep=["request_id", "client_id"])
    return scored.select("request_id", "client_id", "probability", "decision", "threshold")


def score_requests_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and score the logged requests in one batch (rejected ones give no row)."""
    ens = production_model(spark, tables_dir)
    return score_requests(accepted_requests(spark, tables_dir, ens), ens)


def client_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profile of every borrower named by an accepted request (semi join)."""
    ens = production_model(spark, tables_dir)
    # distinct ids first: a client sending many requests collapses before the shuffle
    ids = accepted_requests(spark, tables_dir, ens).select("client_id").distinct()
    borrowers = read_distinct(spark, tables_dir, "borrowers")
    return borrowers.join(ids, "client_id", "left_semi")


def _matured(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_distinct(spark, tables_dir, "applications").where(F.col("target").isNotNull())


def production_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production model on applications whose outcome is known: AUC, counts, business score."""
    ens = production_model(spark, tables_dir)
    scored = TR.score(_matured(spark, tables_dir), ens, keep=["target"]).select(
        F.col("target").alias("y"), F.col("probability").alias("s"))
    auc = M.roc_auc(scored).first()
    counts = M.confusion_counts(scored, ens.decision_threshold).select(
        "*", M.business_score_expr().alias("business_score")).first()
    return spark.createDataFrame(
        [(ens.version, ens.decision_threshold, auc["n_pos"] + auc["n_neg"], auc["auc"],
          counts["tn"], counts["fp"], counts["fn"], counts["tp"], counts["business_score"])],
        "model_version string, threshold double, n_rows long, auc double, tn long, fp long, "
        "fn long, tp long, business_score double")


def model_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered version on the same matured applications: AUC and best business score."""
    models = all_models(spark, tables_dir)
    matured = _matured(spark, tables_dir)
    scored = None
    for ens in models:
        part = TR.score(matured, ens, keep=["target"]).select(
            F.lit(ens.version).alias("model_version"), F.col("target").alias("y"),
            F.col("probability").alias("s"))
        scored = part if scored is None else scored.unionByName(part)
    # one small row per application and version, read by both metrics below
    scored = cut_lineage(scored)
    auc = M.roc_auc(scored, ["model_version"]).select("model_version", "auc")
    best = M.optimal_threshold(M.threshold_sweep(scored, group_cols=["model_version"]),
                               ["model_version"]).select(
        "model_version", F.col("threshold").alias("best_threshold"),
        F.col("business_score").alias("best_score"))
    stages = spark.createDataFrame([(e.version, e.stage) for e in models],
                                   "model_version string, stage string")
    return (stages.join(auc, "model_version", "left").join(best, "model_version", "left")
            .select("model_version", "stage", "auc", "best_threshold", "best_score"))


def model_roundtrip(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Save each registered version with its threshold, load it back by stage, describe it."""
    models = read_table(spark, tables_dir, "models")
    nodes = read_table(spark, tables_dir, "model_nodes")
    root = store or work_folder(spark, "model_store", tables_dir)
    rows = []
    for stage in model_store.save_registry(models, nodes, root):
        ens = model_store.load_stage(spark, root, stage)
        rows.append((stage, ens.version, ens.decision_threshold, len(ens.trees), ens.n_leaves,
                     len(ens.feature_names)))
    return spark.createDataFrame(rows, "stage string, model_version string, threshold double, "
                                       "n_trees long, n_leaves long, n_features int")


# ---------------------------------------------------------------------------
# Explanations
# ---------------------------------------------------------------------------

def _by_columns(ens: TR.TreeEnsemble):
    return S.feature_vector([F.col(n) for n in ens.feature_names])


def tree_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Tree SHAP values of the Production log-odds for every distinct borrower."""
    ens = production_model(spark, tables_dir)
    borrowers = read_distinct(spark, tables_dir, "borrowers")
    return S.tree_shap(borrowers, ens, ["client_id"], _by_columns(ens))


def importance(df: DataFrame, ens: TR.TreeEnsemble, vector: Column, top: int = SHAP_TOP) -> DataFrame:
    """Features ranked by mean |shap| over ``df``, ties to the smaller name; ranks 1 to ``top``.

    The aggregate has one row per model feature, so the ranking window is bounded.
    """
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return (S.mean_contributions(df, ens, vector)
            .select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_shap")
            .where(F.col("rank") <= top))


def shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production features ranked by mean absolute Tree SHAP value over all borrowers."""
    ens = production_model(spark, tables_dir)
    return importance(read_distinct(spark, tables_dir, "borrowers"), ens, _by_columns(ens))


def shap_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application: largest contributions to the log-odds, the rest merged, ten rows at most."""
    ens = production_model(spark, tables_dir)
    apps = read_distinct(spark, tables_dir, "applications")
    return S.top_contributions(apps, ens, ["app_id"], _by_columns(ens), 10, merge_rest=True) \
        .select("app_id", F.inline("reasons"))


def score_and_explain(spark: SparkSession, tables_dir: str, n_reasons: int = 3) -> DataFrame:
    """Score each application and attach its strongest reasons (feature, shap)."""
    ens = production_model(spark, tables_dir)
    decided = ["app_id", "probability", "threshold", "decision"]
    apps = read_distinct(spark, tables_dir, "applications").withColumn("_values", _by_columns(ens))
    scored = TR.score(apps, ens, keep=["app_id", "_values"])
    top = S.top_contributions(scored, ens, decided, F.col("_values"), n_reasons)
    return top.select(*decided, F.transform("reasons", lambda r: F.struct(
        r["feature"].alias("feature"), r["shap"].alias("shap"))).alias("reasons"))


def baseline_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-background Shapley values of the Production probability for accepted requests."""
    ens = production_model(spark, tables_dir)
    valid = accepted_requests(spark, tables_dir, ens)
    return S.baseline_shap(valid, ens, ["request_id"], F.col("features"))


def baseline_shap_sampled(spark: SparkSession, tables_dir: str, budget: int = 200,
                          seed: int = 42) -> DataFrame:
    """Zero-background Shapley values estimated from ``budget`` seeded coalitions per row.

    Meant for models too wide for full enumeration; the constraint keeps
    ``base_value + sum(shap) = f(x)`` exact.
    """
    ens = production_model(spark, tables_dir)
    valid = accepted_requests(spark, tables_dir, ens)
    return S.baseline_shap(valid, ens, ["request_id"], F.col("features"), budget=budget,
                           seed=seed)
