"""Evaluation jobs: decision metrics of a risk score against the default label.

The score evaluated here is the external bureau score turned into a risk score,
``s = 1 - ext_score`` (the bureau score is higher for safer clients), over distinct
borrowers with a usable bureau score.  Model-based evaluation lives in
:mod:`riskflow.plans.scoring`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import metrics as M
from riskflow.sources.tables import read_distinct


def bureau_risk(df: DataFrame) -> DataFrame:
    """Rows with a usable bureau score as ``(y, s)``: label and risk ``1 - ext_score``."""
    return (df.where(F.col("ext_score").isNotNull() & ~F.isnan("ext_score"))
            .select(F.col("target").alias("y"), (F.lit(1.0) - F.col("ext_score")).alias("s")))


def borrower_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bureau_risk(read_distinct(spark, tables_dir, "borrowers"))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tn, fp, fn, tp of the bureau risk score at threshold 0.5."""
    return M.confusion_counts(borrower_risk(spark, tables_dir), 0.5)


def business_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business score at threshold 0.5 with a missed default costing ten refusals."""
    return M.business_cost(borrower_risk(spark, tables_dir), 0.5)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and business score at each of the 50 grid thresholds."""
    return M.threshold_sweep(borrower_risk(spark, tables_dir))


def optimal_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid threshold with the best business score."""
    return M.optimal_threshold(M.threshold_sweep(borrower_risk(spark, tables_dir)))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the bureau risk score, with class counts."""
    return M.roc_auc(borrower_risk(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ROC area from score bins, for very large tables."""
    return M.roc_auc_binned(borrower_risk(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 at the tuned business threshold."""
    scored = borrower_risk(spark, tables_dir)
    _, threshold, _ = M.optimal_threshold_values(M.threshold_sweep(scored))
    return M.classification_report(M.confusion_counts(scored, threshold))


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune on borrowers, then AUC and business score on applications with an outcome."""
    _, threshold, _ = M.optimal_threshold_values(
        M.threshold_sweep(borrower_risk(spark, tables_dir)))
    apps = read_distinct(spark, tables_dir, "applications").where(F.col("target").isNotNull())
    scored = bureau_risk(apps)
    auc = M.roc_auc(scored).first()["auc"]
    row = M.confusion_counts(scored, threshold).select(
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_rows"),
        M.business_score_expr().alias("business_score")).first()
    return spark.createDataFrame(
        [(float(threshold), row["n_rows"], auc, row["business_score"])],
        "threshold double, n_rows long, auc double, business_score double")
