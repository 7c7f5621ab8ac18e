import math

import pytest
from pyspark.sql import functions as F

from conftest import tables
from riskflow.operators import metrics as M
from riskflow.plans import evaluation

CASES = [
    (evaluation.confusion_counts, "bureau_confusion"),
    (evaluation.business_cost, "bureau_business_score"),
    (evaluation.threshold_sweep, "bureau_threshold_sweep"),
    (evaluation.optimal_threshold, "bureau_optimal_threshold"),
    (evaluation.roc_auc, "bureau_auc"),
]


@pytest.fixture(scope="module")
def worked(spark):
    return spark.createDataFrame([(0, 0.1), (0, 0.2), (0, 0.4), (1, 0.4), (0, 0.7), (1, 0.9)],
                                 "y int, s double")


def test_hand_worked_metrics(spark, worked):
    assert M.roc_auc(worked).first()["auc"] == pytest.approx(0.8125)
    c = M.confusion_counts(worked, 0.5).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (3, 1, 1, 1)
    assert M.business_cost(worked, 0.5).first()["business_score"] == pytest.approx(13 / 24)
    idx, t, score = M.optimal_threshold_values(M.threshold_sweep(worked))
    assert idx == 9 and t == pytest.approx(0.215306, abs=1e-6) and score == pytest.approx(22 / 24)


def test_empty_grid_and_single_class(spark, worked):
    assert M.optimal_threshold_values(M.threshold_sweep(worked, grid=[])) == (None, 0.5, -math.inf)
    only_neg = worked.where(F.col("y") == 0)
    assert M.roc_auc(only_neg).first()["auc"] is None
    c = M.confusion_counts(only_neg, 0.5).first()
    assert c["fn"] == 0 and c["tp"] == 0


def test_sweep_laws(spark):
    rows = evaluation.threshold_sweep(spark, tables("0.01")).orderBy("grid_index").collect()
    assert len(rows) == 50
    totals = {(r["tp"] + r["fn"], r["tn"] + r["fp"]) for r in rows}
    assert len(totals) == 1
    for a, b in zip(rows, rows[1:]):
        assert b["tp"] <= a["tp"] and b["fp"] <= a["fp"]
    assert rows[0]["threshold"] == 0.05 and rows[-1]["threshold"] == 0.05 + 49 * (0.9 / 49)


def test_auc_invariant_under_monotone_map(spark):
    scored = evaluation.borrower_risk(spark, tables("0.01"))
    a = M.roc_auc(scored).first()["auc"]
    b = M.roc_auc(scored.select("y", (F.exp(F.col("s") * 3) + 7).alias("s"))).first()["auc"]
    assert a == pytest.approx(b, abs=1e-15)


def test_binned_auc_close_to_exact(spark):
    for sf in ("0.01", "odd"):
        exact = evaluation.roc_auc(spark, tables(sf)).first()
        approx = evaluation.roc_auc_binned(spark, tables(sf)).first()
        assert abs(exact["auc"] - approx["auc"]) <= 0.001
        assert (exact["n_pos"], exact["n_neg"]) == (approx["n_pos"], approx["n_neg"])


def test_classification_report(spark, worked):
    rows = {r["label"]: r for r in M.classification_report(M.confusion_counts(worked, 0.5)).collect()}
    assert rows["1"]["precision"] == pytest.approx(0.5) and rows["1"]["recall"] == pytest.approx(0.5)
    assert rows["0"]["precision"] == pytest.approx(0.75) and rows["0"]["support"] == 4
    assert rows["accuracy"]["f1"] == pytest.approx(4 / 6) and rows["accuracy"]["precision"] is None
    assert rows["macro avg"]["support"] == 6
    zero = spark.createDataFrame([(0, 0, 5, 0)], "tn long, fp long, fn long, tp long")
    z = {r["label"]: r for r in M.classification_report(zero).collect()}
    assert z["1"]["precision"] == 0.0 and z["0"]["f1"] == 0.0


def test_binned_auc_keeps_heavy_ties_apart(spark):
    scored = (spark.range(100_000).selectExpr("0 y", "0.5D s")
              .union(spark.range(20).selectExpr("1 y", "0.6D s")))
    assert M.roc_auc_binned(scored).first()["auc"] == 1.0
