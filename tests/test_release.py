import os

import pytest

from conftest import tables
from riskflow.operators import metrics as M
from riskflow.plans import monitoring, training

GRID = {"n_trees": (2, 4), "learning_rate": (0.1,), "max_depth": (2,)}


@pytest.fixture(scope="module")
def trained(spark):
    """A model trained with a small grid, serving the stage that the jobs read."""
    return training.train_and_evaluate(spark, tables("0.001"), grid=GRID).first()


def by(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_drift_of_stored_client_tables(spark, tmp_path):
    d = tables("0.001")
    report = by(monitoring.stored_dataset_drift(spark, d, str(tmp_path)), "column_name")
    for r in monitoring.drift_table(spark, d).collect():
        got = report[r.column_name,]
        assert (got.test, got.drifted, got.cutoff) == (r.test, r.drifted, r.cutoff)
        assert got.statistic == pytest.approx(r.statistic, rel=1e-9)
    assert ("n_transactions",) in report and ("target",) not in report
    share = sum(r.drifted for r in report.values()) / len(report)
    assert {(r.drift_share, r.alert) for r in report.values()} == {(share, share >= 0.3)}
    same = monitoring.drift_between(spark, f"{tmp_path}/reference", f"{tmp_path}/reference", leave_out=["client_id"])
    assert not same.where("drifted").count()
