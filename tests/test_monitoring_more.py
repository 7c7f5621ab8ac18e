import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables
from riskflow.operators import drift as D
from riskflow.plans import monitoring
from riskflow.sources.tables import PROFILE_COLUMNS, PROFILE_NAMES, read_distinct


def test_target_associations_match_pandas(spark):
    import duckdb
    d = tables("0.01")
    got = {(r["side"], r["column_name"]): r for r in monitoring.target_associations(spark, d).collect()}
    con = duckdb.connect()
    ref = con.sql(f"SELECT DISTINCT * FROM '{d}/borrowers.parquet'").df()
    cur = con.sql(f"SELECT DISTINCT * FROM '{d}/applications.parquet' WHERE target IS NOT NULL").df()
    for side, df in (("reference", ref), ("current", cur)):
        for name, t in PROFILE_COLUMNS:
            sub = df[[name, "target"]].dropna()
            r = got[(side, name)]
            if t.typeName() in ("integer", "double"):
                x = sub[name].astype(float).to_numpy()
                y = sub["target"].astype(float).to_numpy()
                expect = float(np.corrcoef(x, y)[0, 1]) if x.std() > 0 and y.std() > 0 else None
                assert r["measure"] == "pearson"
            else:
                tab = sub.groupby([sub[name].astype(str), "target"]).size().unstack(fill_value=0)
                n = tab.to_numpy().sum()
                e = np.outer(tab.sum(axis=1), tab.sum(axis=0)) / n
                chi2 = float(((tab.to_numpy() - e) ** 2 / e).sum())
                k = min(tab.shape)
                expect = math.sqrt(chi2 / (n * (k - 1))) if k > 1 else None
                assert r["measure"] == "cramers_v"
            if expect is None:
                assert r["value"] is None
            else:
                assert r["value"] == pytest.approx(expect, abs=1e-9), (side, name)


def test_monthly_drift_equals_single_month_runs(spark):
    d = tables("0.01")
    rows = monitoring.drift_by_month(spark, d).collect()
    months = sorted({r["month"] for r in rows})
    assert all(len([r for r in rows if r["month"] == m]) == 16 for m in months)
    ref = read_distinct(spark, d, "borrowers")
    cur = read_distinct(spark, d, "applications")
    specs = D.specs_for(ref, PROFILE_NAMES)
    for m in months[:2]:
        one = cur.where(F.date_format("submitted_at", "yyyy-MM") == m)
        counts = D.value_counts(D.long_values(ref, specs), D.long_values(one, specs))
        stats, num, cat = D.drift_results(counts, specs)
        table = {r["column_name"]: r for r in D.drift_table(stats, num, cat).collect()}
        share = sum(r["drifted"] for r in table.values()) / len(table)
        for r in rows:
            if r["month"] != m:
                continue
            t = table[r["column_name"]]
            assert r["test"] == t["test"] and r["drifted"] == t["drifted"]
            assert r["statistic"] == pytest.approx(t["statistic"], abs=1e-12)
            assert r["month_share"] == pytest.approx(share)


def test_self_check_uses_numeric_client_columns(spark):
    rows = monitoring.drift_self_check(spark, tables("0.01")).collect()
    names = {r["column_name"] for r in rows}
    assert "client_id" not in names and "target" in names and "own_car" not in names
    assert "gender" not in names


def test_target_drift_rows(spark):
    rows = {r["column_name"]: r for r in monitoring.target_drift(spark, tables("0.01")).collect()}
    assert set(rows) == {"target", "prediction"}
    assert rows["target"]["test"] in ("z", "jensen_shannon")


def test_segment_drift_equals_filtered_runs(spark):
    d = tables("0.01")
    rows = monitoring.drift_by_segment(spark, d).collect()
    segments = sorted({r["segment"] for r in rows})
    assert segments
    ref = read_distinct(spark, d, "borrowers")
    cur = read_distinct(spark, d, "applications")
    names = [n for n in PROFILE_NAMES if n != "contract_type"]
    specs = D.specs_for(ref, names)
    for s in segments:
        counts = D.value_counts(D.long_values(ref.where(F.col("contract_type") == s), specs),
                                D.long_values(cur.where(F.col("contract_type") == s), specs))
        stats, num, cat = D.drift_results(counts, specs)
        table = {r["column_name"]: r for r in D.drift_table(stats, num, cat).collect()}
        mine = [r for r in rows if r["segment"] == s]
        assert {r["column_name"] for r in mine} == set(table)
        for r in mine:
            t = table[r["column_name"]]
            assert r["test"] == t["test"] and r["drifted"] == t["drifted"]
            assert r["statistic"] == pytest.approx(t["statistic"], rel=1e-12, abs=1e-15)
