import math

import numpy as np
import pytest

from conftest import tables
from riskflow.functions.stats import chi2_survival
from riskflow.operators import drift as D
from riskflow.plans import monitoring


def _run(spark, ref_rows, cur_rows, schema):
    ref = spark.createDataFrame(ref_rows, schema)
    cur = spark.createDataFrame(cur_rows, schema)
    specs = D.specs_for(ref, ref.columns)
    counts = D.value_counts(D.long_values(ref, specs), D.long_values(cur, specs))
    stats, num, cat = D.drift_results(counts, specs)
    return ({r["column_name"]: r for r in stats.collect()},
            {r["column_name"]: r for r in num.collect()},
            {r["column_name"]: r for r in cat.collect()})


def test_worked_numeric_case(spark):
    _, num, _ = _run(spark, [(1.0,), (2.0,), (3.0,), (4.0,)], [(3.0,), (4.0,), (5.0,), (6.0,)],
                     "x double")
    assert num["x"]["ks"] == pytest.approx(0.5)
    assert num["x"]["wasserstein"] == pytest.approx(2.0)
    assert num["x"]["wasserstein_distance"] == pytest.approx(1.788854, abs=1e-6)


def test_worked_categorical_cases(spark):
    ref = [("a",)] * 50 + [("b",)] * 30 + [("c",)] * 20
    cur = [("a",)] * 30 + [("b",)] * 30 + [("c",)] * 40
    _, _, cat = _run(spark, ref, cur, "c string")
    assert cat["c"]["chi_square"] == pytest.approx(28.0)
    assert cat["c"]["chi_p_value"] == pytest.approx(8.315e-7, rel=1e-3)
    assert cat["c"]["js_distance"] == pytest.approx(0.172115, abs=1e-6)
    ref = [(True,)] * 50 + [(False,)] * 50
    cur = [(True,)] * 30 + [(False,)] * 70
    _, _, cat = _run(spark, ref, cur, "b boolean")
    # the smaller value is false: shares 0.5 against 0.7
    assert abs(cat["b"]["z"]) == pytest.approx(2.886751, abs=1e-6)
    assert cat["b"]["z_p_value"] == pytest.approx(0.003892, abs=1e-6)


def test_unseen_category_and_constant_side(spark):
    _, _, cat = _run(spark, [("a",), ("b",)], [("a",), ("z",)], "c string")
    assert cat["c"]["chi_square"] is None and cat["c"]["chi_p_value"] == 0.0
    _, _, cat = _run(spark, [("a",)] * 5, [("a",)] * 7, "c string")
    assert cat["c"]["z"] == 0.0 and cat["c"]["z_p_value"] == pytest.approx(1.0)


def test_identical_sides_never_drift(spark):
    rows = [(float(i % 17), f"v{i % 4}", i % 2 == 0) for i in range(300)]
    stats, num, cat = _run(spark, rows, rows, "x double, s string, b boolean")
    assert num["x"]["ks"] == 0.0 and num["x"]["ks_p_value"] == 1.0
    assert num["x"]["wasserstein"] == 0.0
    assert cat["s"]["js_distance"] == pytest.approx(0.0, abs=1e-9)
    assert cat["s"]["chi_p_value"] == pytest.approx(1.0)


def _brute_ks(a, b):
    xs = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), xs, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), xs, side="right") / len(b)
    d = np.abs(fa - fb)
    w = float(np.sum(d[:-1] * np.diff(xs)))
    return float(d.max()), w


def _kolmogorov(lam):
    if lam <= 0:
        return 1.0
    s = sum(2 * (-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 2000))
    return min(max(s, 0.0), 1.0)


def test_numeric_tests_match_brute_force(spark):
    rng = np.random.default_rng(7)
    a = np.round(rng.normal(0, 1, 700), 2)
    b = np.round(rng.normal(0.2, 1.3, 900), 2)
    _, num, _ = _run(spark, [(float(v),) for v in a], [(float(v),) for v in b], "x double")
    d, w = _brute_ks(a, b)
    assert num["x"]["ks"] == pytest.approx(d, abs=1e-12)
    assert num["x"]["wasserstein"] == pytest.approx(w, rel=1e-9)
    assert num["x"]["wasserstein_distance"] == pytest.approx(w / np.std(a), rel=1e-9)
    lam = math.sqrt(len(a) * len(b) / (len(a) + len(b))) * d
    assert num["x"]["ks_p_value"] == pytest.approx(_kolmogorov(lam), abs=1e-9)


def test_p_value_functions():
    assert chi2_survival(28.0, 2) == pytest.approx(math.exp(-14), rel=1e-12)
    assert chi2_survival(3.0, 5) == pytest.approx(0.6999858, abs=1e-6)
    assert chi2_survival(0.0, 4) == 1.0


def _pandas_sides(sf):
    import duckdb
    con = duckdb.connect()
    ref = con.sql(f"SELECT DISTINCT * FROM '{tables(sf)}/borrowers.parquet'").df()
    cur = con.sql(f"SELECT DISTINCT * FROM '{tables(sf)}/applications.parquet'").df()
    return ref, cur


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_drift_table_matches_brute_force(spark, sf):
    from riskflow.sources.tables import PROFILE_COLUMNS
    ref, cur = _pandas_sides(sf)
    got = {r["column_name"]: r for r in monitoring.drift_table(spark, tables(sf)).collect()}
    assert set(got) == {n for n, _ in PROFILE_COLUMNS}
    for name, t in PROFILE_COLUMNS:
        numeric = t.typeName() in ("integer", "double")

        def clean(s):
            s = s.dropna()
            if numeric:
                s = s.astype(float)
                s = s[np.isfinite(s)]
            else:
                s = s.astype(str).str.lower() if t.typeName() == "boolean" else s
            return s

        a, b = clean(ref[name]), clean(cur[name])
        d = len(set(a) | set(b))
        r = len(a)
        row = got[name]
        if numeric and d > 5:
            expected_test = "ks" if r <= 1000 else "wasserstein"
            dd, w = _brute_ks(a.to_numpy(), b.to_numpy())
            if expected_test == "wasserstein":
                assert row["statistic"] == pytest.approx(w / max(np.std(a.to_numpy()), 0.001),
                                                         rel=1e-9)
        elif d > 2:
            expected_test = "chi_square" if r <= 1000 else "jensen_shannon"
        else:
            expected_test = "z" if r <= 1000 else "jensen_shannon"
        assert row["test"] == expected_test, name
        if expected_test == "jensen_shannon":
            p = a.value_counts(normalize=True)
            q = b.value_counts(normalize=True)
            keys = set(p.index) | set(q.index)
            js = 0.0
            for k in keys:
                pk, qk = p.get(k, 0.0), q.get(k, 0.0)
                m = (pk + qk) / 2
                js += (0.5 * pk * math.log(pk / m) if pk > 0 else 0.0)
                js += (0.5 * qk * math.log(qk / m) if qk > 0 else 0.0)
            assert row["statistic"] == pytest.approx(math.sqrt(js), abs=1e-9), name
        assert row["drifted"] == (row["statistic"] <= 0.05 if expected_test == "ks" else
                                  row["statistic"] < 0.05 if expected_test in ("chi_square", "z")
                                  else row["statistic"] >= 0.1)


def test_dataset_drift_and_alert(spark):
    table = monitoring.drift_table(spark, tables("0.01")).collect()
    dataset = monitoring.dataset_drift(spark, tables("0.01")).first()
    assert dataset["n_columns"] == len(table) == 16
    assert dataset["n_drifted"] == sum(r["drifted"] for r in table)
    alert = monitoring.drift_alert(spark, tables("0.01")).first()
    assert alert["drift_share"] == dataset["share"]
    assert alert["alert"] == (dataset["share"] >= 0.3)
    assert alert["message"] == ("ALERT" if alert["alert"] else "OK")


def test_distributions_cover_both_sides(spark):
    rows = monitoring.drift_distributions(spark, tables("0.01")).collect()
    by = {}
    for r in rows:
        by.setdefault((r["column_name"], r["side"]), []).append(r)
    for (col, side), rs in by.items():
        assert sum(r["share"] for r in rs) == pytest.approx(1.0)
    binned = [r for r in rows if r["column_name"] == "income" and r["side"] == "reference"]
    assert sorted(r["bin_label"] for r in binned) == [str(i) for i in range(10)]


def test_approximate_ks_close_to_exact(spark):
    exact = {r["column_name"]: r for r in monitoring.drift_ks(spark, tables("0.01")).collect()}
    approx = {r["column_name"]: r for r in monitoring.drift_ks_approx(spark, tables("0.01")).collect()}
    assert set(exact) == set(approx)
    for k in exact:
        assert abs(exact[k]["statistic"] - approx[k]["statistic"]) <= 0.01


SQL_CASES = [
    (monitoring.drift_test_choice, "drift_test_choice"),
    (monitoring.drift_ks, "drift_ks"),
    (monitoring.drift_wasserstein, "drift_wasserstein"),
    (monitoring.drift_jensen_shannon, "drift_jensen_shannon"),
]


def test_column_without_values_keeps_its_row(spark):
    specs = [D.ColumnSpec("x", "num", "double"), D.ColumnSpec("gone", "num", "double")]
    df = spark.range(10).selectExpr("1D x", "cast(null as double) gone")
    counts = D.value_counts(D.long_values(df, specs), D.long_values(df, specs))
    stats, numeric, categorical = D.drift_results(counts, specs)
    rows = {r["column_name"]: r for r in D.drift_table(stats, numeric, categorical).collect()}
    assert rows.keys() == {"x", "gone"}
    assert rows["gone"]["statistic"] is None and not rows["gone"]["drifted"]
    assert categorical.where("column_name = 'x'").first()["chi_p_value"] == 1.0


def test_drift_between_two_stored_datasets(spark, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    spark.range(3000).selectExpr("id % 100 same", "id % 100 moved", "'a' word", "1 only_here").write.parquet(first)
    spark.range(3000).selectExpr("'a' word", "id % 100 same", "id % 100 + 80 moved", "now() at").write.parquet(second)
    rows = {r["column_name"]: r["drifted"] for r in monitoring.drift_between(spark, first, second).collect()}
    assert rows == {"same": False, "moved": True, "word": False}
