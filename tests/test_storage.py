import datetime as dt
import math

import pytest

from conftest import tables
from riskflow.plans import storage
from riskflow.session import work_folder
from riskflow.sources.tables import read_table


def test_json_report_round_trip_is_exact(spark, tmp_path):
    back = storage.sink_json_report(spark, tables("0.01"), str(tmp_path / "reports"))
    from riskflow.plans import monitoring
    # the read-back equals what was written, exactly
    written = spark.read.json(str(tmp_path / "reports" / "drift_table"))
    exact = {r["column_name"]: r["statistic"] for r in written.collect()}
    got = {r["column_name"]: tuple(r) for r in back.collect()}
    assert {k: v[3] for k, v in got.items()} == exact
    # and a fresh computation agrees up to the order of floating-point partial sums
    want = {r["column_name"]: tuple(r) for r in monitoring.drift_table(spark, tables("0.01")).collect()}
    assert set(got) == set(want)
    for k in got:
        assert got[k][:3] == want[k][:3] and got[k][4:] == want[k][4:]
        assert got[k][3] == pytest.approx(want[k][3], rel=1e-12)
    report = spark.read.json(str(tmp_path / "reports" / "classification_report"))
    assert report.count() == 5


def test_sink_csv_twice_same_rows(spark, tmp_path):
    out = str(tmp_path / "client_csv")
    a = storage.sink_csv(spark, tables("0.01"), out).count()
    b = storage.sink_csv(spark, tables("0.01"), out).count()
    assert a == b == read_table(spark, tables("0.01"), "borrowers").dropDuplicates(["client_id"]).count()


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_source_profile_matches_pandas(spark, sf):
    import duckdb
    got = {(r["table_name"], r["column_name"]): r for r in
           storage.source_quality_report(spark, tables(sf)).collect()}
    con = duckdb.connect()
    for t in ("borrowers", "txns", "loan_products"):
        path = f"{tables(sf)}/{t}.parquet"
        n, d = con.sql(f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}')) "
                       f"FROM '{path}'").fetchall()[0]
        cols = [c[0] for c in con.sql(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
        for c in cols:
            nulls, distinct = con.sql(f'SELECT count(*) - count("{c}"), count(DISTINCT "{c}") '
                                      f"FROM '{path}'").fetchall()[0]
            r = got[(t, c)]
            assert (r["n_rows"], r["n_null"], r["n_distinct"], r["n_repeated_rows"]) == \
                (n, nulls, distinct, n - d), (t, c)


def test_jobs_keep_one_output_per_source(spark, tmp_path):
    first, other = str(tmp_path / "a"), str(tmp_path / "b")
    assert work_folder(spark, "job", first) == work_folder(spark, "job", "file:" + first)
    assert work_folder(spark, "job", first) != work_folder(spark, "job", other)
