import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import tables
from riskflow.operators import features as FE
from riskflow.operators import splits as SP
from riskflow.operators.ordering import row_numbers, running_totals
from riskflow.plans import assembly, preparation
from riskflow.sources.tables import NUMERIC_PROFILE, read_table


def test_running_totals_match_window(spark):
    rng = np.random.default_rng(3)
    rows = [(str(rng.integers(0, 4)), float(rng.integers(0, 3000)), int(rng.integers(0, 5)))
            for _ in range(20000)]
    df = spark.createDataFrame(rows, "g string, v double, c long").groupBy("g", "v").agg(
        F.sum("c").alias("c")).repartition(13)
    got = running_totals(df, ["g"], ["v"], ["c"], prev_col="v", prev_name="pv")
    w = Window.partitionBy("g").orderBy("v")
    exp = df.select("g", "v", F.sum("c").over(w).alias("e"), F.lag("v").over(w).alias("ep"))
    j = got.join(exp, ["g", "v"])
    assert j.count() == df.count()
    assert j.where((F.col("cum_c") != F.col("e")) | ~F.col("pv").eqNullSafe(F.col("ep"))).count() == 0


def test_allocation_rules():
    assert SP.allocate({0: 7, 1: 3}, 7) == {0: 5, 1: 2}
    q = SP.split_quotas({0: 14, 1: 6})
    assert q == {0: (10, 2, 2), 1: (4, 1, 1)}
    q = SP.split_quotas({0: 12, 1: 8})
    assert q == {0: (8, 2, 2), 1: (6, 1, 1)}
    # ceil(0.3 * n) in double arithmetic: 0.3 * 10 is exactly 3.0, 0.3 * 1502 is 450.6
    assert SP.holdout_size(10) == 3 and SP.holdout_size(1502) == 451
    with pytest.raises(ValueError):
        SP.split_quotas({0: 10, 1: 1})
    with pytest.raises(ValueError):
        SP.split_quotas({0: 7, 1: 3})


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_split_sizes_and_determinism(spark, sf):
    d = tables(sf)
    labelled = preparation.labelled_clients(spark, d)
    counts = SP.class_counts(labelled)
    n = sum(counts.values())
    n_temp = math.ceil(0.3 * n)
    a = {r["client_id"]: r["split"] for r in preparation.stratified_split(spark, d).collect()}
    assert len(a) == n
    sizes = {s: sum(1 for v in a.values() if v == s) for s in SP.SPLITS}
    assert sizes["train"] == n - n_temp
    assert sizes["test"] == math.ceil(0.5 * n_temp)
    assert sizes["valid"] == n_temp - sizes["test"]
    # the same on a differently partitioned input
    split, _ = SP.stratified_split(labelled.repartition(5, "target"))
    b = {r["client_id"]: r["split"] for r in split.collect()}
    assert a == b


def test_folds_and_holdout(spark):
    d = tables("0.01")
    split = preparation.stratified_split(spark, d).collect()
    train = [r for r in split if r["split"] == "train"]
    t0 = sum(1 for r in train if r["target"] == 0)
    t1 = len(train) - t0
    folds = preparation.stratified_folds(spark, d).collect()
    assert len(folds) == len(train)
    for k in range(3):
        c0 = sum(1 for r in folds if r["fold"] == k and r["target"] == 0)
        c1 = sum(1 for r in folds if r["fold"] == k and r["target"] == 1)
        assert c0 == sum(1 for j in range(t0) if j % 3 == k)
        assert c1 == sum(1 for j in range(t0, t0 + t1) if j % 3 == k)
    hold = preparation.holdout_union(spark, d).collect()
    assert len(hold) == len(split) - len(train)
    assert len({r["client_id"] for r in hold}) == len(hold)
    ratio = {r["split"]: r for r in preparation.class_ratio_check(spark, d).collect()}
    n_temp = len(hold)
    for s in SP.SPLITS:
        assert abs(ratio[s]["positive_share"] - ratio["all"]["positive_share"]) < \
            1 / ratio[s]["n_rows"] + 1 / n_temp
    w = {r["target"]: r for r in preparation.balanced_weights(spark, d).collect()}
    assert sum(r["n_rows"] * r["sample_weight"] for r in w.values()) == pytest.approx(len(train))


def test_halves_and_head(spark):
    d = tables("0.01")
    b = read_table(spark, d, "borrowers").dropDuplicates(["client_id"]).collect()
    order = sorted(b, key=lambda r: (r["applied_at"], r["client_id"]))
    halves = {r["client_id"]: r["side"] for r in preparation.half_split(spark, d).collect()}
    cut = len(order) // 2
    assert all(halves[r["client_id"]] == "reference" for r in order[:cut])
    assert all(halves[r["client_id"]] == "current" for r in order[cut:])
    head = preparation.head_rows(spark, d).orderBy("row_number").collect()
    assert [r["client_id"] for r in head] == [r["client_id"] for r in order[:2000]]


def test_hand_worked_preprocessing(spark):
    train = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, "a"), (None, None)],
                                  "x double, c string")
    prep = FE.fit_preprocessor(train, ["x"], ["c"])
    assert prep.medians == [2.5] and prep.modes == ["a"]
    assert prep.feature_names == ["num__x", "cat__c_a", "cat__c_b"]
    apply = spark.createDataFrame([(None, "z"), (7.0, None)], "x double, c string")
    rows = [r["f"] for r in apply.select(prep.features().alias("f")).collect()]
    assert rows == [[2.5, 0.0, 0.0], [7.0, 1.0, 0.0]]
    again = FE.Preprocessor.from_json(prep.to_json())
    assert again == prep


def test_exact_medians_match_numpy(spark):
    d = tables("0.01")
    fit = read_table(spark, d, "borrowers").dropDuplicates(["client_id"])
    med = FE.exact_medians(fit, list(NUMERIC_PROFILE))
    pdf = fit.select(*[F.col(c).cast("double") for c in NUMERIC_PROFILE]).toPandas()
    for c in NUMERIC_PROFILE:
        assert med[c] == pytest.approx(float(np.nanmedian(pdf[c].to_numpy(dtype=float))))
    approx = {r["column_name"]: r["median"] for r in preparation.impute_median_approx(spark, d).collect()}
    for c in NUMERIC_PROFILE:
        vals = np.sort(pdf[c].dropna().to_numpy(dtype=float))
        m = len(vals)
        lo = np.searchsorted(vals, approx[c], side="left") + 1
        hi = np.searchsorted(vals, approx[c], side="right")
        target = (m + 1) / 2
        slack = max(1.0, 0.001 * m)
        assert lo - slack <= target <= hi + slack


def test_modes_ties_and_case(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("b",), ("a",), (None,)], "c string")
    assert FE.modes(df, ["c"]) == {"c": "a"}


def test_feature_split_laws(spark):
    d = tables("0.01")
    rows = preparation.materialize_feature_splits(spark, d).collect()
    widths = {len(r["features"]) for r in rows}
    assert len(widths) == 1
    train = [r for r in rows if r["split"] == "train"]
    assert sum(r["sample_weight"] for r in train) == pytest.approx(len(train))
    assert all(r["sample_weight"] is None for r in rows if r["split"] != "train")


def test_fit_ignores_heldout_rows(spark):
    from riskflow.plans import assembly
    d = tables("0.01")
    client = assembly.build_client_table(spark, d)
    rows, prep = preparation.feature_splits(client)
    held = {r["client_id"] for r in rows.where(F.col("split") != "train").collect()}
    # alter every held-out row: the fitted statistics and train rows must not move
    altered = client.withColumn("income", F.when(F.col("client_id").isin(list(held)),
                                                 F.lit(1e12)).otherwise(F.col("income")))
    rows2, prep2 = preparation.feature_splits(altered)
    assert prep2 == prep
    a = {r["client_id"]: r["features"] for r in rows.where(F.col("split") == "train").collect()}
    b = {r["client_id"]: r["features"] for r in rows2.where(F.col("split") == "train").collect()}
    assert a == b


def test_application_features_match_pandas(spark):
    import duckdb
    from riskflow.sources.tables import STRING_PROFILE
    d = tables("0.01")
    con = duckdb.connect()
    fit = con.sql(f"SELECT DISTINCT * FROM '{d}/borrowers.parquet'").df()
    apps = con.sql(f"SELECT DISTINCT * FROM '{d}/applications.parquet'").df()
    medians, modes, vocab = {}, {}, {}
    for c in NUMERIC_PROFILE:
        medians[c] = float(np.nanmedian(fit[c].astype("Float64").to_numpy(dtype=float, na_value=np.nan)))
    for c in STRING_PROFILE:
        counts = fit[c].dropna().value_counts()
        top = counts.max()
        modes[c] = min(v for v, k in counts.items() if k == top)
        vocab[c] = sorted(set(fit[c].fillna(modes[c])))
    got = {r["app_id"]: r["features"] for r in preparation.feature_preparation(spark, d).collect()}
    hot = {(r["app_id"], r["column_name"]): r["indicators"] for r in
           preparation.one_hot(spark, d).collect()}
    for _, row in apps.iterrows():
        import pandas as pd
        expect = [medians[c] if pd.isna(row[c]) else float(row[c]) for c in NUMERIC_PROFILE]
        for c in STRING_PROFILE:
            v = modes[c] if pd.isna(row[c]) else row[c]
            block = [1.0 if v == w else 0.0 for w in vocab[c]]
            assert hot[(row["app_id"], c)] == block
            expect += block
        assert got[row["app_id"]] == pytest.approx(expect)


SQL_CASES = [
    (preparation.half_split, "ordered_halves"),
    (preparation.head_rows, "first_client_rows"),
    (preparation.impute_median, "median_filled_applications"),
    (preparation.impute_mode, "mode_filled_applications"),
    (preparation.features_and_label, "key_label_features"),
]


def test_running_totals_carry_across_arrow_batches(spark):
    rng = np.random.default_rng(11)
    rows = [(str(rng.integers(0, 3)), float(v), int(rng.integers(1, 4)))
            for v in rng.permutation(3000)]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r["g"], r["v"]): (r["cum_c"], r["pv"]) for r in
               running_totals(df, ["g"], ["v"], ["c"], prev_col="v", prev_name="pv").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    expect = {}
    for g in {r[0] for r in rows}:
        total, prev = 0, None
        for _, v, c in sorted(r for r in rows if r[0] == g):
            total += c
            expect[(g, v)] = (total, prev)
            prev = v
    assert got == expect


def test_one_hot_has_no_vocabulary_limit(spark):
    n = 100_500
    train = spark.range(n).selectExpr("1.0D x", "lpad(id, 7, '0') word")
    prep = FE.fit_preprocessor(train, ["x"], ["word"])
    rows = spark.createDataFrame([("0000000",), ("0100499",), ("unseen",)], "word string")
    got = rows.select("word", prep.indicators("word").alias("f")).selectExpr(
        "word", "size(f) n", "aggregate(f, 0D, (a, x) -> a + x) total", "array_position(f, 1D) at").collect()
    assert [tuple(r) for r in got] == [("0000000", n, 1.0, 1), ("0100499", n, 1.0, n), ("unseen", n, 0.0, 0)]


def test_a_missing_target_stops_the_feature_job(spark):
    client = assembly.build_client_table(spark, tables("0.001"))
    some = client.withColumn("target", F.when(F.col("client_id") % 10 > 0, F.col("target")))
    missing = some.where("target is null").count()
    assert missing
    with pytest.raises(ValueError, match=f"^{missing} clients"):
        preparation.feature_splits(some)


def test_only_values_near_the_median_are_ranked(spark):
    rows = spark.range(20_001).selectExpr("double(id * 7919 % 20001) spread", "double(id % 3) tied", "cast(null as double) empty")
    m, below, lo, hi = FE._brackets(rows, ["spread", "tied", "empty"])["spread"]
    assert m == 20_001 and below <= 10_000 and hi - lo < 1_000
    assert FE.exact_medians(rows, ["spread", "tied", "empty"]) == {"spread": 10_000.0, "tied": 1.0, "empty": None}


def test_running_totals_of_few_rows_take_few_tasks(spark):
    totals = running_totals(spark.range(500), [], ["id"], ["id"])
    assert totals.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r["id"]: r["cum_id"] for r in totals.collect()} == {i: i * (i + 1) // 2 for i in range(500)}


def test_splits_are_written_with_a_file_open_for_each(spark, tmp_path, monkeypatch):
    setting, during = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting)

    class Writer:
        def partitionBy(self, column):
            return self

        def parquet(self, path):
            during.append(int(spark.conf.get(setting)))

    monkeypatch.setattr(preparation, "finished", lambda rows: Writer())
    preparation.write_feature_splits(spark.range(1), FE.Preprocessor(), str(tmp_path))
    assert during == [len(SP.SPLITS)] and spark.conf.get(setting) == before
