import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables
from riskflow.operators import trees as TR
from riskflow.plans import scoring
from riskflow.sources.tables import read_table


def _walk(nodes, row):
    """Route one row through one tree given as {node_id: row dict}."""
    n = nodes[0]
    while n["left_id"] is not None:
        x = row.get(n["feature"])
        x = None if x is None else float(x)
        left = n["missing_left"] if x is None else x <= n["split_value"]
        n = nodes[n["left_id"] if left else n["right_id"]]
    return n["leaf_value"]


def test_batch_scores_match_row_by_row_traversal(spark):
    d = tables("0.01")
    models = {r["stage"]: r for r in read_table(spark, d, "models").collect()}
    prod = models["Production"]
    trees = {}
    for r in read_table(spark, d, "model_nodes").where(
            F.col("model_version") == prod["model_version"]).collect():
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = r.asDict()
    borrowers = {r["client_id"]: r.asDict() for r in
                 read_table(spark, d, "borrowers").collect()}
    got = {r["client_id"]: r for r in scoring.decide(spark, d).collect()}
    assert set(got) == set(borrowers)
    t = prod["threshold"] if prod["threshold"] is not None else 0.5
    for cid in list(borrowers)[:400]:
        raw = prod["base_score"] + sum(_walk(tr, borrowers[cid]) for tr in trees.values())
        p = 1 / (1 + math.exp(-raw))
        assert got[cid]["probability"] == pytest.approx(p, rel=1e-12)
        assert got[cid]["decision"] == int(p >= t)
        assert got[cid]["outcome"] == ("refused" if p >= t else "granted")


def test_score_batch_laws(spark):
    rows = scoring.score_batch(spark, tables("0.01")).collect()
    assert len({r["app_id"] for r in rows}) == len(rows)
    ordered = sorted(rows, key=lambda r: r["probability"])
    decisions = [r["decision"] for r in ordered]
    assert decisions == sorted(decisions)


def _fixed_tree():
    nodes = {0: TR.Node(0, "x0", 0.5, False, 1, 2, None, 100.0),
             1: TR.Node(1, None, None, False, None, None, -1.0, 60.0),
             2: TR.Node(2, "x1", 0.5, False, 3, 4, None, 40.0),
             3: TR.Node(3, None, None, False, None, None, 1.0, 30.0),
             4: TR.Node(4, None, None, False, None, None, 5.0, 10.0)}
    return TR.TreeEnsemble("fixed", 0.0, ["x0", "x1"], {0: nodes})


def _expected_value(tree, nid, row, subset):
    n = tree[nid]
    if n.is_leaf:
        return n.leaf_value
    if n.feature in subset:
        x = row[n.feature]
        left = n.missing_left if x is None else x <= n.split_value
        return _expected_value(tree, n.left_id if left else n.right_id, row, subset)
    lc, rc = tree[n.left_id].cover, tree[n.right_id].cover
    return (lc * _expected_value(tree, n.left_id, row, subset)
            + rc * _expected_value(tree, n.right_id, row, subset)) / n.cover


def test_tree_shap_additivity(spark):
    d = tables("0.01")
    ens = scoring.production_model(spark, d)
    shap = scoring.tree_shap(spark, d).groupBy("client_id").agg(
        (F.first("base_value") + F.sum("shap")).alias("total"))
    borrowers = read_table(spark, d, "borrowers").dropDuplicates(["client_id"])
    raw = TR.score(borrowers, ens, keep=["client_id"]).select("client_id", "raw")
    bad = shap.join(raw, "client_id").where(F.abs(F.col("total") - F.col("raw")) > 1e-9).count()
    assert bad == 0
    unused = set(ens.feature_names) - ens.used_features()
    if unused:
        assert scoring.tree_shap(spark, d).where(F.col("feature").isin(list(unused))
                                                 & (F.col("shap") != 0)).count() == 0


def _brute_baseline(ens, x):
    names = ens.feature_names
    m = len(names)

    def f(mask):
        row = {n: (x[i] if (mask >> i) & 1 else 0.0) for i, n in enumerate(names)}
        raw = ens.base_score + sum(_walk({k: {"feature": v.feature, "split_value": v.split_value,
                                              "missing_left": v.missing_left,
                                              "left_id": v.left_id, "right_id": v.right_id,
                                              "leaf_value": v.leaf_value}
                                          for k, v in t.items()}, row)
                                   for t in ens.trees.values())
        return 1 / (1 + math.exp(-raw))

    vals = {mask: f(mask) for mask in range(1 << m)}
    phi = []
    for j in range(m):
        total = 0.0
        for mask in range(1 << m):
            if (mask >> j) & 1:
                continue
            k = bin(mask).count("1")
            w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
            total += w * (vals[mask | (1 << j)] - vals[mask])
        phi.append(total)
    return vals[0], phi, vals[(1 << m) - 1]


def test_baseline_shap_exact_and_sampled(spark):
    d = tables("0.01")
    ens = scoring.production_model(spark, d)
    exact = scoring.baseline_shap(spark, d)
    sampled = scoring.baseline_shap_sampled(spark, d)
    valid = {r["request_id"]: r["features"] for r in
             scoring.accepted_requests(spark, d, ens).orderBy("request_id").limit(3).collect()}
    ex = {}
    for r in exact.where(F.col("request_id").isin(list(valid))).collect():
        ex.setdefault(r["request_id"], {})[r["feature"]] = (r["shap"], r["base_value"])
    for rid, x in valid.items():
        base, phi, fx = _brute_baseline(ens, x)
        for j, n in enumerate(ens.feature_names):
            assert ex[rid][n][0] == pytest.approx(phi[j], abs=1e-12)
            assert ex[rid][n][1] == pytest.approx(base, abs=1e-12)
        assert base + sum(phi) == pytest.approx(fx, abs=1e-12)
    # the sampled estimate keeps additivity exactly and stays close to the exact values
    joined = sampled.alias("s").join(exact.alias("e"), ["request_id", "feature"])
    worst = joined.agg(F.max(F.abs(F.col("s.shap") - F.col("e.shap")))).first()[0]
    assert worst < 0.05
    sums = (sampled.groupBy("request_id").agg((F.first("base_value") + F.sum("shap")).alias("a"))
            .join(exact.groupBy("request_id").agg((F.first("base_value") + F.sum("shap")).alias("b")),
                  "request_id"))
    assert sums.where(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0


def test_requests_scored_like_profiles(spark):
    d = tables("0.01")
    ens = scoring.production_model(spark, d)
    valid = scoring.accepted_requests(spark, d, ens)
    by_vector = {r["request_id"]: r["probability"] for r in scoring.score_requests(valid, ens).collect()}
    cols = [F.col("features")[i].alias(n) for i, n in enumerate(ens.feature_names)]
    by_name = {r["request_id"]: r["probability"] for r in
               TR.score(valid.select("request_id", *cols), ens, keep=["request_id"]).collect()}
    assert by_vector == pytest.approx(by_name)
    assert len(by_vector) == valid.count()


def test_shap_reasons_shape(spark):
    rows = scoring.shap_reasons(spark, tables("0.01")).collect()
    by = {}
    for r in rows:
        by.setdefault(r["app_id"], []).append(r)
    for app, rs in by.items():
        assert sorted(r["rank"] for r in rs) == list(range(1, len(rs) + 1))
        assert len(rs) <= 10
        ordered = sorted(rs, key=lambda r: r["rank"])
        mags = [abs(r["shap"]) for r in ordered]
        assert mags == sorted(mags, reverse=True)


def test_damaged_trees_score_consistently(spark):
    # the odd tables carry node rows with missing features, splits, links and leaf values
    d = tables("odd")
    ens = scoring.production_model(spark, d)
    borrowers = read_table(spark, d, "borrowers").dropDuplicates(["client_id"])
    raw = {r["client_id"]: r["raw"] for r in
           TR.score(borrowers, ens, keep=["client_id"]).select("client_id", "raw").collect()}
    paths = TR.leaf_paths(ens)
    rows = borrowers.select("client_id", *ens.feature_names).collect()
    X = np.array([[np.nan if r[n] is None else float(r[n]) for n in ens.feature_names]
                  for r in rows])
    numpy_raw = TR.predict_raw_numpy(paths, ens.base_score, X)
    for r, v in zip(rows, numpy_raw):
        assert raw[r["client_id"]] == pytest.approx(v, abs=1e-9)
    shap = scoring.tree_shap(spark, d).groupBy("client_id").agg(
        (F.first("base_value") + F.sum("shap")).alias("total")).collect()
    for r in shap:
        assert r["total"] == pytest.approx(raw[r["client_id"]], abs=1e-9)


def test_missing_links_follow_heap_positions():
    nodes = {0: TR.Node(0, "x", 0.5, False, None, None, None, 10.0),
             1: TR.Node(1, None, None, False, None, None, -1.0, 6.0),
             2: TR.Node(2, "x", None, True, None, None, None, 4.0),
             5: TR.Node(5, None, None, False, None, None, None, 1.0),
             6: TR.Node(6, None, None, False, None, None, 3.0, 3.0)}
    ens = TR.TreeEnsemble("damaged", 0.0, ["x"], {0: nodes})
    paths = TR.leaf_paths(ens)
    X = np.array([[0.1], [0.9], [np.nan]])
    # 0.9 goes right at the root, then right again (no split value), reaching leaf 6 = 3
    assert list(TR.predict_raw_numpy(paths, 0.0, X)) == [-1.0, 3.0, 0.0]


def test_decision_summary_adds_up(spark):
    d = tables("0.01")
    months = scoring.decision_summary(spark, d).collect()
    batch = scoring.score_batch(spark, d).collect()
    assert sum(r["n_applications"] for r in months) == len(batch)
    assert sum(r["n_refused"] for r in months) == sum(r["decision"] for r in batch)
    for r in months:
        assert 0 <= r["refusal_rate"] <= 1 and 0 < r["mean_probability"] < 1
        assert len(r["month"]) == 7


def test_score_and_explain_matches_scores_and_reasons(spark):
    for sf in ("0.01", "odd"):
        d = tables(sf)
        decided = {r["app_id"]: r["decision"] for r in scoring.score_batch(spark, d).collect()}
        first = {}
        for r in scoring.shap_reasons(spark, d).where("rank = 1").collect():
            first[r["app_id"]] = r["feature"]
        rows = scoring.score_and_explain(spark, d).collect()
        assert len(rows) == len(decided)
        for r in rows:
            assert r["decision"] == decided[r["app_id"]]
            assert len(r["reasons"]) == 3 and r["reasons"][0]["feature"] == first[r["app_id"]]


def test_large_ensembles_are_compiled_in_small_methods(spark):
    ens = scoring.production_model(spark, tables("0.01"))
    TR.score(read_table(spark, tables("0.01"), "borrowers"), ens, keep=["client_id"])
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
