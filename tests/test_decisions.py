import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables
from riskflow.operators import trees as TR
from riskflow.plans import decisions, scoring
from riskflow.sources.tables import read_distinct


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_group_audit_equals_counts_by_hand(spark, sf):
    d = tables(sf)
    decision = {r.app_id: r.decision for r in scoring.score_batch(spark, d).collect()}
    groups = defaultdict(list)
    for r in read_distinct(spark, d, "applications").collect():
        age = None if r.age_years is None else str(r.age_years // 10 * 10)
        for group in (("gender", r.gender), ("family_status", r.family_status), ("age", age)):
            groups[group].append((decision[r.app_id], r.target))
    got = {(r.attribute, r.group_value): r for r in decisions.group_treatment_audit(spark, d).collect()}
    assert got.keys() == groups.keys()

    def share(values, wanted):
        return pytest.approx(sum(v == wanted for v in values) / len(values)) if values else None

    for (attribute, value), rows in groups.items():
        r = got[attribute, value]
        best = max(x.grant_rate for x in got.values() if x.attribute == attribute)
        assert r.n_applications == len(rows) and r.n_known == sum(t is not None for _, t in rows)
        assert r.grant_rate == share([d for d, _ in rows], 0)
        assert r.grant_ratio == (pytest.approx(r.grant_rate / best) if best else None)
        assert r.wrongly_refused == share([d for d, t in rows if t == 0], 1)
        assert r.wrongly_granted == share([d for d, t in rows if t == 1], 0)


def test_smallest_changes_equal_a_search_over_all_values(spark):
    def leaf(i, v):
        return TR.Node(i, None, None, False, None, None, v, 1.0)
    trees = {0: {0: TR.Node(0, "n", 2.5, False, 1, 2, None, 1.0), 1: leaf(1, -1.0),
                 2: TR.Node(2, "n", 6.0, True, 5, 6, None, 1.0), 5: leaf(5, 1.0), 6: leaf(6, -1.0)},
             1: {0: TR.Node(0, "x", 0.25, True, 1, 2, None, 1.0), 1: leaf(1, 0.5), 2: leaf(2, -0.75)},
             2: {0: TR.Node(0, "b", 0.5, False, 1, 2, None, 1.0), 1: leaf(1, 0.5), 2: leaf(2, -2.0)}}
    ens = TR.TreeEnsemble("small", 0.0, ["n", "x", "b"], trees, 0.5)
    nan = float("nan")
    rows = [(i, n, x, b) for i, (n, x, b) in enumerate(
        (n, x, b) for n in (None, 1, 3, 4, 5, 6, 7) for x in (None, nan, -1.0, 0.25, 9.0) for b in (None, True, False))]
    apps = spark.createDataFrame(rows, "id long, n int, x double, b boolean")
    values = {"n": [float(v) for v in range(-2, 12)], "b": [0.0, 1.0],
              "x": [-1.0, 0.0, 0.25, math.nextafter(0.25, 1), 0.3, 9.0]}

    def grants(row):
        total = 0.0
        for tree in trees.values():
            node = tree[0]
            while node.leaf_value is None:
                v = row[node.feature]
                left = node.missing_left if v is None else v <= node.split_value
                node = tree[node.left_id if left else node.right_id]
            total += node.leaf_value
        return total < 0

    want = {}
    for i, *row in rows:
        row = {k: None if v is None else float(v) for k, v in zip("nxb", row)}
        for feature, now in row.items():
            if grants(row) or now is None or math.isnan(now):
                continue
            good = [v for v in values[feature] if grants(row | {feature: v})]
            if good:
                want[i, feature] = (now, min(good, key=lambda v: (abs(v - now), v)))
    got = decisions.smallest_changes(apps, ens, "id").collect()
    assert {(r.id, r.feature): (r.present_value, r.needed_value) for r in got} == want
    assert len(got) == len(want) > 20 and all(r.new_probability < 0.5 for r in got)


@pytest.mark.parametrize("sf", ["0.001", "odd"])
def test_recourse_turns_refusals_into_grants(spark, sf):
    d = tables(sf)
    ens = scoring.production_model(spark, d)
    got = decisions.refusal_recourse(spark, d).collect()
    refused = {r.app_id for r in scoring.score_batch(spark, d).where("decision = 1").collect()}
    assert got and {r.app_id for r in got} <= refused
    assert len({(r.app_id, r.feature) for r in got}) == len(got)
    assert all(r.new_probability < ens.decision_threshold and r.needed_value != r.present_value for r in got)


def _rising_fit(points):
    """Pool neighbours that fall, on sorted (value, weight) pairs."""
    pools = []
    for v, w in points:
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, n, i), (b, m, j) = pools[-2:]
            pools[-2:] = [[(a * n + b * m) / (n + m), n + m, i + j]]
    return [v for v, _, size in pools for _ in range(size)]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_calibrated_rates_equal_pooling_by_hand(spark, sf):
    d = tables(sf)
    target = {r.app_id: r.target for r in read_distinct(spark, d, "applications").collect()}
    got = decisions.calibrated_default_risk(spark, d).collect()
    known = defaultdict(list)
    for r in got:
        if target[r.app_id] is not None:
            known[round(r.probability, 9)].append(target[r.app_id])
    at = sorted(known)
    rates = _rising_fit([(np.mean(known[p]), len(known[p])) for p in at])
    for r in got:
        rate = np.interp(round(r.probability, 9), at, rates)
        assert r.default_rate == pytest.approx(rate, abs=1e-9)
        assert r.expected_cost == pytest.approx(10 * rate if r.decision == 0 else 1 - rate, abs=1e-8)


def test_no_known_outcome_gives_no_rate(spark):
    scored = spark.createDataFrame([(0.2, None), (0.4, None)], "probability double, target int")
    assert [r.default_rate for r in decisions.observed_rates(scored).collect()] == [None, None]
    one = scored.unionByName(spark.createDataFrame([(0.3, 1)], "probability double, target int"))
    assert decisions.observed_rates(one).where(F.col("default_rate") == 1.0).count() == 3
