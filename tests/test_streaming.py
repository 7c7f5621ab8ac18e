import datetime as dt
import os
from decimal import Decimal

import pytest
from riskflow.operators import trees as TR
from riskflow.sources.tables import SCHEMAS
from riskflow.streaming import client_store, scoring


def _txn(i, client, product, amount, days, minute):
    t = dt.datetime(2025, 1, 1, 0, minute)
    return (i, client, product, None if amount is None else Decimal(amount),
            days, "web", None, t, t)


def test_an_update_rewrites_only_its_buckets(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = lambda ids, v: spark.createDataFrame([(i, v) for i in ids], "client_id long, v int")
    client_store.create(rows(range(100), 0), table, buckets=16)
    client_store.update(rows([3, 500], 1), table, 1)
    assert sum(name.startswith("bucket") for name in os.listdir(f"{table}/version=1")) <= 2
    client_store.update(rows([3], 2), table, 1)  # a repeated update changes nothing
    client_store.update(rows([4], None), table, 2)
    assert sorted(map(tuple, client_store.read(spark, table).collect())) == \
        [(i, {3: 1, 4: None}.get(i, 0)) for i in range(100)]
    with pytest.raises(ValueError):
        client_store.update(rows([5], 3), table, 1)


def test_scoring_stream_dedups_and_quarantines(spark, tmp_path):
    nodes = {0: TR.Node(0, "x", 0.5, True, 1, 2, None, 10.0),
             1: TR.Node(1, None, None, False, None, None, -1.0, 6.0),
             2: TR.Node(2, None, None, False, None, None, 1.0, 4.0)}
    ens = TR.TreeEnsemble("t", 0.0, ["x"], {0: nodes}, threshold=0.5)
    t0 = dt.datetime(2026, 1, 1)
    # made-up request bodies, one repeated in a later file and one malformed
    waves = [[(1, t0, '{"client_id": 7, "features": [0.2]}'), (2, t0, '{"client_id": 8, "features": [0.9]}')],
             [(1, t0, '{"client_id": 7, "features": [0.2]}'), (3, t0, '{"client_id": 9, "features": [')]]
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    for k, wave in enumerate(waves):
        spark.createDataFrame(wave, SCHEMAS["score_requests"]).coalesce(1).write.parquet(
            str(tmp_path / f"stage{k}"))
        for name in os.listdir(tmp_path / f"stage{k}"):
            if name.endswith(".parquet"):
                os.replace(tmp_path / f"stage{k}" / name, os.path.join(landing, f"w{k}.parquet"))
        scoring.start_scoring(spark, landing, ens, out, ckpt).awaitTermination()
    scores = {r["request_id"]: r for r in scoring.read_output(spark, out, "scores").collect()}
    assert sorted(scores) == [1, 2]
    assert scores[1]["decision"] == 0 and scores[2]["decision"] == 1
    rejected = scoring.read_output(spark, out, "quarantine").collect()
    assert [(r["request_id"], r["reason"]) for r in rejected] == [(3, "malformed")]
    # made-up deliveries weeks after the others: a first one and a repeat, then both again
    late = [(4, t0 - dt.timedelta(days=40), '{"client_id": 5, "features": [0.9]}'), waves[0][1]]
    for k, wave in enumerate([late, late], start=2):
        spark.createDataFrame(wave, SCHEMAS["score_requests"]).coalesce(1).write.parquet(
            str(tmp_path / f"stage{k}"))
        for name in os.listdir(tmp_path / f"stage{k}"):
            if name.endswith(".parquet"):
                os.replace(tmp_path / f"stage{k}" / name, os.path.join(landing, f"w{k}.parquet"))
        scoring.start_scoring(spark, landing, ens, out, ckpt).awaitTermination()
        answered = [r["request_id"] for r in scoring.read_output(spark, out, "scores").collect()]
        assert sorted(answered) == [1, 2, 4]
