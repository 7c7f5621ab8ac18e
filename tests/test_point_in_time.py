import datetime as dt

import pytest
from pyspark.sql import functions as F
from riskflow.operators import point_in_time as P


def test_only_transactions_on_record_count(spark, monkeypatch):
    day = dt.datetime(2025, 3, 1, 12)
    hour = dt.timedelta(hours=1)
    # client 1 holds most rows, client 2 a few, client 3 never applied, client 4 is unknown
    rows = ([(1, day - 25 * hour, day - hour * (i % 3)) for i in range(40)] + [(1, day, day + hour)]
            + [(2, day - 23 * hour, day), (2, None, day), (2, day, None), (3, day, day), (4, day, day), (None, day, day)])
    txns = spark.createDataFrame(rows, "client_id long, posted_at timestamp, loaded_at timestamp") \
        .withColumn("days_since", F.lit(7))
    clients = spark.createDataFrame([(1, day), (2, day), (3, None)], "client_id long, at timestamp")
    for share in (0.5, 2.0, 0.0):
        monkeypatch.setattr(P, "BUSY_SHARE", share)
        got = P.known_at(txns, clients, "at").groupBy("client_id", "days_since").count().collect()
        assert {tuple(r) for r in got} == {(1, 1, 40), (2, 0, 1), (2, None, 1)}
