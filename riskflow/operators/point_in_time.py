"""Transactions as they were known at one moment per client.

A model that decides on an application may only learn from what was on record when the
client applied.  :func:`known_at` keeps those transactions and dates them from that moment;
the result feeds the same aggregation as the current client table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# a client with more than this share of the log is joined apart; at most 1 / share clients are
BUSY_SHARE = 0.001


def known_at(txns: DataFrame, clients: DataFrame, moment: str) -> DataFrame:
    """Transactions of ``clients`` loaded no later than the client's ``moment``.

    ``clients`` has one row per ``client_id``.  ``days_since`` becomes the number of full days
    of 24 hours from ``posted_at`` to the moment.  Clients without a moment have no rows.

    The join is by client.  Rows of the few clients that hold a large share of the log meet a
    broadcast list of at most a thousand rows instead, so none of them ends in one task.
    """
    moments = clients.where(F.col(moment).isNotNull()).select("client_id", F.col(moment).alias("_moment"))
    counts = txns.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    limit = txns.count() * BUSY_SHARE
    busy = [r["client_id"] for r in counts.where(F.col("n") > limit).select("client_id").collect()]
    is_busy = F.col("client_id").isin(busy)
    matched = (txns.where(~is_busy).join(moments.where(~is_busy), "client_id")
               .unionByName(txns.where(is_busy).join(F.broadcast(moments.where(is_busy)), "client_id")))
    age = F.unix_micros("_moment") - F.unix_micros("posted_at")
    return (matched.where(F.col("loaded_at") <= F.col("_moment"))
            .withColumn("days_since", F.floor(age / F.lit(86_400_000_000)).cast("int"))
            .select(*txns.columns))
