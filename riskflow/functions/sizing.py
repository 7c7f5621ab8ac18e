"""Size checks that guard broadcasts.

A broadcast is only safe for a side whose size is bounded.  ``broadcast_if_small`` measures
a candidate dimension (a cheap job over a small table) and adds the broadcast hint only
below a limit in bytes; above it the join falls back to a shuffle join that adaptive
execution may still convert when run-time statistics allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` with a broadcast hint when its rows take at most ``max_bytes`` as text."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def spread(df: DataFrame) -> DataFrame:
    """Deal rows round-robin over ``spark.sql.shuffle.partitions`` tasks.

    Used before compute-heavy passes inside tasks (Shapley values): a small input file
    would otherwise be one partition and run on one core.  The explicit count keeps
    adaptive execution from merging the partitions back.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)
