"""Connected components and stored intermediate tables for the near-duplicate operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.session import checkpoint_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and return the written table.

    Later steps restart from these files when an executor is lost, and a join against the
    table can be re-dealt at run time because it carries no fixed partitioning.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an edge table: rows ``(node, component_id)``.

    ``component_id`` is the smallest node of the component.  Nodes without an edge to
    another node are absent.  Each pass hooks every node to the neighbour with the lowest
    pseudo-random rank and contracts the graph, so the number of passes grows with the
    logarithm of the largest component whatever its shape; hubs are pre-aggregated.
    """
    a, b = F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b")
    edges = stored(edges.select(a, b).where("a <> b").distinct(), "edges")
    hooks: list[DataFrame] = []
    while not edges.isEmpty():
        rank = [F.xxhash64("b", F.lit(len(hooks))), F.col("b")]
        ends = edges.union(edges.select("b", "a"))
        best = ends.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(*rank)).alias("best"))
        own = F.struct(F.xxhash64("node", F.lit(len(hooks))), F.col("node").alias("b"))
        hook = stored(best.select("node", F.least("best", own)["b"].alias("parent")), "hooks")
        hooks.append(hook)
        edges = (edges.join(hook.toDF("a", "pa"), "a").join(hook.toDF("b", "pb"), "b")
                 .where("pa <> pb")
                 .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
        edges = stored(edges, "edges")
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    roots = hooks.pop()
    while hooks:
        upper = roots.toDF("parent", "root")
        roots = (hooks.pop().join(upper, "parent", "left")
                 .select("node", F.coalesce("root", "parent").alias("parent")))
        roots = stored(roots, "roots")
    lowest = stored(roots.groupBy("parent").agg(F.min("node").alias("component_id")), "lowest")
    return roots.join(lowest, "parent").select("node", "component_id")
