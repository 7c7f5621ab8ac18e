"""Running totals in a global order without funnelling a group into one task.

A window such as ``sum(x) OVER (PARTITION BY column ORDER BY value)`` puts every row of a
group in one task.  When the groups are few (a binary label, sixteen profile columns)
that task holds a whole table.  :func:`running_totals` computes the same inclusive
running sums in three distributed steps:

1. Range-partition the rows on ``(group, order)`` and sort within each task.  Every task
   then holds a contiguous slice of each group's order.
2. Inside each task (Arrow batches, vectorised with pandas) compute slice-local running
   sums and remember the slice's first order key, which identifies the slice by data
   rather than by task number, so adaptive coalescing of partitions is harmless.
3. Total each slice (one small row per slice), take exclusive prefix sums over the
   slices of each group, and add the offset back with a broadcast join.  The slice table
   has at most (number of groups + number of partitions) rows.

Adaptive execution joins neighbouring ranges of the exchange, so the number of tasks follows
the amount of data.  The slice-local pass is checkpointed, so the slice totals and the rows
they are added back to always come from the same materialised pass, also after an executor loss.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.session import cut_lineage, ship_package

_BLK = "_blk_"
_LCUM = "_lcum_"
_LPREV = "_lprev"
_FIRST = "_bfirst"


def _local_totals(group_cols, order_cols, sum_cols, prev_col):
    """Build the per-task function that computes slice-local running sums.

    Rows arrive sorted by (group, order) in Arrow batches; the state of the last group
    is carried from one batch to the next so a slice may span batches.
    """

    def run(batches):
        carry = None  # (group key, slice key per order column, sums, last prev value)
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            pdf = pdf.reset_index(drop=True)
            if group_cols:
                keys = pdf[group_cols]
                starts = (keys != keys.shift(1)).any(axis=1).to_numpy().copy()
                first_key = tuple(keys.iloc[0].tolist())
            else:
                starts = np.zeros(n, dtype=bool)
                first_key = ()
            continues = carry is not None and first_key == carry[0]
            starts[0] = not continues
            run_id = np.cumsum(starts)
            head = run_id == run_id[0]
            start_idx = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
            for c in order_cols:
                blk = pdf[c].to_numpy()[start_idx].copy()
                if continues:
                    blk[head] = carry[1][c]
                pdf[_BLK + c] = blk
            for c in sum_cols:
                cs = pdf[c].groupby(run_id).cumsum().to_numpy().copy()
                if continues:
                    cs[head] += carry[2][c]
                pdf[_LCUM + c] = cs
            if prev_col is not None:
                vals = pdf[prev_col].to_numpy()
                prev = np.empty(n, dtype=object)
                prev[1:] = vals[:-1]
                prev[0] = carry[3] if continues else None
                prev[starts] = None
                pdf[_LPREV] = pd.Series(prev).astype(pdf[prev_col].dtype
                                                     if pdf[prev_col].dtype.kind == "f" else object)
            pdf[_FIRST] = starts
            last = n - 1
            carry = (tuple(pdf[group_cols].iloc[last].tolist()) if group_cols else (),
                     {c: pdf[_BLK + c].iloc[last] for c in order_cols},
                     {c: pdf[_LCUM + c].iloc[last] for c in sum_cols},
                     pdf[prev_col].iloc[last] if prev_col is not None else None)
            yield pdf

    return run


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[str],
                   sum_cols: list[str], prev_col: str | None = None,
                   cum_prefix: str = "cum_", prev_name: str | None = None) -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` within each group, in order.

    ``group_cols`` must have few distinct values (labels, column names, model versions);
    ``order_cols`` must be non-null numbers or timestamps and, together with the group,
    should identify a row (ties get an arbitrary but consistent order).  ``sum_cols``
    are non-null numbers.  When ``prev_col`` (one of ``order_cols``) is given, the
    previous row's value of it within the group is added as ``prev_name``.
    """
    spark = df.sparkSession
    ship_package(spark)
    ordered = group_cols + order_cols
    ranged = df.repartitionByRange(*[F.col(c).asc() for c in ordered]).sortWithinPartitions(*ordered)
    fields = list(df.schema.fields)
    by_name = {f.name: f for f in fields}
    extra = [T.StructField(_BLK + c, by_name[c].dataType, True) for c in order_cols]
    extra += [T.StructField(_LCUM + c, by_name[c].dataType, True) for c in sum_cols]
    if prev_col is not None:
        extra.append(T.StructField(_LPREV, by_name[prev_col].dataType, True))
    extra.append(T.StructField(_FIRST, T.BooleanType(), True))
    # materialised once: the slice totals and the rows they are added back to must come
    # from the same pass over the same range partitions
    local = cut_lineage(ranged.mapInPandas(_local_totals(group_cols, order_cols, sum_cols, prev_col),
                                           T.StructType(fields + extra)))
    blk_cols = [_BLK + c for c in order_cols]
    slice_aggs = [F.sum(c).alias("_tot_" + c) for c in sum_cols]
    if prev_col is not None:
        slice_aggs.append(F.max(prev_col).alias("_last"))
    slices = local.groupBy(*group_cols, *blk_cols).agg(*slice_aggs)
    w = Window.partitionBy(*group_cols).orderBy(*blk_cols)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.coalesce(F.sum("_tot_" + c).over(before), F.lit(0)).alias("_off_" + c)
            for c in sum_cols]
    if prev_col is not None:
        offs.append(F.lag("_last").over(w).alias("_prev_last"))
    offsets = slices.select(*group_cols, *blk_cols, *offs)
    # at most (groups + partitions) slices: a bounded table
    joined = local.join(F.broadcast(offsets), group_cols + blk_cols, "inner")
    out = [F.col(c) for c in df.columns]
    out += [(F.col(_LCUM + c) + F.col("_off_" + c)).alias(cum_prefix + c) for c in sum_cols]
    if prev_col is not None:
        out.append(F.when(F.col(_FIRST), F.col("_prev_last")).otherwise(F.col(_LPREV))
                   .alias(prev_name or "prev_" + prev_col))
    return joined.select(*out)


def row_numbers(df: DataFrame, group_cols: list[str], order_cols: list[str],
                name: str = "row_number") -> DataFrame:
    """1-based row number within each group in ``order_cols`` order, computed at scale.

    Equivalent to ``row_number() OVER (PARTITION BY group ORDER BY order)`` for
    ``order_cols`` that identify a row within its group.
    """
    one = "_one"
    with_one = df.withColumn(one, F.lit(1).cast("long"))
    ranked = running_totals(with_one, group_cols, order_cols, [one], cum_prefix="_rn")
    return ranked.withColumnRenamed("_rn" + one, name).drop(one)
