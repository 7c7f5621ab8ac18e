"""Decision metrics of a risk score against the default label.

Inputs are frames with a label column ``y`` (0/1) and a score column ``s`` (higher means
riskier), optionally with grouping columns (for instance a model version).  Every metric
is computed from small aggregates of the scored rows:

* confusion counts and the business score are four conditional counts;
* the threshold sweep counts rows once per (number of grid points below the score,
  label) - at most 2 x 51 groups - and turns them into per-threshold counts with a
  running sum over that tiny table, instead of one pass per threshold;
* the exact ROC area groups rows by distinct score and adds, for every positive, the
  negatives ranked below it, using the distributed running totals of
  :mod:`riskflow.operators.ordering`;
* the binned ROC area replaces distinct scores by about ten thousand equal-frequency
  bins from a quantile sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

from riskflow.operators.ordering import running_totals

FN_COST = 10.0
FP_COST = 1.0


def default_grid(n: int = 50, lo: float = 0.05, width: float = 0.9) -> list[float]:
    """``n`` evenly spaced thresholds ``lo + i * (width / (n - 1))`` in double arithmetic.

    The defaults give the 50-point grid from 0.05 to 0.95 used to tune the decision
    threshold.
    """
    if n <= 0:
        return []
    if n == 1:
        return [lo]
    step = width / (n - 1)
    return [lo + i * step for i in range(n)]


def confusion_counts(scored: DataFrame, threshold: float | F.Column = 0.5,
                     group_cols: list[str] | None = None) -> DataFrame:
    """tn, fp, fn and tp of ``s >= threshold`` against ``y``; all four always present."""
    group_cols = group_cols or []
    t = threshold if isinstance(threshold, F.Column) else F.lit(float(threshold))
    pred = F.col("s") >= t
    y = F.col("y")
    aggs = [F.count_if((y == 0) & ~pred).alias("tn"), F.count_if((y == 0) & pred).alias("fp"),
            F.count_if((y == 1) & ~pred).alias("fn"), F.count_if((y == 1) & pred).alias("tp")]
    if group_cols:
        return scored.groupBy(*group_cols).agg(*aggs)
    return scored.agg(*aggs)


def business_score_expr(tn="tn", fp="fp", fn="fn", tp="tp", fn_cost: float = FN_COST,
                        fp_cost: float = FP_COST) -> F.Column:
    """``1 - (fn_cost*fn + fp_cost*fp) / (fn_cost*P + fp_cost*N)``; null when the divisor is 0."""
    P = F.col(fn) + F.col(tp)
    N = F.col(tn) + F.col(fp)
    num = F.lit(fn_cost) * F.col(fn) + F.lit(fp_cost) * F.col(fp)
    den = F.lit(fn_cost) * P + F.lit(fp_cost) * N
    return F.lit(1.0) - F.try_divide(num.cast("double"), den.cast("double"))


def business_cost(scored: DataFrame, threshold: float = 0.5, fn_cost: float = FN_COST,
                  fp_cost: float = FP_COST) -> DataFrame:
    """One row: threshold, costs and the business score at that threshold."""
    counts = confusion_counts(scored, threshold)
    return counts.select(F.lit(float(threshold)).alias("threshold"),
                         F.lit(float(fn_cost)).alias("fn_cost"),
                         F.lit(float(fp_cost)).alias("fp_cost"),
                         business_score_expr(fn_cost=fn_cost, fp_cost=fp_cost)
                         .alias("business_score"))


def threshold_sweep(scored: DataFrame, grid: list[float] | None = None,
                    group_cols: list[str] | None = None, fn_cost: float = FN_COST,
                    fp_cost: float = FP_COST) -> DataFrame:
    """Confusion counts and business score at every grid threshold, in one pass.

    A row with score s is predicted positive at grid point i exactly when ``s >= t_i``,
    i.e. for ``i < k(s)`` where ``k(s)`` is the number of grid points ``<= s``.  Rows are
    counted per ``(k, y)``; the counts at threshold i are sums over ``k > i``.
    """
    grid = default_grid() if grid is None else list(grid)
    group_cols = group_cols or []
    spark = scored.sparkSession
    if not grid:
        return spark.createDataFrame([], "grid_index int, threshold double, tn long, fp long, "
                                         "fn long, tp long, business_score double")
    k = sum((F.col("s") >= F.lit(t)).cast("int") for t in grid)
    counts = (scored.select(*group_cols, k.alias("k"), "y")
              .groupBy(*group_cols, "k")
              .agg(F.count_if(F.col("y") == 1).alias("pos"),
                   F.count_if(F.col("y") == 0).alias("neg")))
    # at most len(grid) + 1 entries per group: a bounded list
    aggs = [F.collect_list(F.struct("k", "pos", "neg")).alias("c"),
            F.sum("pos").alias("P"), F.sum("neg").alias("N")]
    per_group = counts.groupBy(*group_cols).agg(*aggs) if group_cols else counts.agg(*aggs)
    grid_arr = F.array(*[F.lit(float(t)) for t in grid])
    rows = per_group.select(*group_cols, "P", "N", "c",
                            F.posexplode(grid_arr).alias("grid_index", "threshold"))

    def above(field):
        return F.aggregate(F.filter("c", lambda x: x["k"] > F.col("grid_index")),
                           F.lit(0).cast("long"), lambda acc, x: acc + x[field])

    out = rows.select(*group_cols, F.col("grid_index").cast("int").alias("grid_index"),
                      "threshold", "P", "N", above("pos").alias("tp"), above("neg").alias("fp"))
    out = out.select(*group_cols, "grid_index", "threshold",
                     (F.coalesce(F.col("N"), F.lit(0)) - F.col("fp")).alias("tn"), "fp",
                     (F.coalesce(F.col("P"), F.lit(0)) - F.col("tp")).alias("fn"), "tp")
    return out.withColumn("business_score",
                          business_score_expr(fn_cost=fn_cost, fp_cost=fp_cost))


def optimal_threshold(sweep: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """The grid point with the highest business score; the lowest index wins ties."""
    group_cols = group_cols or []
    best = F.min_by(F.struct("grid_index", "threshold", "business_score"),
                    F.struct(F.when(F.col("business_score").isNull(), F.lit(1)).otherwise(0),
                             -F.col("business_score"), F.col("grid_index")))
    if group_cols:
        agg = sweep.groupBy(*group_cols).agg(best.alias("b"))
    else:
        agg = sweep.agg(best.alias("b"))
    return agg.select(*group_cols, "b.grid_index", "b.threshold", "b.business_score")


def optimal_threshold_values(sweep: DataFrame) -> tuple[int | None, float, float]:
    """``(grid_index, threshold, score)``; an empty grid gives ``(None, 0.5, -inf)``."""
    row = optimal_threshold(sweep).first()
    if row is None or row["grid_index"] is None:
        return None, 0.5, -math.inf
    return row["grid_index"], row["threshold"], row["business_score"]


def roc_auc(scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Exact ROC area (ties count one half), with the class counts.

    ``auc = sum over scores of pos(s) * (neg below s + neg(s) / 2) / (P * N)``; null when
    a class is empty.
    """
    group_cols = group_cols or []
    by_score = (scored.groupBy(*group_cols, "s")
                .agg(F.count_if(F.col("y") == 1).alias("pos"),
                     F.count_if(F.col("y") == 0).alias("neg")))
    ranked = running_totals(by_score, group_cols, ["s"], ["neg"])
    # twice the Mann-Whitney count, in exact integer arithmetic
    terms = ranked.select(*group_cols, "pos", "neg",
                          (F.col("pos").cast("decimal(38,0)")
                           * (2 * F.col("cum_neg") - F.col("neg"))).alias("t"))
    return _auc_from_terms(scored, terms, group_cols)


def _auc_from_terms(scored, terms, group_cols):
    agg = [F.sum("t").alias("_u"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")]
    res = terms.groupBy(*group_cols).agg(*agg) if group_cols else terms.agg(*agg)
    res = res.select(*group_cols,
                     F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                            F.col("_u").cast("double")
                            / (2.0 * F.col("n_pos").cast("double") * F.col("n_neg")))
                     .alias("auc"),
                     F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
                     F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"))
    return res


def roc_auc_binned(scored: DataFrame, n_bins: int = 2000, accuracy: int = 20000) -> DataFrame:
    """Approximate ROC area from equal-frequency score bins.

    Bin edges come from a mergeable quantile sketch; rows are bucketed by binary search
    on the JVM side, and pairs falling in the same bin count one half.  Every edge value has
    a bin of its own, so scores that many rows share are not mixed with others.  The error is at
    most half the share of positive-negative pairs sharing a bin.  A bin holds about
    ``n / n_bins`` rows and the larger class has at least ``n / 2``, so the error stays
    below ``1 / n_bins`` (plus the sketch's small rank error).
    """
    probs = [i / n_bins for i in range(1, n_bins)]
    edges_row = scored.agg(F.percentile_approx("s", probs, accuracy).alias("e")).first()
    edges = sorted({x for e in edges_row["e"] or [] if math.isfinite(e)
                    for x in (e, math.nextafter(e, math.inf))})
    splits = [-math.inf] + edges + [math.inf]
    if len(splits) < 3:
        splits = [-math.inf, 0.0, math.inf]
    binned = Bucketizer(splits=splits, inputCol="s", outputCol="b",
                        handleInvalid="keep").transform(scored.select("y", "s"))
    by_bin = (binned.groupBy("b")
              .agg(F.count_if(F.col("y") == 1).alias("pos"),
                   F.count_if(F.col("y") == 0).alias("neg")))
    # one row per bin: a bounded table, ordered in a single small window
    w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    terms = by_bin.select("pos", "neg",
                          (F.col("pos").cast("decimal(38,0)")
                           * (2 * F.coalesce(F.sum("neg").over(w), F.lit(0))
                              + F.col("neg"))).alias("t"))
    return _auc_from_terms(scored, terms, [])


def classification_report(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, macro/weighted averages and accuracy.

    ``counts`` is one row of tn, fp, fn, tp.  0/0 gives 0.
    """
    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    base = counts.select(p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                         (tn + fp).alias("s0"), (tp + fn).alias("s1"),
                         (tn + fp + fn + tp).alias("n"), (tn + tp).alias("right"))
    f0 = div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    base = base.select("*", f0.alias("f0"), f1.alias("f1"))
    rows = [
        base.select(F.lit("0").alias("label"), F.col("p0").alias("precision"),
                    F.col("r0").alias("recall"), F.col("f0").alias("f1"),
                    F.col("s0").alias("support")),
        base.select(F.lit("1"), "p1", "r1", "f1", "s1"),
        base.select(F.lit("macro avg"), (F.col("p0") + F.col("p1")) / 2,
                    (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, "n"),
        base.select(F.lit("weighted avg"),
                    div(F.col("p0") * F.col("s0") + F.col("p1") * F.col("s1"), F.col("n")),
                    div(F.col("r0") * F.col("s0") + F.col("r1") * F.col("s1"), F.col("n")),
                    div(F.col("f0") * F.col("s0") + F.col("f1") * F.col("s1"), F.col("n")),
                    "n"),
        base.select(F.lit("accuracy"), F.lit(None).cast("double"), F.lit(None).cast("double"),
                    div(F.col("right"), F.col("n")), "n"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.union(r)
    return out.select("label", "precision", "recall", "f1", F.col("support").cast("long"))
