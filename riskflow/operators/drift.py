"""Per-column drift tests between a reference and a current dataset.

Both sides are unpivoted once to ``(segment, column_name, num, cat)`` - ``num`` for
integer and floating columns, ``cat`` for strings and booleans - with nulls, NaN and
infinities dropped, and counted per distinct value:

    counts(segment, column_name, num, cat, n_ref, n_cur)

Every test is derived from that table, which is checkpointed because several tests read
it.  ``segment`` lets one pass compare the reference with several current slices (for
instance one per month); the plain comparison uses a single empty segment.

* Kolmogorov-Smirnov and Wasserstein need the empirical distribution functions at every
  distinct value: one distributed running-totals pass per call covers both
  (:func:`riskflow.operators.ordering.running_totals`), never a window holding a whole
  column in one task.
* chi-square, Jensen-Shannon and the two-proportion z-test are aggregations over the
  counts of each column.

Test choice, per column with ``d`` distinct values over both sides and ``r`` reference
values: numeric with ``d > 5`` uses KS (``r <= 1000``) or the normalised Wasserstein
distance; otherwise ``d > 2`` uses chi-square or Jensen-Shannon, and ``d <= 2`` the z-test
or Jensen-Shannon.  All cut-offs are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.functions.stats import chi2_sf, ks_pvalue, normal_two_sided
from riskflow.functions.text import decimal_text
from riskflow.operators.ordering import running_totals
from riskflow.session import cut_lineage, ship_package

SEG = "segment"


@dataclass(frozen=True)
class DriftRules:
    """Thresholds of the test choice and of the verdicts."""

    max_reference: int = 1000
    max_categories: int = 5
    binary: int = 2
    p_cutoff: float = 0.05
    distance_cutoff: float = 0.1
    min_std: float = 0.001


RULES = DriftRules()


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str      # 'num' or 'cat'
    dtype: str     # 'int', 'double', 'string' or 'boolean'


def specs_for(df: DataFrame, names: list[str]) -> list[ColumnSpec]:
    """Column kinds from the frame's types: integers and floats are numeric."""
    by = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for n in names:
        t = by[n]
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            out.append(ColumnSpec(n, "num", "int"))
        elif isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
            out.append(ColumnSpec(n, "num", "double"))
        elif isinstance(t, T.BooleanType):
            out.append(ColumnSpec(n, "cat", "boolean"))
        else:
            out.append(ColumnSpec(n, "cat", "string"))
    return out


def long_values(df: DataFrame, specs: list[ColumnSpec], segment: F.Column | None = None) -> DataFrame:
    """Unpivot to ``(segment, column_name, num, cat)``; nulls, NaN and infinities dropped."""
    seg = segment if segment is not None else F.lit("")
    entries = []
    for s in specs:
        c = F.col(s.name)
        if s.kind == "num":
            num, cat = c.cast("double"), F.lit(None).cast("string")
        else:
            num, cat = F.lit(None).cast("double"), c.cast("string")
        entries.append(F.struct(F.lit(s.name).alias("column_name"), num.alias("num"),
                                cat.alias("cat")))
    exploded = df.select(seg.alias(SEG), F.explode(F.array(*entries)).alias("e"))
    out = exploded.select(SEG, "e.column_name", "e.num", "e.cat")
    finite = F.col("num").isNotNull() & ~F.isnan("num") & \
        (F.abs(F.col("num")) != F.lit(float("inf")))
    return out.where(F.col("cat").isNotNull() | finite)


def value_counts(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Count each distinct value per side; both inputs come from :func:`long_values`."""
    both = (reference.withColumn("_ref", F.lit(1)).unionByName(current.withColumn("_ref", F.lit(0))))
    counts = (both.groupBy(SEG, "column_name", "num", "cat")
              .agg(F.sum("_ref").cast("long").alias("n_ref"),
                   F.sum(1 - F.col("_ref")).cast("long").alias("n_cur")))
    return cut_lineage(counts)


def column_stats(counts: DataFrame, specs: list[ColumnSpec], rules: DriftRules = RULES) -> DataFrame:
    """Per segment and column: distinct count, side totals, chosen test and cut-off."""
    kinds = F.create_map(*[x for s in specs for x in (F.lit(s.name), F.lit(s.kind))])
    found = counts.groupBy(SEG, "column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sum("n_ref").alias("n_reference"),
        F.sum("n_cur").alias("n_current"))
    # a column without any value still has its row
    names = F.explode(F.array(*[F.lit(s.name) for s in specs])).alias("column_name")
    stats = (counts.select(SEG).distinct().select(SEG, names).join(found, [SEG, "column_name"], "left")
             .fillna(0, ["n_distinct", "n_reference", "n_current"]))
    kind = kinds[F.col("column_name")]
    small = F.col("n_reference") <= rules.max_reference
    test = (F.when((kind == "num") & (F.col("n_distinct") > rules.max_categories),
                   F.when(small, "ks").otherwise("wasserstein"))
            .when(F.col("n_distinct") > rules.binary,
                  F.when(small, "chi_square").otherwise("jensen_shannon"))
            .otherwise(F.when(small, "z").otherwise("jensen_shannon")))
    cutoff = F.when(test.isin("ks", "chi_square", "z"), F.lit(rules.p_cutoff)) \
        .otherwise(F.lit(rules.distance_cutoff))
    return stats.select(SEG, "column_name", kind.alias("column_type"), "n_distinct",
                        "n_reference", "n_current", test.alias("test"), cutoff.alias("cutoff"))


def _with_totals(counts: DataFrame, stats: DataFrame) -> DataFrame:
    # stats has one row per segment and column: a bounded table
    return counts.join(F.broadcast(stats), [SEG, "column_name"])


def numeric_distance(counts: DataFrame, stats: DataFrame, rules: DriftRules = RULES) -> DataFrame:
    """KS statistic and p-value, Wasserstein distance (raw and normalised) per numeric column.

    Covers numeric columns with values on both sides.  One running-totals pass yields
    both empirical distribution functions at every distinct value.
    """
    num = counts.where(F.col("num").isNotNull())
    ranked = running_totals(num.select(SEG, "column_name", "num", "n_ref", "n_cur"),
                            [SEG, "column_name"], ["num"], ["n_ref", "n_cur"],
                            prev_col="num", prev_name="prev")
    r, c = F.col("n_reference").cast("double"), F.col("n_current").cast("double")
    with_tot = _with_totals(ranked, stats)
    gap = F.abs(F.try_divide(F.col("cum_n_ref"), r) - F.try_divide(F.col("cum_n_cur"), c))
    gap_before = F.abs(F.try_divide(F.col("cum_n_ref") - F.col("n_ref"), r)
                       - F.try_divide(F.col("cum_n_cur") - F.col("n_cur"), c))
    piece = F.when(F.col("prev").isNotNull(), gap_before * (F.col("num") - F.col("prev")))
    agg = with_tot.groupBy(SEG, "column_name").agg(
        F.max(gap).alias("ks"), F.sum(piece).alias("wasserstein"),
        F.first("n_reference").alias("n"), F.first("n_current").alias("m"))
    mean = (num.groupBy(SEG, "column_name")
            .agg(F.try_divide(F.sum(F.col("n_ref") * F.col("num")),
                              F.sum("n_ref").cast("double")).alias("_mean")))
    # one row per segment and column in both broadcast tables below
    spread = (num.join(F.broadcast(mean), [SEG, "column_name"])
              .groupBy(SEG, "column_name")
              .agg(F.sqrt(F.try_divide(F.sum(F.col("n_ref") * (F.col("num") - F.col("_mean")) ** 2),
                                       F.sum("n_ref").cast("double"))).alias("std_ref")))
    out = agg.join(spread, [SEG, "column_name"], "left").where((F.col("n") > 0) & (F.col("m") > 0))
    lam = F.sqrt(F.col("n") * F.col("m") / (F.col("n") + F.col("m"))) * F.col("ks")
    p = F.when(F.col("ks") == 0, F.lit(1.0)).otherwise(ks_pvalue(lam))
    distance = F.col("wasserstein") / F.greatest(F.coalesce(F.col("std_ref"), F.lit(0.0)),
                                                 F.lit(rules.min_std))
    return out.select(SEG, "column_name", F.col("ks").cast("double").alias("ks"),
                      p.alias("ks_p_value"),
                      F.coalesce(F.col("wasserstein"), F.lit(0.0)).alias("wasserstein"),
                      F.coalesce(distance, F.lit(0.0)).alias("wasserstein_distance"))


def categorical_tests(counts: DataFrame, stats: DataFrame) -> DataFrame:
    """Chi-square goodness of fit, Jensen-Shannon distance and z-test per column.

    A value seen only on the current side has expected count 0: the chi-square
    statistic is then null and its p-value 0.  The z-test compares the shares of the
    smaller value (numeric order, or code-point order of the text, false before true).
    """
    t = _with_totals(counts, stats)
    r, c = F.col("n_reference").cast("double"), F.col("n_current").cast("double")
    e = F.try_divide(F.col("n_ref"), r) * c
    o = F.col("n_cur")
    p = F.try_divide(F.col("n_ref"), r)
    q = F.try_divide(F.col("n_cur"), c)
    m = (p + q) / 2
    js_term = (F.when(p > 0, p * F.log(p / m)).otherwise(0.0)
               + F.when(q > 0, q * F.log(q / m)).otherwise(0.0))
    smaller = F.min_by(F.struct("n_ref", "n_cur"), F.struct("num", "cat"))
    agg = t.groupBy(SEG, "column_name").agg(
        F.sum(F.when(e > 0, (o - e) ** 2 / e)).alias("chi"),
        F.count_if((e == 0) & (o > 0)).alias("unseen"),
        F.count(F.lit(1)).alias("k"),
        F.sum(js_term).alias("js2"),
        smaller.alias("a"),
        F.first("n_reference").alias("n1"), F.first("n_current").alias("n2"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    p1 = F.try_divide(F.col("a.n_ref"), n1)
    p2 = F.try_divide(F.col("a.n_cur"), n2)
    pooled = F.try_divide(F.col("a.n_ref") + F.col("a.n_cur"), n1 + n2)
    z = F.when((pooled <= 0) | (pooled >= 1), F.lit(0.0)).otherwise(
        F.try_divide(p1 - p2, F.sqrt(pooled * (1 - pooled)
                                     * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))))
    chi = F.when(F.col("unseen") > 0, F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("chi"), F.lit(0.0)))
    dof = (F.col("k") - 1).cast("int")
    out = agg.select(SEG, "column_name", chi.alias("chi_square"), dof.alias("dof"),
                     F.col("unseen"), F.sqrt(F.greatest(0.5 * F.col("js2"), F.lit(0.0)))
                     .alias("js_distance"), z.alias("z"), "n1", "n2")
    return out.select(
        "*",
        F.when(F.col("unseen") > 0, F.lit(0.0)).when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_sf(F.col("chi_square"),
                                                                  F.col("dof").cast("double")))
        .alias("chi_p_value"),
        F.when((F.col("n1") > 0) & (F.col("n2") > 0), normal_two_sided(F.col("z")))
        .alias("z_p_value"))


def drift_results(counts: DataFrame, specs: list[ColumnSpec], rules: DriftRules = RULES):
    """``(stats, numeric, categorical)`` frames for one counts table."""
    ship_package(counts.sparkSession)
    stats = cut_lineage(column_stats(counts, specs, rules))
    return stats, numeric_distance(counts, stats, rules), categorical_tests(counts, stats)


def drift_table(stats: DataFrame, numeric: DataFrame, categorical: DataFrame,
                rules: DriftRules = RULES) -> DataFrame:
    """One row per segment and column: type, chosen test, statistic, cut-off, verdict."""
    joined = (stats.join(numeric, [SEG, "column_name"], "left")
              .join(categorical, [SEG, "column_name"], "left"))
    test = F.col("test")
    statistic = (F.when(test == "ks", F.col("ks_p_value"))
                 .when(test == "wasserstein", F.col("wasserstein_distance"))
                 .when(test == "chi_square", F.col("chi_p_value"))
                 .when(test == "z", F.col("z_p_value"))
                 .otherwise(F.col("js_distance")))
    drifted = (F.when(test == "ks", statistic <= F.col("cutoff"))
               .when(test.isin("chi_square", "z"), statistic < F.col("cutoff"))
               .otherwise(statistic >= F.col("cutoff")))
    statistic = F.when(~F.isnan(statistic), statistic)
    return joined.select(SEG, "column_name", "column_type", "test",
                         statistic.cast("double").alias("statistic"),
                         F.col("cutoff").cast("double").alias("cutoff"),
                         F.coalesce(drifted, F.lit(False)).alias("drifted"))


def dataset_drift(table: DataFrame, share_cutoff: float = 0.5) -> DataFrame:
    """Per segment: columns tested, columns drifted, their share and the dataset verdict."""
    agg = table.groupBy(SEG).agg(F.count(F.lit(1)).alias("n_columns"),
                                 F.count_if("drifted").alias("n_drifted"))
    share = F.try_divide(F.col("n_drifted").cast("double"), F.col("n_columns").cast("double"))
    return agg.select(SEG, F.col("n_columns").cast("long"), F.col("n_drifted").cast("long"),
                      share.alias("share"), (share >= share_cutoff).alias("dataset_drift"))


def distributions(counts: DataFrame, stats: DataFrame, specs: list[ColumnSpec],
                  n_bins: int = 10, rules: DriftRules = RULES) -> DataFrame:
    """Histogram rows per segment, column, side and bin, empty bins included.

    Numeric columns with more than ``max_categories`` distinct values get ``n_bins``
    equal-width bins over both sides, ``[lo_i, hi_i)`` with the last closed; other
    columns one bin per value, labelled by its text.
    """
    dtypes = F.create_map(*[x for s in specs for x in (F.lit(s.name), F.lit(s.dtype))])
    t = _with_totals(counts, stats)
    binned_cols = (F.col("column_type") == "num") & (F.col("n_distinct") > rules.max_categories)
    ranges = (t.where(binned_cols).groupBy(SEG, "column_name")
              .agg(F.min("num").alias("lo"), F.max("num").alias("hi")))
    nb = float(n_bins)
    # ranges: one row per segment and binned column
    num_rows = t.where(binned_cols).join(F.broadcast(ranges), [SEG, "column_name"])
    width = (F.col("hi") - F.col("lo")) / nb
    b0 = F.floor((F.col("num") - F.col("lo")) / width).cast("int")
    b0 = F.least(F.greatest(b0, F.lit(0)), F.lit(n_bins - 1))

    def lower_of(b):
        return F.col("lo") + b * width

    b1 = F.when(F.col("num") < lower_of(b0), b0 - 1).when(
        (b0 < n_bins - 1) & (F.col("num") >= lower_of(b0 + 1)), b0 + 1).otherwise(b0)
    b1 = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.greatest(b1, F.lit(0)), F.lit(n_bins - 1)))
    per_bin = (num_rows.withColumn("bin", b1)
               .groupBy(SEG, "column_name", "bin")
               .agg(F.sum("n_ref").alias("ref"), F.sum("n_cur").alias("cur")))
    bins = ranges.select(SEG, "column_name", "lo", "hi",
                         F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0)))
                                   .otherwise(F.sequence(F.lit(0), F.lit(n_bins - 1))))
                         .alias("bin"))
    num_hist = (bins.join(per_bin, [SEG, "column_name", "bin"], "left")
                .select(SEG, "column_name", F.col("bin").cast("string").alias("bin_label"),
                        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / nb)
                        .alias("lower"),
                        F.when(F.col("hi") == F.col("lo"), F.col("hi"))
                        .when(F.col("bin") == n_bins - 1, F.col("hi"))
                        .otherwise(F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / nb)
                        .alias("upper"),
                        F.coalesce("ref", F.lit(0)).alias("ref"),
                        F.coalesce("cur", F.lit(0)).alias("cur")))
    dtype = dtypes[F.col("column_name")]
    label = (F.when(F.col("cat").isNotNull(), F.col("cat"))
             .when(dtype == "int", F.col("num").cast("long").cast("string"))
             .otherwise(decimal_text(F.col("num"))))
    val_hist = t.where(~binned_cols).select(
        SEG, "column_name", label.alias("bin_label"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), F.col("n_ref").alias("ref"),
        F.col("n_cur").alias("cur"))
    hist = num_hist.unionByName(val_hist).join(
        F.broadcast(stats.select(SEG, "column_name", "n_reference", "n_current")),
        [SEG, "column_name"])
    sides = F.explode(F.array(
        F.struct(F.lit("reference").alias("side"), F.col("ref").alias("n"),
                 F.col("n_reference").alias("tot")),
        F.struct(F.lit("current").alias("side"), F.col("cur").alias("n"),
                 F.col("n_current").alias("tot"))))
    long = hist.select(SEG, "column_name", "bin_label", "lower", "upper", sides.alias("x"))
    return long.select(SEG, "column_name", "x.side", "bin_label", "lower", "upper",
                       F.col("x.n").cast("long").alias("n"),
                       F.try_divide(F.col("x.n").cast("double"), F.col("x.tot").cast("double"))
                       .alias("share"))
