"""Drift monitoring jobs: historical borrowers (reference) against new applications.

The reference side is the distinct borrowers, the current side the distinct
applications; the sixteen applicant profile columns both tables share are compared.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.functions.stats import ks_pvalue
from riskflow.operators import drift as D
from riskflow.operators import trees as TR
from riskflow.plans import assembly
from riskflow.plans.scoring import production_model
from riskflow.session import cut_lineage, work_folder
from riskflow.sources.files import read_json, write_json
from riskflow.sources.tables import PROFILE_NAMES, read_distinct

ALERT_SHARE = 0.3


def sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_distinct(spark, tables_dir, "borrowers"),
            read_distinct(spark, tables_dir, "applications"))


def tagged_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reference and current rows with their shared columns and a ``side`` tag.

    A column missing from either side, or typed differently, is an error.
    """
    ref, cur = sides(spark, tables_dir)
    shared = shared_columns(ref, cur, PROFILE_NAMES)
    return (ref.select(F.lit("reference").alias("side"), *shared)
            .unionByName(cur.select(F.lit("current").alias("side"), *shared)))


def shared_columns(ref: DataFrame, cur: DataFrame, names: list[str]) -> list[str]:
    rt = {f.name: f.dataType for f in ref.schema.fields}
    ct = {f.name: f.dataType for f in cur.schema.fields}
    for n in names:
        if n not in rt or n not in ct:
            raise ValueError(f"column {n} is missing from one side")
        if rt[n] != ct[n]:
            raise ValueError(f"column {n} has type {rt[n].simpleString()} on the reference "
                             f"side and {ct[n].simpleString()} on the current side")
    return list(names)


def compare(ref: DataFrame, cur: DataFrame, names: list[str], rules: D.DriftRules = D.RULES):
    """Counts, specs and test results of the named columns of two frames."""
    specs = D.specs_for(ref, shared_columns(ref, cur, names))
    counts = D.value_counts(D.long_values(ref, specs), D.long_values(cur, specs))
    stats, numeric, categorical = D.drift_results(counts, specs, rules)
    return counts, specs, stats, numeric, categorical


def profile_drift(spark: SparkSession, tables_dir: str, rules: D.DriftRules = D.RULES):
    """Counts, specs and test results of the profile-column comparison."""
    return compare(*sides(spark, tables_dir), PROFILE_NAMES, rules)


def drift_between(spark: SparkSession, reference_path: str, current_path: str,
                  columns: list[str] | None = None, rules: D.DriftRules = D.RULES,
                  leave_out: Collection[str] = ()) -> DataFrame:
    """Drift table of any two stored Parquet datasets.

    ``columns`` are compared when given; otherwise every number, text and boolean column
    that both datasets have and ``leave_out`` does not name.  A column typed differently on
    the two sides is an error.
    """
    ref, cur = spark.read.parquet(reference_path), spark.read.parquet(current_path)
    plain = (T.NumericType, T.StringType, T.BooleanType)
    names = columns or [f.name for f in ref.schema.fields
                        if f.name in cur.columns and f.name not in leave_out and isinstance(f.dataType, plain)]
    _, _, stats, numeric, categorical = compare(ref, cur, names, rules)
    return _no_segment(D.drift_table(stats, numeric, categorical))


def stored_dataset_drift(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Drift of the full client tables: historical borrowers against new applicants.

    Both tables are stored, then compared from where they lie.  The report, with the share of
    drifted columns and the alert on every row, is written as JSON and returned.
    """
    out = output or work_folder(spark, "stored_dataset_drift", tables_dir)
    assembly.write_client_table(assembly.build_client_table(spark, tables_dir), f"{out}/reference")
    assembly.write_client_table(assembly.application_records(spark, tables_dir), f"{out}/current")
    table = drift_between(spark, f"{out}/reference", f"{out}/current", leave_out=("client_id", "app_id", "target"))
    table = cut_lineage(table)
    share = table.agg(F.avg(F.col("drifted").cast("double")).alias("drift_share"))
    report = table.crossJoin(F.broadcast(share)).withColumn("alert", F.col("drift_share") >= ALERT_SHARE)
    write_json(report, f"{out}/report")
    return read_json(spark, f"{out}/report", report.schema)


def _no_segment(df: DataFrame) -> DataFrame:
    return df.drop(D.SEG)


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference and current rows tagged with their side, shared profile columns only."""
    return tagged_sides(spark, tables_dir)


def drift_test_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen test per shared column, from its type, distinct count and reference size."""
    _, _, stats, _, _ = profile_drift(spark, tables_dir)
    return stats.select("column_name", "column_type", F.col("n_distinct").cast("long"),
                        F.col("n_reference").cast("long"), "test", "cutoff")


def drift_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sample KS statistic and asymptotic p-value of every numeric shared column."""
    _, _, _, numeric, _ = profile_drift(spark, tables_dir)
    return numeric.select("column_name", F.col("ks").alias("statistic"),
                          F.col("ks_p_value").alias("p_value"),
                          (F.col("ks_p_value") <= D.RULES.p_cutoff).alias("drifted"))


def _categorical_group(stats: DataFrame) -> DataFrame:
    return stats.where((F.col("column_type") == "cat")
                       | (F.col("n_distinct") <= D.RULES.max_categories)).select(D.SEG, "column_name")


def drift_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square goodness of fit of current counts to reference shares."""
    _, _, stats, _, cat = profile_drift(spark, tables_dir)
    return (cat.join(_categorical_group(stats), [D.SEG, "column_name"], "left_semi")
            .select("column_name", F.col("chi_square").alias("statistic"), "dof",
                    F.col("chi_p_value").alias("p_value"),
                    (F.col("chi_p_value") < D.RULES.p_cutoff).alias("drifted")))


def drift_z_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-proportion z-test of every shared column with at most two distinct values."""
    _, _, stats, _, cat = profile_drift(spark, tables_dir)
    binary = stats.where(F.col("n_distinct") <= D.RULES.binary).select(D.SEG, "column_name")
    return (cat.join(binary, [D.SEG, "column_name"], "left_semi")
            .select("column_name", "z", F.col("z_p_value").alias("p_value"),
                    (F.col("z_p_value") < D.RULES.p_cutoff).alias("drifted")))


def drift_wasserstein(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised Wasserstein distance of numeric columns with more than five values."""
    _, _, stats, numeric, _ = profile_drift(spark, tables_dir)
    wide = stats.where((F.col("column_type") == "num")
                       & (F.col("n_distinct") > D.RULES.max_categories)).select(D.SEG, "column_name")
    return (numeric.join(wide, [D.SEG, "column_name"], "left_semi")
            .select("column_name", "wasserstein", F.col("wasserstein_distance").alias("distance"),
                    (F.col("wasserstein_distance") >= D.RULES.distance_cutoff).alias("drifted")))


def drift_jensen_shannon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jensen-Shannon distance of value shares of the categorical group of columns."""
    _, _, stats, _, cat = profile_drift(spark, tables_dir)
    return (cat.join(_categorical_group(stats), [D.SEG, "column_name"], "left_semi")
            .select("column_name", F.col("js_distance").alias("distance"),
                    (F.col("js_distance") >= D.RULES.distance_cutoff).alias("drifted")))


def drift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column drift report: type, chosen test, statistic, cut-off and verdict."""
    _, _, stats, numeric, cat = profile_drift(spark, tables_dir)
    return _no_segment(D.drift_table(stats, numeric, cat))


def dataset_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and share of drifted columns; the dataset drifts at a share of 0.5."""
    return _no_segment(D.dataset_drift(drift_table_with_segment(spark, tables_dir)))


def drift_table_with_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, stats, numeric, cat = profile_drift(spark, tables_dir)
    return D.drift_table(stats, numeric, cat)


def alert_of(dataset: DataFrame, threshold: float = ALERT_SHARE) -> DataFrame:
    """Alert row from the observed share of drifted columns."""
    return dataset.select(F.col("share").alias("drift_share"),
                          F.lit(float(threshold)).alias("threshold"),
                          F.coalesce(F.col("share") >= threshold, F.lit(False)).alias("alert")) \
        .withColumn("message", F.when(F.col("alert"), F.lit("ALERT")).otherwise(F.lit("OK")))


def drift_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALERT when at least 30% of the shared columns drifted, else OK."""
    return alert_of(dataset_drift(spark, tables_dir))


def drift_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram data of every shared column on both sides."""
    counts, specs, stats, _, _ = profile_drift(spark, tables_dir)
    return _no_segment(D.distributions(counts, stats, specs))


def scored_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with the Production probability as ``prediction``."""
    ens = production_model(spark, tables_dir)
    ref, cur = sides(spark, tables_dir)

    def add(df):
        return TR.score(df, ens, keep=["target"]).select(
            "target", F.col("probability").alias("prediction"))

    return add(ref), add(cur)


def target_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the default label and of the Production model's probability."""
    ref, cur = scored_sides(spark, tables_dir)
    specs = [D.ColumnSpec("target", "num", "int"), D.ColumnSpec("prediction", "num", "double")]
    counts = D.value_counts(D.long_values(ref, specs), D.long_values(cur, specs))
    stats, numeric, cat = D.drift_results(counts, specs)
    return D.drift_table(stats, numeric, cat).select("column_name", "test", "statistic",
                                                     "cutoff", "drifted")


def target_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association of the default label with each profile column on both sides.

    Categorical columns: Cramer's V of the value-by-label table (no continuity
    correction); numeric columns: Pearson correlation.
    """
    ref, cur = sides(spark, tables_dir)
    cur = cur.where(F.col("target").isNotNull())
    specs = D.specs_for(ref, PROFILE_NAMES)
    long = (_long_with_target(ref, specs, "reference")
            .unionByName(_long_with_target(cur, specs, "current")))
    numeric = (long.where(F.col("num").isNotNull())
               .groupBy("side", "column_name")
               .agg(F.corr("num", F.col("target").cast("double")).alias("value"))
               .select("side", "column_name", F.lit("pearson").alias("measure"),
                       F.when(~F.isnan("value"), F.col("value")).alias("value")))
    cells = (long.where(F.col("cat").isNotNull())
             .groupBy("side", "column_name", "cat", "target").agg(F.count(F.lit(1)).alias("o")))
    rows = cells.groupBy("side", "column_name", "cat").agg(F.sum("o").alias("row_tot"))
    cols = cells.groupBy("side", "column_name", "target").agg(F.sum("o").alias("col_tot"))
    sizes = cells.groupBy("side", "column_name").agg(
        F.sum("o").alias("n"), F.count_distinct("cat").alias("r"),
        F.count_distinct("target").alias("c"))
    ratio = (cells.join(rows, ["side", "column_name", "cat"])
             # one row per side, column and label value: a bounded table
             .join(F.broadcast(cols), ["side", "column_name", "target"])
             .groupBy("side", "column_name")
             .agg(F.sum(F.col("o") * F.col("o") / (F.col("row_tot") * F.col("col_tot")))
                  .alias("s")))
    chi = ratio.join(sizes, ["side", "column_name"]).select(
        "side", "column_name", (F.col("n") * (F.col("s") - 1)).alias("chi2"), "n",
        F.least("r", "c").alias("k"))
    v = F.when(F.col("k") > 1, F.sqrt(F.greatest(F.col("chi2"), F.lit(0.0))
                                      / (F.col("n") * (F.col("k") - 1))))
    categorical = chi.select("side", "column_name", F.lit("cramers_v").alias("measure"),
                             v.alias("value"))
    present = long.select("side", "column_name").distinct()
    all_pairs = F.broadcast(spark.createDataFrame(
        [(side, s.name, "pearson" if s.kind == "num" else "cramers_v")
         for side in ("reference", "current") for s in specs],
        "side string, column_name string, measure string"))
    found = numeric.unionByName(categorical).join(present, ["side", "column_name"], "left_semi")
    return all_pairs.join(found, ["side", "column_name", "measure"], "left").select(
        "side", "column_name", "measure", "value")


def _long_with_target(df: DataFrame, specs, side: str) -> DataFrame:
    entries = []
    for s in specs:
        c = F.col(s.name)
        num = c.cast("double") if s.kind == "num" else F.lit(None).cast("double")
        cat = c.cast("string") if s.kind == "cat" else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(s.name).alias("column_name"), num.alias("num"),
                                cat.alias("cat")))
    out = df.where(F.col("target").isNotNull()).select(
        F.lit(side).alias("side"), "target", F.explode(F.array(*entries)).alias("e"))
    out = out.select("side", "target", "e.column_name", "e.num", "e.cat")
    finite = F.col("num").isNotNull() & ~F.isnan("num") & \
        (F.abs(F.col("num")) != F.lit(float("inf")))
    return out.where(F.col("cat").isNotNull() | finite)


def drift_ks_approx(spark: SparkSession, tables_dir: str, n_quantiles: int = 1000,
                    accuracy: int = 10000) -> DataFrame:
    """Approximate KS statistic per numeric column from per-side quantile sketches.

    Each side of each column is summarised by ``n_quantiles`` quantiles of a mergeable
    sketch (partial aggregation, no distinct-value table); the empirical distribution
    functions are read off the quantiles at every quantile point of either side.  The
    error is about ``2 / n_quantiles`` plus twice the sketch's rank error.
    """
    ref, cur = sides(spark, tables_dir)
    specs = [s for s in D.specs_for(ref, PROFILE_NAMES) if s.kind == "num"]
    long = (D.long_values(ref, specs).withColumn("_ref", F.lit(True))
            .unionByName(D.long_values(cur, specs).withColumn("_ref", F.lit(False))))
    probs = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    sketch = long.groupBy("column_name", "_ref").agg(
        F.percentile_approx("num", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n"))
    per_col = sketch.groupBy("column_name").agg(
        F.first(F.when(F.col("_ref"), F.col("q")), ignorenulls=True).alias("qr"),
        F.first(F.when(~F.col("_ref"), F.col("q")), ignorenulls=True).alias("qc"),
        F.sum(F.when(F.col("_ref"), F.col("n"))).alias("n"),
        F.sum(F.when(~F.col("_ref"), F.col("n"))).alias("m"))
    nq = float(n_quantiles)
    points = F.array_union("qr", "qc")
    gaps = F.transform(points, lambda x: F.abs(
        F.size(F.filter("qr", lambda q: q <= x)) / nq - F.size(F.filter("qc", lambda q: q <= x)) / nq))
    stat = F.array_max(gaps)
    out = per_col.where(F.col("n").isNotNull() & F.col("m").isNotNull()).select(
        "column_name", stat.cast("double").alias("statistic"), "n", "m")
    lam = F.sqrt(F.col("n") * F.col("m") / (F.col("n") + F.col("m"))) * F.col("statistic")
    p = F.when(F.col("statistic") == 0, F.lit(1.0)).otherwise(ks_pvalue(lam))
    return out.select("column_name", "statistic", (p <= D.RULES.p_cutoff).alias("drifted"))


def first_numeric(df: DataFrame, limit: int = 30, exclude: tuple[str, ...] = ("client_id",)):
    """The first ``limit`` integer, decimal or floating columns, in table order."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                                   T.FloatType, T.DoubleType, T.DecimalType)):
            out.append(f.name)
        if len(out) == limit:
            break
    return out


def drift_self_check(spark: SparkSession, tables_dir: str, n_rows: int = 2000) -> DataFrame:
    """First half against second half of the first client rows in application order."""
    client = assembly.build_client_table(spark, tables_dir)
    cols = first_numeric(client)
    head = client.orderBy("applied_at", "client_id").limit(n_rows)
    # the head is bounded by n_rows, so one ordered window over it is bounded too
    w = Window.orderBy("applied_at", "client_id")
    ranked = head.select(*cols, F.row_number().over(w).alias("_rn"),
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    ref = ranked.where(F.col("_rn") <= F.floor(F.col("_n") / 2))
    cur = ranked.where(F.col("_rn") > F.floor(F.col("_n") / 2))
    specs = D.specs_for(client, cols)
    counts = D.value_counts(D.long_values(ref, specs), D.long_values(cur, specs))
    stats, numeric, cat = D.drift_results(counts, specs)
    return D.drift_table(stats, numeric, cat).select("column_name", "test", "statistic",
                                                     "cutoff", "drifted")


def drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar month of applications (UTC) against the historical borrowers."""
    ref, cur = sides(spark, tables_dir)
    names = shared_columns(ref, cur, PROFILE_NAMES)
    specs = D.specs_for(ref, names)
    month = F.date_format("submitted_at", "yyyy-MM")
    cur_long = D.long_values(cur, specs, month)
    ref_counts = (D.long_values(ref, specs).groupBy("column_name", "num", "cat")
                  .agg(F.count(F.lit(1)).alias("n")))
    # months are few (bounded by the calendar span of the current data)
    months = [r[0] for r in cur.select(month.alias("m")).distinct().collect()]
    ref_rows = ref_counts.select(F.explode(F.array(*[F.lit(m) for m in sorted(months)]))
                                 .alias(D.SEG), "column_name", "num", "cat", "n") \
        if months else ref_counts.select(F.lit("").alias(D.SEG), "column_name", "num", "cat", "n")
    cur_counts = cur_long.groupBy(D.SEG, "column_name", "num", "cat").agg(
        F.count(F.lit(1)).alias("n"))
    counts = (ref_rows.withColumn("_ref", F.lit(1)).unionByName(cur_counts.withColumn("_ref", F.lit(0)))
              .groupBy(D.SEG, "column_name", "num", "cat")
              .agg(F.sum(F.when(F.col("_ref") == 1, F.col("n")).otherwise(0)).cast("long").alias("n_ref"),
                   F.sum(F.when(F.col("_ref") == 0, F.col("n")).otherwise(0)).cast("long").alias("n_cur")))
    counts = cut_lineage(counts)
    stats, numeric, cat = D.drift_results(counts, specs)
    table = D.drift_table(stats, numeric, cat)
    share = D.dataset_drift(table).select(D.SEG, F.col("share").alias("month_share"))
    return table.join(share, D.SEG).select(F.col(D.SEG).alias("month"), "column_name", "test",
                                           "statistic", "drifted", "month_share")


def drift_by_segment(spark: SparkSession, tables_dir: str, segment: str = "contract_type") -> DataFrame:
    """Drift of applications against borrowers within each value of a segment column.

    Both sides are cut by the same column (contract type by default); the shared profile
    columns other than the segment are compared inside every segment present on both
    sides, with the same tests and cut-offs as the whole-population report.
    """
    ref, cur = sides(spark, tables_dir)
    names = [n for n in shared_columns(ref, cur, PROFILE_NAMES) if n != segment]
    specs = D.specs_for(ref, names)
    seg = F.col(segment).cast("string")
    ref = ref.where(seg.isNotNull())
    cur = cur.where(seg.isNotNull())
    both = ref.select(seg.alias("s")).distinct().join(cur.select(seg.alias("s")).distinct(), "s")
    kept = [r["s"] for r in both.collect()]
    counts = D.value_counts(D.long_values(ref.where(seg.isin(kept)), specs, seg),
                            D.long_values(cur.where(seg.isin(kept)), specs, seg))
    stats, numeric, cat = D.drift_results(counts, specs)
    table = D.drift_table(stats, numeric, cat)
    share = D.dataset_drift(table).select(D.SEG, F.col("share").alias("segment_share"))
    return table.join(share, D.SEG).select(F.col(D.SEG).alias("segment"), "column_name", "test",
                                           "statistic", "drifted", "segment_share")


def drift_monitoring_run(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Whole monitoring job: reports written as JSON and Parquet, alert decided and recorded."""
    out = output or work_folder(spark, "monitoring", tables_dir)
    counts, specs, stats, numeric, cat = profile_drift(spark, tables_dir)
    table = D.drift_table(stats, numeric, cat)
    table.drop(D.SEG).coalesce(1).write.mode("overwrite").json(f"{out}/drift_table")
    D.distributions(counts, stats, specs).drop(D.SEG).write.mode("overwrite").parquet(
        f"{out}/distributions")
    dataset = D.dataset_drift(spark.read.schema(
        "column_name string, column_type string, test string, statistic double, cutoff double, "
        "drifted boolean").json(f"{out}/drift_table").withColumn(D.SEG, F.lit("")))
    target = target_drift(spark, tables_dir)
    target.coalesce(1).write.mode("overwrite").json(f"{out}/target_drift")
    alert = alert_of(dataset)
    alert.coalesce(1).write.mode("overwrite").json(f"{out}/alert")
    target_row = target.where(F.col("column_name") == "target").select(
        F.col("drifted").alias("target_drifted"))
    summary = dataset.select("n_columns", "n_drifted", "share", "dataset_drift").first()
    trow = target_row.first()
    arow = alert.first()
    return spark.createDataFrame(
        [(summary["n_columns"], summary["n_drifted"], summary["share"], summary["dataset_drift"],
          bool(trow["target_drifted"]) if trow else False, arow["alert"], arow["message"])],
        "n_columns long, n_drifted long, share double, dataset_drift boolean, "
        "target_drifted boolean, alert boolean, message string")
