"""Feature preparation fitted on training rows: median and mode imputation, one-hot codes.

Fitting computes small statistics with distributed aggregations:

* exact medians per numeric column: a quantile sketch finds a narrow range that holds the
  median, and only the values in it are counted and ranked by distributed running totals; an
  approximate variant uses the sketch alone;
* modes per categorical column with ``min_by`` over value counts, ties to the smallest
  value in code-point order;
* vocabularies: the distinct fitted values per categorical column, sorted by code point.

The fitted state (one median and mode per column, the vocabularies and the output
feature names) is the model; it is held by the driver like any fitted model and saved
as one JSON document.  Applying it is a single projection: ``coalesce`` fills, the slot of
each category is looked up once per row in one constant array, and the indicator block is
put together from zeros, a one and zeros.  The cost per row grows linearly with the width
of the feature array.  The vocabularies have no size limit of their own: every row's dense
array is as wide as all of them together.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.operators.ordering import running_totals


def numeric_value(df: DataFrame, name: str) -> Column:
    """A numeric feature as a double; booleans read as 1 and 0."""
    return F.col(name).cast("double")


def _long_numeric(df: DataFrame, names: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(n).alias("column_name"), numeric_value(df, n).alias("v"))
               for n in names]
    out = df.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.v")
    return out.where(F.col("v").isNotNull() & ~F.isnan("v"))


def _brackets(df: DataFrame, names: list[str]) -> dict[str, tuple[int, int, float, float]]:
    """Per column: its number of values, how many lie below a narrow range around the median, and the range.

    The range comes from a quantile sketch and is checked by counting; where it misses the
    median it spans all values.
    """
    value = {n: F.nanvl(numeric_value(df, n), F.lit(None).cast("double")) for n in names}
    guess = df.agg(*[F.percentile_approx(value[n], [0.49, 0.51], 1000).alias(f"g{i}") for i, n in enumerate(names)]).first()
    ranges = [g or [None, None] for g in guess]
    counts = df.agg(*[c for i, (n, (lo, hi)) in enumerate(zip(names, ranges)) for c in (
        F.count(value[n]).alias(f"m{i}"), F.count_if(value[n] < lo).alias(f"b{i}"), F.count_if(value[n] <= hi).alias(f"u{i}"))]).first()
    found = {}
    for i, (n, (lo, hi)) in enumerate(zip(names, ranges)):
        m, below, up_to = counts[3 * i:3 * i + 3]
        if m:
            inside = below < (m + 1) // 2 and m // 2 + 1 <= up_to
            found[n] = (m, below, lo, hi) if inside else (m, 0, -math.inf, math.inf)
    return found


def exact_medians(df: DataFrame, names: list[str]) -> dict[str, float | None]:
    """Median of the non-null values of each column; an even count averages the middle two.

    Only values near the median are ranked.
    """
    known = _brackets(df, names) if names else {}
    if not known:
        return {n: None for n in names}
    entries = [F.struct(F.lit(n).alias("column_name"), numeric_value(df, n).alias("v"), F.lit(m).cast("long").alias("m"),
                        F.lit(below).cast("long").alias("below"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
               for n, (m, below, lo, hi) in known.items()]
    near = F.filter(F.array(*entries), lambda e: ~F.isnan(e["v"]) & e["v"].between(e["lo"], e["hi"]))
    counts = (df.select(F.explode(near).alias("e")).groupBy("e.column_name", "e.v", "e.m", "e.below")
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = running_totals(counts, ["column_name"], ["v"], ["n"])
    lo_rank = F.floor((F.col("m") + 1) / 2)
    hi_rank = F.floor(F.col("m") / 2) + 1
    end = F.col("below") + F.col("cum_n")
    start = end - F.col("n")
    hits = ranked.select(
        "column_name",
        F.when((start < lo_rank) & (end >= lo_rank), F.col("v")).alias("lo"),
        F.when((start < hi_rank) & (end >= hi_rank), F.col("v")).alias("hi"))
    rows = hits.groupBy("column_name").agg(F.max("lo").alias("lo"), F.max("hi").alias("hi")).collect()
    found = {r["column_name"]: (r["lo"] + r["hi"]) / 2.0 for r in rows}
    return {n: found.get(n) for n in names}


def approx_medians(df: DataFrame, names: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate medians from a quantile sketch: one row per column (column_name, median)."""
    long = _long_numeric(df, names)
    return long.groupBy("column_name").agg(
        F.percentile_approx("v", 0.5, accuracy).alias("median"))


def modes(df: DataFrame, names: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; ties go to the smallest (code point)."""
    if not names:
        return {}
    entries = [F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("v"))
               for n in names]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.v") \
        .where(F.col("v").isNotNull())
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("mode")).collect()
    found = {r["column_name"]: r["mode"] for r in best}
    return {n: found.get(n) for n in names}


def vocabularies(df: DataFrame, names: list[str], fills: dict[str, str | None]) -> dict[str, list[str]]:
    """Distinct filled values per column in code-point order (Spark orders strings by bytes)."""
    if not names:
        return {}
    entries = [F.struct(F.lit(n).alias("column_name"),
                        F.coalesce(F.col(n).cast("string"), F.lit(fills.get(n))).alias("v"))
               for n in names]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.v") \
        .where(F.col("v").isNotNull()).distinct()
    rows = long.groupBy("column_name").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect()
    found = {r["column_name"]: list(r["vs"]) for r in rows}
    return {n: found.get(n, []) for n in names}


@dataclass
class Preprocessor:
    """Fitted imputation and one-hot state, with the output feature names."""

    numeric: list[str] = field(default_factory=list)
    medians: list[float] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)
    modes: list[str | None] = field(default_factory=list)
    vocab: list[list[str]] = field(default_factory=list)

    @property
    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.numeric]
        for c, vs in zip(self.categorical, self.vocab):
            names += [f"cat__{c}_{v}" for v in vs]
        return names

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(v) for v in self.vocab)

    def filled_numeric(self) -> list[Column]:
        return [F.coalesce(F.col(c).cast("double"), F.lit(m)).alias(c)
                for c, m in zip(self.numeric, self.medians)]

    def filled_categorical(self) -> list[Column]:
        return [F.coalesce(F.col(c).cast("string"), F.lit(m)).alias(c)
                for c, m in zip(self.categorical, self.modes)]

    def indicators(self, column: str) -> Column:
        """One-hot block of a categorical column (all zeros for an unseen value)."""
        i = self.categorical.index(column)
        vs = self.vocab[i]
        if not vs:
            return F.array().cast("array<double>")
        # folded into one constant when the query is planned
        values = F.from_json(F.lit(json.dumps(vs)), "array<string>")
        slot = F.array_position(values, F.coalesce(F.col(column).cast("string"), F.lit(self.modes[i])))

        def block(at: Column) -> Column:
            at = at.cast("int")
            return F.when(at > 0, F.concat(F.array_repeat(F.lit(0.0), at - 1), F.array(F.lit(1.0)),
                                           F.array_repeat(F.lit(0.0), len(vs) - at))) \
                .otherwise(F.array_repeat(F.lit(0.0), len(vs)))

        # binding the slot to a variable looks it up once, not once for each use
        return F.element_at(F.transform(F.array(slot), block), 1)

    def features(self) -> Column:
        """The dense feature array: filled numerics, then every indicator block."""
        num = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(m))
                        for c, m in zip(self.numeric, self.medians)]) if self.numeric \
            else F.array().cast("array<double>")
        blocks = [self.indicators(c) for c in self.categorical]
        return F.concat(num, *blocks) if blocks else num

    def to_json(self) -> str:
        d = asdict(self)
        d["feature_names"] = self.feature_names
        return json.dumps(d)

    @classmethod
    def from_json(cls, text: str) -> "Preprocessor":
        d = json.loads(text)
        d.pop("feature_names", None)
        return cls(**d)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state, feature names included, as one JSON document."""
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1) \
            .write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        return cls.from_json(spark.read.schema("state string").json(path).first()["state"])


def fit_preprocessor(train: DataFrame, numeric: list[str], categorical: list[str],
                     approximate: bool = False) -> Preprocessor:
    """Fit medians, modes and vocabularies on ``train``; all-null numerics are dropped."""
    if approximate:
        med = {r["column_name"]: r["median"] for r in approx_medians(train, numeric).collect()}
    else:
        med = exact_medians(train, numeric)
    kept = [c for c in numeric if med.get(c) is not None]
    mo = modes(train, categorical)
    vocab = vocabularies(train, categorical, mo)
    return Preprocessor(kept, [float(med[c]) for c in kept], list(categorical),
                        [mo[c] for c in categorical], [vocab[c] for c in categorical])


def split_columns(df: DataFrame, exclude: tuple[str, ...]) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature columns by type: strings categorical, the rest
    numeric (booleans as 1 and 0); timestamps, dates and nested types are left out."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            categorical.append(f.name)
        elif isinstance(f.dataType, (T.NumericType, T.BooleanType)):
            numeric.append(f.name)
    return numeric, categorical
