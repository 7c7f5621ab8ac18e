"""Reviews of the Production model's decisions on applications.

* whether groups of applicants are treated alike,
* what a refused applicant would have to change,
* which default rate stands behind a probability, and what a decision is expected to cost.
"""

from __future__ import annotations

import math

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.operators import trees as TR
from riskflow.operators.metrics import FN_COST, FP_COST
from riskflow.plans.scoring import production_model
from riskflow.session import cut_lineage
from riskflow.sources.tables import read_distinct


def treatment_by_group(decided: DataFrame, groups: dict[str, F.Column]) -> DataFrame:
    """Grant rates and wrong decisions per attribute and group.

    ``decided`` has ``decision`` (1 = refused) and ``target`` (null while unknown); ``groups``
    maps an attribute to the text that names a row's group.  Nulls form a group of their own.
    """
    member = F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("group_value"))
                                 for name, value in groups.items()]))
    granted = (F.col("decision") == 0).cast("double")
    rates = (decided.select(member.alias("g"), "decision", "target").groupBy("g.attribute", "g.group_value")
             .agg(F.count(F.lit(1)).alias("n_applications"), F.avg(granted).alias("grant_rate"),
                  F.count("target").alias("n_known"),
                  F.avg(F.when(F.col("target") == 0, 1 - granted)).alias("wrongly_refused"),
                  F.avg(F.when(F.col("target") == 1, granted)).alias("wrongly_granted")))
    # one row per group by now
    best = F.max("grant_rate").over(Window.partitionBy("attribute"))
    return rates.select("attribute", "group_value", "n_applications", "grant_rate",
                        F.try_divide("grant_rate", best).alias("grant_ratio"),
                        "n_known", "wrongly_refused", "wrongly_granted")


def group_treatment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment of applicants by gender, family status and age in steps of ten years."""
    apps = read_distinct(spark, tables_dir, "applications")
    decided = TR.score(apps, production_model(spark, tables_dir), keep=["gender", "family_status", "age_years", "target"])
    decade = (F.floor(F.col("age_years") / 10) * 10).cast("string")
    return treatment_by_group(decided, {"gender": F.col("gender"), "family_status": F.col("family_status"), "age": decade})


def turning_points(ens: TR.TreeEnsemble, kinds: dict[str, T.DataType]) -> list[tuple[str, float, float]]:
    """Per split ``(feature, last value going left, first value going right)``.

    A model's output only changes there, so the nearest value with another output is always
    one of these.  Both are values that the feature's column can hold.
    """
    found = set()
    for tree in ens.trees.values():
        for node in tree.values():
            split = node.split_value
            if node.feature not in kinds or split is None or not math.isfinite(split):
                continue
            kind = kinds[node.feature]
            if isinstance(kind, T.BooleanType):
                found.add((node.feature, 0.0, 1.0))
            elif isinstance(kind, T.IntegralType):
                found.add((node.feature, float(math.floor(split)), float(math.floor(split) + 1)))
            else:
                found.add((node.feature, float(split), math.nextafter(split, math.inf)))
    return sorted(found)


def smallest_changes(apps: DataFrame, ens: TR.TreeEnsemble, key: str) -> DataFrame:
    """Per refused row and feature, the nearest value that alone turns the refusal into a grant.

    Returns ``key``, ``feature``, ``present_value``, ``needed_value`` (of two equally near ones
    the lower) and ``new_probability``.  A feature has a row only when its present value is
    finite and such a value exists.

    Every refused row is scored once per turning point of the model, in one projection; only
    granted alternatives are shuffled, after partial aggregation.
    """
    names = [n for n in ens.feature_names if n in apps.columns]
    kinds = {n: apps.schema[n].dataType for n in names}
    # at most one row per split of the model
    points = apps.sparkSession.createDataFrame(turning_points(ens, kinds), "feature string, low double, high double")
    refused = TR.score(apps, ens, keep=[key, *names]).where(F.col("decision") == 1)
    values = refused.select(F.col(key).alias("_key"), *[F.col(n).cast("double").alias(n) for n in names])
    present = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("present")) for n in names]))
    each = values.withColumn("_now", present).select("*", F.col("_now.feature").alias("_feature"),
                                                     F.col("_now.present").alias("_present"))
    finite = F.col("_present").isNotNull() & ~F.isnan("_present") & (F.abs("_present") < F.lit(math.inf))
    points = points.select(F.col("feature").alias("_feature"), "low", "high")
    needed = F.when(F.col("low") < F.col("_present"), F.col("low")).otherwise(F.col("high"))
    tried = (each.where(finite).join(F.broadcast(points), "_feature").withColumn("_needed", needed)
             .select("_key", "_feature", "_present", "_needed",
                     *[F.when(F.col("_feature") == n, F.col("_needed")).otherwise(F.col(n)).alias(n) for n in names]))
    granted = TR.score(tried, ens, keep=["_key", "_feature", "_present", "_needed"]).where(F.col("decision") == 0)
    nearest = F.min_by(F.struct("_needed", "probability"),
                       F.struct(F.abs(F.col("_needed") - F.col("_present")), "_needed"))
    return (granted.groupBy("_key", "_feature").agg(F.first("_present").alias("present_value"), nearest.alias("best"))
            .select(F.col("_key").alias(key), F.col("_feature").alias("feature"), "present_value",
                    F.col("best._needed").alias("needed_value"), F.col("best.probability").alias("new_probability")))


def refusal_recourse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each refused applicant would have to change, feature by feature."""
    return smallest_changes(read_distinct(spark, tables_dir, "applications"), production_model(spark, tables_dir), "app_id")


def observed_rates(scored: DataFrame, digits: int = 9) -> DataFrame:
    """Add ``default_rate``: the rate observed at a row's ``probability``, never falling as it rises.

    The rates are the least-squares rising fit to the rows with a known ``target``, on
    probabilities rounded to ``digits``; straight lines join neighbouring known probabilities.
    Null when no target is known.
    """
    rounded = scored.withColumn("_p", F.round("probability", digits))
    known = cut_lineage(rounded.where(F.col("target").isNotNull()).groupBy("_p")
                        .agg(F.avg("target").alias("rate"), F.count(F.lit(1)).cast("double").alias("n")))
    if known.isEmpty():
        return scored.withColumn("default_rate", F.lit(None).cast("double"))
    fit = IsotonicRegression(featuresCol="_p", labelCol="rate", weightCol="n", predictionCol="default_rate").fit(known)
    return fit.transform(rounded).drop("_p")


def calibrated_default_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed default rate behind each application's probability, and its decision's expected cost."""
    apps = read_distinct(spark, tables_dir, "applications")
    scored = TR.score(apps, production_model(spark, tables_dir), keep=["app_id", "target"])
    cost = F.when(F.col("decision") == 0, FN_COST * F.col("default_rate")).otherwise(FP_COST * (1 - F.col("default_rate")))
    return observed_rates(scored).select("app_id", "probability", "decision", "default_rate", cost.alias("expected_cost"))
