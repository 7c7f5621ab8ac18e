"""Training jobs: fit, search, tune, evaluate, publish and apply boosted-tree models.

The training rows (client table -> stratified split -> features fitted on train) are
checkpointed once per job: every boosting iteration and every cross-validation fit reads
them again, and the checkpoint keeps those reads from recomputing the assembly.

A trained version - fitted preprocessor, trees, decision threshold and reports - is one folder of a model store (:mod:`riskflow.sources.model_store`).  It serves a
stage from the moment it is complete, and the scoring and explanation jobs load it by that
stage.  Each folder of source tables has a store of its own.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import drift as D
from riskflow.operators import features as FE
from riskflow.operators import metrics as M
from riskflow.operators import splits as SP
from riskflow.operators import training as TG
from riskflow.operators import trees as TR
from riskflow.operators.boosting import Tree
from riskflow.plans import assembly, preparation
from riskflow.plans.scoring import importance
from riskflow.session import cut_lineage, work_folder
from riskflow.sources import files, model_store
from riskflow.sources.tables import table_path

FOLDS = 3
STAGE = "Staging"
SOURCES = ("borrowers", "txns", "loan_products")


def training_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, FE.Preprocessor]:
    """Checkpointed rows ``(client_id, split, fold, target, sample_weight, features)``."""
    rows, prep = preparation.feature_splits(assembly.build_client_table(spark, tables_dir), FOLDS)
    return cut_lineage(rows.select("client_id", "split", "fold", "target", "sample_weight",
                                   "features")), prep


def _scored(rows: DataFrame, model) -> DataFrame:
    return TG.predict(model, rows, ["client_id", "split", "target"])


def gbt_fit(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Weighted 100-tree boosted model on the train split; class-1 probability per client."""
    rows, _ = training_rows(spark, tables_dir)
    train = TG.as_training_rows(rows.where(F.col("split") == "train"))
    model = TG.fit_gbt(train, TG.GbtParams(100, 0.1, 3))
    TG.save_model(model, f"{output or work_folder(spark, 'gbt_fit', tables_dir)}/model")
    return _scored(rows, model).select("client_id", "split", "probability")


def _search(rows: DataFrame, prep: FE.Preprocessor, work: str, grid: dict = TG.GRID):
    train = rows.where(F.col("split") == "train")
    return TG.search_and_refit(train.select("client_id", "target", "sample_weight", "features"),
                               train.select("client_id", "fold"), prep.feature_names, work, grid)


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold cross-validated AUC of the eight candidate settings; the best is refitted."""
    rows, prep = training_rows(spark, tables_dir)
    work = work_folder(spark, "grid_search", tables_dir)
    table, refit = _search(rows, prep, work)
    TG.save_model(refit, f"{work}/refit")
    return spark.createDataFrame(
        [(t["n_trees"], t["learning_rate"], t["max_depth"], t["mean_auc"], t["chosen"])
         for t in table],
        "n_trees int, learning_rate double, max_depth int, mean_auc double, chosen boolean")


def store_of(spark: SparkSession, tables_dir: str) -> str:
    """The store of the models trained on the tables at ``tables_dir``."""
    return work_folder(spark, "trained_models", tables_dir)


def _evaluate(scored: DataFrame, threshold: float) -> tuple[float | None, float | None]:
    ys = scored.select(F.col("target").alias("y"), F.col("probability").alias("s"))
    auc = M.roc_auc(ys).first()["auc"]
    score = M.confusion_counts(ys, threshold).select(M.business_score_expr().alias("b")).first()["b"]
    return auc, score


RUN = ("n_trees int, learning_rate double, max_depth int, valid_auc double, "
       "optimal_threshold double, business_cost_score double, holdout_auc double, "
       "business_cost_holdout double, test_auc double, business_cost_test double")


def train_version(spark: SparkSession, tables_dir: str, store: str, grid: dict = TG.GRID) -> tuple[str, dict]:
    """Search, refit, tune the cost threshold on valid, evaluate, and write a new version.

    Returns the version's name and what :func:`model_store.publish` lists for it; no stage
    serves it yet.  Its folder also holds ``preprocessor``, ``model``, and as JSON
    ``classification_report`` and ``importance`` (both on valid), ``run`` (parameters and
    metrics) and ``grid``.
    """
    out, version = model_store.new_folder(store), f"trained-{uuid.uuid4().hex[:8]}"
    sources = files.state_of(spark, [table_path(tables_dir, name) for name in SOURCES])
    rows, prep = training_rows(spark, tables_dir)
    table, model = _search(rows, prep, f"{out}/search", grid)
    chosen = next(t for t in table if t["chosen"])
    params = TG.GbtParams(chosen["n_trees"], chosen["learning_rate"], chosen["max_depth"])
    scored = cut_lineage(_scored(rows, model))
    valid = scored.where(F.col("split") == "valid")
    ys = valid.select(F.col("target").alias("y"), F.col("probability").alias("s"))
    idx, threshold, best = M.optimal_threshold_values(M.threshold_sweep(ys))
    valid_auc = M.roc_auc(ys).first()["auc"]
    holdout_auc, holdout_cost = _evaluate(scored.where(F.col("split").isin("valid", "test")),
                                          threshold)
    test_auc, test_cost = _evaluate(scored.where(F.col("split") == "test"), threshold)
    prep.save(spark, f"{out}/preprocessor")
    TG.save_model(model, f"{out}/model")
    ens = TG.to_ensemble(spark, f"{out}/model", prep.feature_names, version, float(threshold))
    model_store.write_ensemble(spark, ens, out)
    M.classification_report(M.confusion_counts(ys, threshold)).coalesce(1) \
        .write.json(f"{out}/classification_report")
    valid_rows = rows.where(F.col("split") == "valid")
    importance(valid_rows, ens, F.col("features")).coalesce(1) \
        .write.json(f"{out}/importance")
    metrics = (params.n_trees, params.learning_rate, params.max_depth, valid_auc,
               float(threshold), best, holdout_auc, holdout_cost, test_auc, test_cost)
    spark.createDataFrame([metrics], RUN).coalesce(1).write.json(f"{out}/run")
    spark.createDataFrame([(json.dumps(table),)], "grid string").coalesce(1).write.json(f"{out}/grid")
    return version, {"folder": out, "sources": sources}


def train_and_evaluate(spark: SparkSession, tables_dir: str, store: str | None = None,
                       stage: str = STAGE, grid: dict = TG.GRID) -> DataFrame:
    """Train a new version and let ``stage`` serve it; returns its parameters and metrics."""
    store = store or store_of(spark, tables_dir)
    version, entry = train_version(spark, tables_dir, store, grid)
    model_store.publish(spark, store, {version: entry}, {stage: version})
    return spark.read.schema(RUN).json(f"{entry['folder']}/run")


@dataclass
class Trained:
    """A trained version, loaded from its store."""

    prep: FE.Preprocessor
    model: list[Tree]
    trees: TR.TreeEnsemble

    def decide(self, clients: DataFrame, keep: list[str]) -> DataFrame:
        """Preprocess rows with the client table's columns, score them and decide."""
        rows = clients.select(*keep, self.prep.features().alias("features"))
        threshold = F.lit(self.trees.decision_threshold)
        return TG.predict(self.model, rows, keep).select(
            *keep, "probability", threshold.alias("threshold"),
            (F.col("probability") >= threshold).cast("int").alias("decision"))


def load_trained(spark: SparkSession, store: str, version: str) -> Trained:
    """Preprocessor, model and threshold of one version."""
    folder = model_store.folder_of(spark, store, version)
    return Trained(FE.Preprocessor.load(spark, f"{folder}/preprocessor"), TG.load_model(f"{folder}/model"),
                   model_store.load_version(spark, store, version))


def current_model(spark: SparkSession, tables_dir: str, stage: str = STAGE) -> Trained:
    """The version that ``stage`` serves; trained first when there is none for these tables.

    A version counts for the tables as they were when it was trained: after any change to
    their files a new one is trained.
    """
    store = store_of(spark, tables_dir)
    listed = model_store.contents(spark, store)
    entry = listed["versions"].get(listed["stages"].get(stage), {})
    if entry.get("sources") != files.state_of(spark, [table_path(tables_dir, name) for name in SOURCES]):
        train_and_evaluate(spark, tables_dir, store, stage)
    return load_trained(spark, store, model_store.version_at(spark, store, stage))


def trained_shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean |Tree SHAP| of the trained model over every valid row, top 20 features."""
    trained = current_model(spark, tables_dir)
    client = assembly.build_client_table(spark, tables_dir)
    split, _ = SP.stratified_split(client.where(F.col("target").isNotNull()).select("client_id", "target"))
    valid = client.join(split.where(F.col("split") == "valid").select("client_id"), "client_id", "left_semi")
    rows = valid.select("client_id", trained.prep.features().alias("features"))
    return importance(rows, trained.trees, F.col("features"))


def score_raw_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the trained model to raw client-table rows: preprocess, score, decide."""
    return current_model(spark, tables_dir).decide(assembly.build_client_table(spark, tables_dir), ["client_id"])


def split_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the valid feature split against the test feature split, per feature.

    Features are addressed by position internally: one-hot names may differ only in
    letter case, which Spark's column resolution does not distinguish.
    """
    rows, prep = training_rows(spark, tables_dir)
    names = prep.feature_names
    cols = [F.col("features")[i].alias(f"f{i}") for i in range(len(names))]
    valid = rows.where(F.col("split") == "valid").select(*cols)
    test = rows.where(F.col("split") == "test").select(*cols)
    specs = [D.ColumnSpec(f"f{i}", "num", "double") for i in range(len(names))]
    counts = D.value_counts(D.long_values(valid, specs), D.long_values(test, specs))
    stats, numeric, cat = D.drift_results(counts, specs)
    label = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(f"f{i}"), F.lit(n))])
    table = D.drift_table(stats, numeric, cat).drop(D.SEG)
    return table.withColumn("column_name", label[F.col("column_name")])


def full_retraining_run(spark: SparkSession, tables_dir: str, output: str | None = None,
                        grid: dict = TG.GRID) -> DataFrame:
    """End to end: assemble, prepare, search, tune, evaluate and publish a new version.

    The new version serves stage ``Staging`` of the store ``registry``, next to the client
    table and the feature splits.
    """
    out = output or work_folder(spark, "retraining", tables_dir)
    client_path, store = f"{out}/client_table", f"{out}/registry"
    assembly.write_client_table(assembly.build_client_table(spark, tables_dir), client_path)
    checks = assembly.dataset_checks_of(spark.read.parquet(client_path))
    assembly.require_checks(checks)
    rows, prep = preparation.feature_splits(spark.read.parquet(client_path))
    preparation.write_feature_splits(rows, prep, f"{out}/feature_splits")
    run = train_and_evaluate(spark, tables_dir, store, STAGE, grid).first()
    return spark.createDataFrame(
        [(model_store.version_at(spark, store, STAGE), STAGE, run["n_trees"], run["learning_rate"], run["max_depth"],
          len(prep.feature_names), run["valid_auc"], run["optimal_threshold"],
          run["business_cost_score"], run["holdout_auc"], run["business_cost_holdout"], out)],
        "model_version string, stage string, n_trees int, learning_rate double, "
        "max_depth int, n_features int, valid_auc double, optimal_threshold double, "
        "business_cost_score double, holdout_auc double, business_cost_holdout double, "
        "output string")
