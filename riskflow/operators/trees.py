"""Boosted-tree ensembles stored as node tables, scored as Spark expressions.

A model version is a list of binary trees, one row per node: ``(tree_id, node_id,
feature, split_value, missing_left, left_id, right_id, leaf_value, cover)``.  A row goes
left when its feature value is ``<= split_value``, and also when the value is null and
``missing_left`` is set.  The raw output is ``base_score`` plus the leaf reached in every
tree; the probability of default is its logistic transform.

Incomplete node rows are read with fixed rules, so a damaged table never stops scoring:
a missing child id falls back to the heap position (children of node i are 2i+1 and
2i+2); a child absent from the tree, or a leaf without a value, contributes 0; a null
``missing_left`` sends nulls right; a missing split value sends every non-null value
right; and a split on an unknown feature sends every row the way a null would go.

Scoring compiles each tree into nested ``CASE WHEN`` expressions.  The whole ensemble
becomes one JVM-side column expression, compiled in methods small enough for the JVM:
no Python worker and no join against the node table on the scoring path, so scoring a
billion rows costs one projection.  The node table itself is a bounded model artefact
(its size is checked when it is loaded), like any fitted model held by the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_MODEL_NODES = 1_000_000


@dataclass
class Node:
    node_id: int
    feature: str | None
    split_value: float | None
    missing_left: bool
    left_id: int | None
    right_id: int | None
    leaf_value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.leaf_value is not None and self.left_id is None and self.right_id is None


def child(tree: dict[int, "Node"], node: Node, left: bool) -> int | None:
    """Id of a node's child on one side, or None when that child is not in the tree."""
    cid = node.left_id if left else node.right_id
    if cid is None and node.leaf_value is None:
        cid = 2 * node.node_id + (1 if left else 2)
    return cid if cid is not None and cid in tree else None


def is_leaf(tree: dict[int, "Node"], node: Node) -> bool:
    """A node with no child in the tree."""
    return node.is_leaf or (child(tree, node, True) is None and child(tree, node, False) is None)


def leaf_value(node: Node) -> float:
    return 0.0 if node.leaf_value is None else float(node.leaf_value)


@dataclass
class TreeEnsemble:
    """One model version: base score, feature order, trees and saved threshold."""

    version: str
    base_score: float
    feature_names: list[str]
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)
    threshold: float | None = None
    stage: str | None = None

    @property
    def decision_threshold(self) -> float:
        """The saved threshold, or 0.5 when none was saved."""
        return 0.5 if self.threshold is None else float(self.threshold)

    @property
    def n_leaves(self) -> int:
        return sum(1 for t in self.trees.values() for n in t.values() if n.leaf_value is not None)

    def used_features(self) -> set[str]:
        return {n.feature for t in self.trees.values() for n in t.values()
                if not is_leaf(t, n) and n.feature in self.feature_names}


def _node_from_row(r) -> Node:
    return Node(int(r["node_id"]), r["feature"], r["split_value"], r["missing_left"] is True,
                r["left_id"], r["right_id"], r["leaf_value"], float(r["cover"]))


def load_ensembles(models: DataFrame, nodes: DataFrame,
                   versions: list[str] | None = None) -> list[TreeEnsemble]:
    """Load model versions from the registry and node tables.

    Copies of a node row (equal version, tree and node ids) count once.  Raises when the
    node table is larger than :data:`MAX_MODEL_NODES`, since the trees are held by the
    driver and compiled into the scoring expression.
    """
    mrows = models.collect() if versions is None else \
        models.where(F.col("model_version").isin(versions)).collect()
    wanted = [r["model_version"] for r in mrows]
    rows = nodes.where(F.col("model_version").isin(wanted)).limit(MAX_MODEL_NODES + 1).collect()
    if len(rows) > MAX_MODEL_NODES:
        raise ValueError(f"model node table too large to compile (over {MAX_MODEL_NODES} rows)")
    by_version: dict[str, dict[int, dict[int, Node]]] = {v: {} for v in wanted}
    for r in rows:
        # copies of a node row are equal, so keeping the last one is enough
        by_version[r["model_version"]].setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = \
            _node_from_row(r)
    out = []
    for r in mrows:
        out.append(TreeEnsemble(r["model_version"], float(r["base_score"]),
                                list(r["feature_names"]), by_version[r["model_version"]],
                                r["threshold"], r["stage"]))
    return out


def load_stage(models: DataFrame, nodes: DataFrame, stage: str = "Production") -> TreeEnsemble:
    """The single model version registered at ``stage``."""
    rows = models.where(F.col("stage") == stage).select("model_version").collect()
    if len(rows) != 1:
        raise ValueError(f"expected one model at stage {stage}, found {len(rows)}")
    return load_ensembles(models, nodes, [rows[0]["model_version"]])[0]


def feature_value(c: Column) -> Column:
    """A feature as the trees see it: a double, booleans as 1 and 0."""
    return c.cast("double")


def double_literal(x: float) -> str:
    """A SQL double literal that parses back to exactly ``x``."""
    return repr(float(x)).replace("e", "E") + "D"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _tree_sql(tree: dict[int, Node], node_id: int | None, value_of, known: set[str],
              seen: frozenset = frozenset()) -> str:
    if node_id is None or node_id in seen:
        return "0.0D"
    seen = seen | {node_id}
    node = tree[node_id]
    if is_leaf(tree, node):
        return double_literal(leaf_value(node))
    left, right = child(tree, node, True), child(tree, node, False)
    if node.feature not in known:
        # an unknown feature is null for every row
        return _tree_sql(tree, left if node.missing_left else right, value_of, known, seen)
    x = value_of(node.feature)
    split = "CAST(NULL AS DOUBLE)" if node.split_value is None else double_literal(node.split_value)
    go_left = f"{x} <= {split}"
    if node.missing_left:
        go_left = f"({x} IS NULL OR {go_left})"
    return (f"CASE WHEN {go_left} THEN {_tree_sql(tree, left, value_of, known, seen)} "
            f"ELSE {_tree_sql(tree, right, value_of, known, seen)} END")


def raw_output_sql(ens: TreeEnsemble, value_of) -> str:
    """``base_score + sum of reached leaves`` as SQL text.

    ``value_of(name)`` returns the SQL text of feature ``name`` as a double.  The text is
    parsed once by Spark, which keeps building a large ensemble cheap.
    """
    parts = [double_literal(ens.base_score)]
    known = set(ens.feature_names)
    parts += [_tree_sql(ens.trees[tid], 0 if 0 in ens.trees[tid] else None, value_of, known)
              for tid in sorted(ens.trees)]
    return " + ".join(f"({p})" for p in parts)


def raw_output_expr(ens: TreeEnsemble, value_of) -> Column:
    """``base_score + sum of reached leaves`` as one column expression."""
    return F.expr(raw_output_sql(ens, value_of))


def columns_by_name():
    """Feature lookup for frames holding one column per feature (booleans as 1 and 0)."""
    return lambda name: f"CAST({quoted(name)} AS DOUBLE)"


def vector_by_position(ens: TreeEnsemble, vector_col: str = "features"):
    """Feature lookup for frames holding the features as an array in model order."""
    index = {n: i for i, n in enumerate(ens.feature_names)}
    return lambda name: f"try_element_at({quoted(vector_col)}, {index[name] + 1})"


def probability_expr(raw: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-raw))


# the largest method, in bytes, that the JVM turns into machine code
COMPILED_METHOD_BYTES = 8000


def compile_in_small_methods(spark: SparkSession) -> None:
    """Let Spark split generated code that the JVM would only interpret.

    Whole-stage code generation puts an ensemble into one method, far above the size up to
    which the JVM compiles methods.  Below this limit Spark generates the projection alone,
    as many small methods.  A limit that the session sets itself stays.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(COMPILED_METHOD_BYTES))


def score(df: DataFrame, ens: TreeEnsemble, value_of=None, keep: list[str] | None = None,
          threshold: float | None = None) -> DataFrame:
    """Add ``raw``, ``probability``, ``threshold`` and ``decision`` (1 = refuse) columns."""
    value_of = value_of or columns_by_name()
    compile_in_small_methods(df.sparkSession)
    t = ens.decision_threshold if threshold is None else float(threshold)
    raw = raw_output_expr(ens, value_of)
    cols = keep if keep is not None else df.columns
    out = df.select(*cols, raw.alias("raw"))
    return out.select(*cols, "raw", probability_expr(F.col("raw")).alias("probability"),
                      F.lit(t).alias("threshold")) \
        .withColumn("decision", (F.col("probability") >= F.col("threshold")).cast("int"))


# ---------------------------------------------------------------------------
# Array form of the trees, for vectorised evaluation inside tasks (Shapley values)
# ---------------------------------------------------------------------------

@dataclass
class LeafPath:
    """A leaf and the conditions on its path, grouped by feature."""

    value: float
    features: list[int]                 # distinct feature indices on the path
    conds: list[list[tuple[float, bool, bool]]]   # per feature: (split, missing_left, went_left)
    ratios: list[float]                 # per feature: product of child cover / node cover


def leaf_paths(ens: TreeEnsemble) -> list[list[LeafPath]]:
    """Per tree, every leaf with its path conditions and cover ratios."""
    index = {n: i for i, n in enumerate(ens.feature_names)}
    out = []
    for tid in sorted(ens.trees):
        tree = ens.trees[tid]
        leaves: list[LeafPath] = []

        def walk(nid, conds, ratios, seen=frozenset()):
            if nid is None or nid in seen:
                return
            seen = seen | {nid}
            node = tree[nid]
            if is_leaf(tree, node):
                feats = list(conds.keys())
                leaves.append(LeafPath(leaf_value(node), feats,
                                       [conds[f] for f in feats], [ratios[f] for f in feats]))
                return
            left, right = child(tree, node, True), child(tree, node, False)
            if node.feature not in index:
                # an unknown feature is null for every row: one fixed branch
                walk(left if node.missing_left else right, conds, ratios, seen)
                return
            f = index[node.feature]
            split = float("nan") if node.split_value is None else float(node.split_value)
            for cid, went_left in ((left, True), (right, False)):
                if cid is None:
                    continue
                c2 = {k: list(v) for k, v in conds.items()}
                r2 = dict(ratios)
                c2.setdefault(f, []).append((split, node.missing_left, went_left))
                ratio = tree[cid].cover / node.cover if node.cover else 0.0
                r2[f] = r2.get(f, 1.0) * ratio
                walk(cid, c2, r2, seen)

        walk(0 if 0 in tree else None, {}, {})
        out.append(leaves)
    return out


def follows(x: np.ndarray, conds: list[tuple[float, bool, bool]]) -> np.ndarray:
    """1.0 where the rows' feature values satisfy every condition, else 0.0 (NaN = null)."""
    ok = np.ones(x.shape[0], dtype=bool)
    missing = np.isnan(x)
    for split, missing_left, went_left in conds:
        left = np.where(missing, missing_left, x <= split)
        ok &= left if went_left else ~left
    return ok.astype(np.float64)


def shapley_weights(p: int) -> np.ndarray:
    """``w[s] = s! (p - s - 1)! / p!`` for coalitions of size s among p players."""
    return np.array([math.factorial(s) * math.factorial(p - s - 1) / math.factorial(p)
                     for s in range(p)], dtype=np.float64)


def tree_shap_values(paths: list[list[LeafPath]], X: np.ndarray) -> np.ndarray:
    """Path-dependent Tree SHAP values for the rows of ``X`` (NaN marks a null).

    Each leaf contributes a product game over the features on its path: a feature in
    the coalition contributes whether the row follows its conditions (0 or 1), a feature
    outside contributes its cover ratio.  The Shapley value of such a game is
    ``value * (z_i - r_i) * sum_k w_k e_k``, where ``e_k`` sums products over coalitions
    of size k of the other path features; ``e`` is built by polynomial multiplication.
    """
    n, m = X.shape
    phi = np.zeros((n, m), dtype=np.float64)
    for leaves in paths:
        for leaf in leaves:
            p = len(leaf.features)
            if p == 0:
                continue
            z = [follows(X[:, f], c) for f, c in zip(leaf.features, leaf.conds)]
            r = leaf.ratios
            w = shapley_weights(p)
            for i in range(p):
                coef = [np.ones(n)]
                for j in range(p):
                    if j == i:
                        continue
                    nxt = [coef[0] * r[j]]
                    for k in range(1, len(coef)):
                        nxt.append(coef[k] * r[j] + coef[k - 1] * z[j])
                    nxt.append(coef[-1] * z[j])
                    coef = nxt
                total = np.zeros(n)
                for k, ck in enumerate(coef):
                    total += w[k] * ck
                phi[:, leaf.features[i]] += leaf.value * (z[i] - r[i]) * total
    return phi


def expected_value(paths: list[list[LeafPath]]) -> float:
    """Sum over trees of the cover-weighted mean leaf value (the empty coalition)."""
    total = 0.0
    for leaves in paths:
        for leaf in leaves:
            total += leaf.value * float(np.prod(leaf.ratios)) if leaf.ratios else leaf.value
    return total


def predict_raw_numpy(paths: list[list[LeafPath]], base: float, X: np.ndarray) -> np.ndarray:
    """Raw output of the ensemble for the rows of ``X`` (NaN marks a null)."""
    out = np.full(X.shape[0], base, dtype=np.float64)
    for leaves in paths:
        for leaf in leaves:
            reach = np.ones(X.shape[0])
            for f, c in zip(leaf.features, leaf.conds):
                reach *= follows(X[:, f], c)
            out += leaf.value * reach
    return out
