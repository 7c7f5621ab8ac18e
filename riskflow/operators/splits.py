"""Stratified train/valid/test splits, cross-validation folds and ordered halves.

Sizes are exact.  A 70/30 split is taken first (``n_temp = ceil(0.3 n)`` rows held out),
then the held-out part is halved (``ceil(0.5 n_temp)`` rows to test).  At each step every
class gets ``floor(n_c * size / n)`` rows plus one more for the classes with the largest
fractional parts, until the step's size is met.  Only the per-class counts reach the
driver (one row per class) to compute these quotas.

Membership is decided by ranking each class's rows by a seeded 64-bit hash of the key,
then comparing the rank with the class quotas.  The rank is computed with distributed
running totals, so the split is the same on every run and for every partitioning, and a
class holding most of the table never lands in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.operators.ordering import row_numbers

SPLITS = ("train", "valid", "test")


def allocate(counts: dict, size: int) -> dict:
    """Share ``size`` rows among classes in proportion to ``counts`` (largest remainder)."""
    total = sum(counts.values())
    if total == 0:
        return {c: 0 for c in counts}
    exact = {c: counts[c] * size / total for c in counts}
    out = {c: int(math.floor(exact[c])) for c in counts}
    left = size - sum(out.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - out[c]), c))
    for c in order[:left]:
        out[c] += 1
    return out


def holdout_size(n: int, share: float = 0.3) -> int:
    """Rows held out of ``n``: ``ceil(share * n)`` in double arithmetic."""
    return int(math.ceil(share * n))


def split_quotas(class_counts: dict, test_share: float = 0.3, second_share: float = 0.5) -> dict:
    """Per-class quotas ``{class: (train, valid, test)}`` of the two-step split.

    Raises when a class has fewer than two rows at either step.
    """
    n = sum(class_counts.values())
    small = [c for c, k in class_counts.items() if k < 2]
    if small:
        raise ValueError(f"class {small[0]} has fewer than two rows; cannot stratify")
    n_temp = holdout_size(n, test_share)
    train = allocate(class_counts, n - n_temp)
    temp = {c: class_counts[c] - train[c] for c in class_counts}
    small = [c for c, k in temp.items() if k < 2]
    if small:
        raise ValueError(f"class {small[0]} has fewer than two held-out rows; cannot stratify")
    n_test = holdout_size(n_temp, second_share)
    valid = allocate(temp, n_temp - n_test)
    return {c: (train[c], valid[c], temp[c] - valid[c]) for c in class_counts}


def class_counts(df: DataFrame, label: str = "target") -> dict:
    """Rows per class (one small row per class reaches the driver)."""
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def ranked_by_class(df: DataFrame, key: str = "client_id", label: str = "target",
                    seed: int = 42) -> DataFrame:
    """Add ``_rank``: 1-based rank within the class by a seeded hash of the key."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    return row_numbers(hashed, [label], ["_h", key], name="_rank").drop("_h")


def stratified_split(df: DataFrame, key: str = "client_id", label: str = "target",
                     seed: int = 42) -> tuple[DataFrame, dict]:
    """Add ``split`` (train, valid or test) and ``_rank``; also return the class quotas.

    ``df`` must hold one row per key with a non-null label.
    """
    quotas = split_quotas(class_counts(df, label))
    ranked = ranked_by_class(df, key, label, seed)
    train_q = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q[0]))])
    valid_q = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q[0] + q[1]))])
    lab = F.col(label)
    split = (F.when(F.col("_rank") <= train_q[lab], F.lit("train"))
             .when(F.col("_rank") <= valid_q[lab], F.lit("valid"))
             .otherwise(F.lit("test")))
    return ranked.withColumn("split", split), quotas


def fold_of(quotas: dict, label: str = "target", n_folds: int = 3) -> F.Column:
    """Fold of a train row from its class rank, stratified over ``n_folds`` folds.

    Classes are laid out one after another in label order; a row at position j of that
    layout gets fold ``j mod n_folds``.
    """
    offsets = {}
    running = 0
    for c in sorted(quotas):
        offsets[c] = running
        running += quotas[c][0]
    off = F.create_map(*[x for c, o in offsets.items() for x in (F.lit(c), F.lit(o))])
    return ((off[F.col(label)] + F.col("_rank") - 1) % n_folds).cast("int")


def ordered_halves(df: DataFrame, order_cols: list[str], total: int) -> DataFrame:
    """``side``: the first ``floor(total / 2)`` rows in order are reference, the rest current."""
    numbered = row_numbers(df, [], order_cols, name="_rn")
    return numbered.withColumn(
        "side", F.when(F.col("_rn") <= total // 2, F.lit("reference")).otherwise(F.lit("current")))
