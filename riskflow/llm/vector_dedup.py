"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector by which side of random hyperplanes it lies on, concatenates
these bits and sorts by them, so that similar vectors tend to be neighbours.  Neighbours
within a bounded window are compared exactly, and so are all vectors that share their
leading bits, however many they are.  The verified pairs of all passes are united into
components.  Two vectors share leading bits with a chance that depends on their angle alone,
so however crowded a region is, a pair at the threshold is missed by all passes with a
probability of at most ``miss``.

Links are then counted inside components without listing them.  Members within half the
threshold angle of a component's pivot all link with each other, so they are only counted;
every other member is compared with the whole component, in blocks of bounded size.

Only vectors with the same label and length are compared.  Defined results: a vector that
is null, empty, zero or holds a null or non-finite component, and one without a label or
id, links with nothing; equal vectors link with each other, repeated rows included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.links import components, stored
from riskflow.session import ship_package

SIMILARITY = 0.93
NEIGHBOURS = 32
MISS = 0.005
BITS = 62
BLOCK = 128
CROWD_BLOCK = 1024


def leading_bits(vectors: int, neighbours: int) -> int:
    """Bits that tell apart ranges of at most ``neighbours`` vectors when these spread evenly."""
    return max(0, math.ceil(math.log2(max(1, vectors) / neighbours)))


def passes_needed(bits: int, similarity: float, miss: float) -> int:
    """Passes after which a pair at the threshold never shared its leading bits with chance ``miss``.

    Two vectors at angle a share each bit with chance 1 - a / pi.
    """
    meet = (1 - math.acos(similarity) / math.pi) ** bits
    return 1 if meet == 1 else max(2, math.ceil(math.log(miss) / math.log1p(-meet)))


def _groups(batch: pa.RecordBatch, *names: str) -> Iterator[tuple[int, int]]:
    """Runs of rows with equal values in the named columns."""
    change = np.zeros(batch.num_rows + 1, bool)
    change[[0, -1]] = True
    for name in names:
        values = batch.column(name).to_numpy(zero_copy_only=False)
        change[1:-1] |= values[1:] != values[:-1]
    edges = np.flatnonzero(change).tolist()
    return zip(edges[:-1], edges[1:])


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    # scale first: squares of extreme components would overflow or vanish
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(passes: int, seed: int):
    """Emit every vector once per pass with its concatenated hash bits."""
    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                for first, last in _groups(part, "size"):
                    rows = part.slice(first, last - first)
                    size = rows.column("size")[0].as_py()
                    unit = _unit(rows.column("embedding"), size)
                    for p in range(passes):
                        planes = np.random.default_rng([seed, p, size]).normal(size=(size, BITS))
                        code = ((unit @ planes) > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(unit), p, np.int32)), pa.array(code), *rows.columns],
                            ["pass", "code", *rows.schema.names])
    return run


def _crowd_links(unit: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among all rows of ``unit``.

    Rows within half the threshold angle of a pivot all link with each other, so large
    families are united by one comparison a row; blocks inside one component are skipped.
    """
    half = math.cos(math.acos(similarity) / 2 - 1e-9)
    group = np.arange(len(unit))
    rest = group.copy()
    while len(rest) > CROWD_BLOCK:
        pivots = rest[:: -(-len(rest) // 16)]
        near = unit[rest] @ unit[pivots].T >= half
        best = near.sum(0).argmax()
        family, pivot = rest[near[:, best]], pivots[best]
        if len(family) * 16 < len(rest):
            break
        group[family] = pivot
        yield from ((int(pivot), x) for x in family[family != pivot].tolist())
        rest = rest[~near[:, best]]
    order = np.argsort(group, kind="stable")
    parts = [order[i:i + CROWD_BLOCK] for i in range(0, len(order), CROWD_BLOCK)]
    for i, left in enumerate(parts):
        for right in parts[i:]:
            if group[left[0]] == group[right[-1]] and len(np.unique(group[np.concatenate([left, right])])) == 1:
                continue
            linked = unit[left] @ unit[right].T >= similarity
            while (fresh := linked & (group[left][:, None] != group[right])).any():
                at = np.flatnonzero(fresh.any(1))
                for a, b in zip(left[at].tolist(), right[fresh[at].argmax(1)].tolist()):
                    ends = [a, b]
                    for k in (0, 1):
                        while group[ends[k]] != ends[k]:
                            ends[k] = group[ends[k]]
                    if ends[0] != ends[1]:
                        group[ends[0]] = ends[1]
                        yield a, b
                while (group[group] != group).any():
                    group = group[group]


def _windows(similarity: float, neighbours: int):
    """Compare each vector with the ``neighbours`` before it and with all of its code range.

    Emits a spanning forest of the links.
    """
    key = ("pass", "label", "size", "range")

    def crowded(parts):
        if sum(part.num_rows for part in parts) <= neighbours + 1:
            return  # the window holds them all
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        node = rows.column("node").to_numpy()
        unit = _unit(rows.column("embedding"), rows.column("size")[0].as_py())
        found = np.array(list(_crowd_links(unit, similarity)), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(node[found[:, k]], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches):
        tail, parts, open_range = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            for first, last in _groups(batch, *key):
                if first or open_range != [batch.column(name)[0].as_py() for name in key]:
                    yield from crowded(parts)
                    parts = []
                parts.append(batch.slice(first, last - first))
            open_range = [parts[-1].column(name)[0].as_py() for name in key]
            fresh = 0
            if tail is not None:
                fresh = tail.num_rows
                batch = pa.Table.from_batches([tail, batch]).combine_chunks().to_batches()[0]
            pairs = []
            for first, last in _groups(batch, "pass", "label", "size"):
                rows = batch.slice(first, last - first)
                unit = _unit(rows.column("embedding"), rows.column("size")[0].as_py())
                node = rows.column("node").to_numpy()
                for gap in range(1, min(neighbours, len(node) - 1) + 1):
                    at = np.flatnonzero(np.einsum("ij,ij->i", unit[gap:], unit[:-gap]) >= similarity) + gap
                    at = at[at + first >= fresh]
                    pairs += zip(node[at].tolist(), node[at - gap].tolist())
            tail = batch.slice(max(0, batch.num_rows - neighbours))
            kept = list(_forest(pairs))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in kept], pa.int64()) for k in (0, 1)], ["a", "b"])
        yield from crowded(parts)
    return run


def _forest(pairs):
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[ra] = rb
            yield a, b


def _count_blocks(similarity: float):
    """Links between a block of outlying members and a block of any members of a component."""
    def run(batches):
        for batch in batches:
            nodes, links = [], []
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                x, y = row["outer"], row["all"]
                size = len(x[0]["embedding"])
                a, b = (_unit(pa.array([v["embedding"] for v in side]), size) for side in (x, y))
                name_a, name_b = (np.array([v["node"] for v in side]) for side in (x, y))
                copies_a, copies_b = (np.array([v["copies"] for v in side]) for side in (x, y))
                linked = (a @ b.T >= similarity) & (name_a[:, None] != name_b)
                inner = np.array([v["inner"] for v in y])
                nodes += [*name_a.tolist(), *name_b[inner].tolist()]
                links += [*(linked @ copies_b).tolist(), *(copies_a @ linked[:, inner]).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(links, pa.int64())], ["node", "links"])
    return run


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY, neighbours: int = NEIGHBOURS,
                    miss: float = MISS, seed: int = 5) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding, label``).

    Columns: ``vec_id``; ``n_links``, the other rows linked directly; ``component_id``, the
    smallest id reachable by links; ``kept``, true for that row.
    """
    ship_package(vectors.sparkSession)
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label",
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = stored(rows.where("usable").groupBy("label", "embedding")
                      .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                      .withColumn("size", F.size("embedding")), "vectors")

    bits = leading_bits(distinct.count(), neighbours)
    passes = passes_needed(bits, similarity, miss)
    kept = distinct.select("label", "size", "node", "embedding")
    types = {f.name: f.dataType.simpleString() for f in kept.schema.fields}
    coded = kept.mapInArrow(_codes(passes, seed), "pass int, code long, " + ", ".join(f"`{n}` {t}" for n, t in types.items()))
    # a range of codes stays whole; every pass has its own ranges, so a crowded one is a small share
    ranges = ["pass", "label", "size", "range"]
    links = (coded.withColumn("range", F.shiftright("code", BITS - bits))
             .repartitionByRange(*ranges).sortWithinPartitions(*ranges, "code", "node")
             .mapInArrow(_windows(similarity, neighbours), "a long, b long"))
    united = stored(components(links, "a", "b"), "components")

    members = stored(united.join(distinct.drop("label", "size"), "node"), "members")
    pivots = stored(members.where("node = component_id").select("component_id", F.col("embedding").alias("pivot")), "pivots")
    half = math.cos(math.acos(similarity) / 2 - 1e-9)
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)
    cosine = dot("embedding", "pivot") / F.sqrt(dot("embedding", "embedding")) / F.sqrt(dot("pivot", "pivot"))
    members = stored(members.join(pivots, "component_id").withColumn("inner", F.coalesce(cosine >= half, F.lit(False)))
                     .drop("pivot"), "members")
    totals = members.groupBy("component_id").agg(
        F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("n_inner"),
        F.count_if(~F.col("inner")).alias("n_outer"), F.count("*").alias("n"))
    totals = stored(totals, "totals")
    blocks = members.join(totals.where("n_outer > 0"), "component_id")
    member = F.struct("node", "copies", "inner", "embedding")

    def blocked(side: DataFrame, size: str, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.ceil(F.col(size) / BLOCK)).alias("block")
        return stored(side.groupBy("component_id", block).agg(F.collect_list(member).alias(name)).drop("block"), name)

    counted = (blocked(blocks.where("not inner"), "n_outer", "outer").join(blocked(blocks, "n", "all"), "component_id")
               .select("outer", "all").mapInArrow(_count_blocks(similarity), "node long, links long")
               .groupBy("node").agg(F.sum("links").alias("links")))
    linked = (members.select("node", "component_id", "inner").join(totals, "component_id").join(counted, "node", "left")
              .select("node", "component_id", F.when(F.col("inner"), F.col("n_inner")).alias("n_inner"),
                      F.coalesce("links", F.lit(0)).alias("links")))
    classes = stored(distinct.select("label", "embedding", "node", "copies").join(linked, "node", "left")
                     .withColumn("usable", F.lit(True))
                     .select("label", "embedding", "usable", F.coalesce("component_id", "node").alias("component_id"),
                             (F.coalesce("n_inner", "copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "classes")
    result = rows.join(classes, ["label", "embedding", "usable"], "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all rows of ``embeddings``."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
