"""Exact Jaccard join of word shingles with a token-group matrix.

Similar documents are first gathered into groups.  The matrix stores which shingles occur
in each group's union; a document's overlap with that union bounds its similarity to every
member, so only groups that could still hold a partner are opened and compared one by one.

Two sets with similarity s share at least one of the first ``n - ceil(s n) + 1`` shingles of
each, in any order common to all sets.  The matrix therefore keeps these prefixes only.
Frequent shingles come last in that order, which keeps common passages out of it, and
shingles of a single document are skipped.  Both only save work: every pair that reaches the
similarity is proposed, and every proposed pair is verified on its whole sets.

Groups are what makes large families of near copies cheap: where many documents share
shingles, each meets up to ``LEADERS`` of them first, and those united that way need not
meet one by one.  Within an opened group, sets whose parities are too far apart are skipped.

Defined results: A-Z equal a-z; a text of fewer than five words has its whole sequence as
one shingle; a null or blank text has none and links with nothing, like a row without an
id.  Repeated rows and exact copies fall into one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.llm.filters import HashBitmap
from riskflow.llm.links import components, stored
from riskflow.llm.words import blocks, mix, shingle_sets, split_words
from riskflow.session import ship_package

SHINGLE = 5
PERCENT = 80
CROWD = 16
LEADERS = 24
#: Bits of the parities that proposed pairs are checked by before their whole sets are fetched.
WIDE_BITS = 2048


def set_id(shingles: np.ndarray) -> int:
    """A fingerprint of the whole set; equal sets have equal ids."""
    total = np.uint64(len(shingles)) + mix(shingles).sum(dtype=np.uint64)
    return int(mix(np.array([total]))[0].view(np.int64))


def parity(shingles: np.ndarray, bits: int = 256) -> np.ndarray:
    """``bits`` bits, each the parity of the set's shingles that fall on it, as integers.

    Every shingle that only one of two sets holds flips one bit, so the parities of similar
    sets differ in few bits.
    """
    odd = np.bincount((shingles >> np.uint64(65 - bits.bit_length())).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _scan(texts: DataFrame, emit: Callable, schema: str | T.StructType) -> DataFrame:
    """Run ``emit(batch, shingle sets)`` over blocks of the texts; it returns Arrow columns."""
    names = [part.split()[0] for part in schema.split(", ")] if isinstance(schema, str) else schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = list(shingle_sets(split_words(batch.column("text"), fold_case=True), SHINGLE))
            yield pa.RecordBatch.from_arrays(emit(batch, sets), names)
    return texts.mapInArrow(run, schema)


def _longs(values) -> pa.Array:
    return pa.array(np.asarray(values).astype(np.uint64).view(np.int64))


def _frequent(batch, sets):
    """Shingles of three documents or more within a block."""
    found, count = np.unique(np.concatenate(sets), return_counts=True)
    return [_longs(found[count > 2])]


def verified(pairs: DataFrame, texts: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose whole sets reach the similarity.

    Sets are long and most proposed pairs are far apart.  Their ``parities`` ``(id, n, wide)``
    rule those out, so whole sets travel for few others than the links.
    """
    apart = F.aggregate(F.zip_with("wide_a", "wide_b", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda t, x: t + x)
    pairs = stored(stored(pairs, "proposed").join(parities.toDF("a", "n_a", "wide_a"), "a").join(parities.toDF("b", "n_b", "wide_b"), "b")
                   .where(apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b"), "pairs")
    wanted = texts.sparkSession.sparkContext.broadcast(
        HashBitmap(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id"))

    def emit(batch, sets):
        ids = np.array([set_id(s) for s in sets], np.int64)
        at = np.flatnonzero(wanted.value(ids.view(np.uint64)))
        at = at[np.unique(ids[at], return_index=True)[1]]
        members = np.concatenate([sets[i] for i in at]) if len(at) else np.zeros(0, np.uint64)
        ends = np.cumsum([0, *(len(sets[i]) for i in at)])
        return [pa.array(ids[at]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _longs(members))]

    sets = stored(_scan(texts, emit, "id long, shingles array<long>").dropDuplicates(["id"]), "sets")
    both = (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .withColumn("shared", F.size(F.array_intersect("left", "right"))))
    return both.where(F.lit(100) * F.col("shared") >= percent * (F.size("left") + F.size("right") - F.col("shared"))) \
        .select("a", "b")


def _missing(n: Column, m: Column, percent: int) -> Column:
    """Shared prefix shingles that sets of ``n`` and ``m`` shingles need at least.

    They must share ``percent / (100 + percent)`` of ``n + m``; beyond the shorter-reaching
    prefix lie at most the shingles that the larger set keeps out of its prefix.
    """
    beyond = F.ceil(F.greatest(n, m) * percent / 100) - 1
    return F.greatest(F.ceil((n + m) * percent / (100 + percent) - 1e-9) - beyond, F.lit(1))


def _missing_among(n: Column, low: Column, high: Column, percent: int) -> Column:
    """The least that a set of ``n`` shingles must share with any set of ``low`` to ``high``.

    Without rounding, the bound is lowest at one of the ends; rounding can take one more off
    for a size in between.
    """
    ends = F.least(_missing(n, low, percent), _missing(n, high, percent))
    return F.greatest(ends - (low < high).cast("int"), F.lit(1))


def similar_groups(documents: DataFrame, percent: int = PERCENT, key: str = "doc_id") -> DataFrame:
    """Rows ``(key, n_shingles, component_id)`` for every row of ``documents``.

    Two documents link when ``100 * intersection >= percent * union``; ``component_id`` is
    the smallest key reachable by links, the document's own included.
    """
    spark = documents.sparkSession
    ship_package(spark)
    share = spark.sparkContext.broadcast
    rows = documents.select(F.col(key).cast("long").alias("doc"), "text")
    texts = rows.where("doc is not null and text is not null").select("text")

    def describe(batch, sets):
        bits = np.array([parity(s) for s in sets], np.int64).reshape(-1, 4)
        return [batch.column("doc"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) for s in sets], pa.int64()), *(pa.array(bits[:, i].copy()) for i in range(4)),
                pa.array([parity(s, WIDE_BITS) for s in sets], pa.list_(pa.int64()))]

    ids = stored(_scan(rows, describe, "doc long, n long, id long, p0 long, p1 long, p2 long, p3 long, wide array<long>"), "set-ids")
    parities = [f"p{i}" for i in range(4)]
    frequent = share(HashBitmap(_scan(texts, _frequent, "hash long"), "hash"))

    def prefix(shingles: np.ndarray) -> np.ndarray:
        common = frequent.value(shingles)
        return np.concatenate([shingles[~common], shingles[common]])[:prefix_length(len(shingles), percent)]

    def count(batch, sets):
        found, n = np.unique(np.concatenate([prefix(s) for s in sets if len(s)] or [np.zeros(0, np.uint64)]),
                             return_counts=True)
        return [_longs(found), pa.array(n)]

    shared = share(HashBitmap(_scan(texts, count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
                              .where("n > 1"), "hash"))

    def entries(batch, sets):
        kept = [part[shared.value(part)] for part in (prefix(s) if len(s) else s for s in sets)]
        sizes = [len(part) for part in kept]
        return [_longs(np.concatenate(kept)), pa.array(np.repeat([set_id(s) for s in sets], sizes).astype(np.int64)),
                pa.array(np.repeat([len(s) for s in sets], sizes).astype(np.int64))]

    matrix = stored(_scan(texts, entries, "token long, id long, n long").distinct(), "matrix")

    # groups: in crowds around a shingle each set meets leaders, a pseudo-random one per shingle
    crowds = (matrix.groupBy("token").agg(F.count("*").alias("members"), F.min(F.struct(F.xxhash64("id", "token"), "id")).alias("leader"))
              .where(F.col("members") > CROWD).select("token", F.col("leader.id").alias("leader")))
    met = (matrix.join(stored(crowds, "crowds"), "token").groupBy("id", "n")
           .agg(F.count("*").alias("crowded"), F.collect_set("leader").alias("leaders"))
           .where(F.col("crowded") >= _missing(F.col("n"), F.col("n"), percent))
           .withColumn("leaders", F.array_sort(F.transform("leaders", lambda l: F.struct(F.xxhash64("id", l), l.alias("id")))))
           .select("id", F.explode(F.slice("leaders.id", 1, LEADERS)).alias("leader")).where("id <> leader"))
    wide = stored(ids.select("id", "n", "wide").dropDuplicates(["id"]), "parities")
    links = stored(verified(met.toDF("a", "b"), texts, wide, percent), "links")
    grouped = components(links, "a", "b").toDF("id", "group")
    matrix = stored(matrix.join(grouped, "id", "left").withColumn("group", F.coalesce("group", "id")), "grouped")

    # the matrix of shingles and groups bounds each set's overlap with the groups before its own
    mixed = stored(matrix.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                   .where("low <> high").select("token"), "mixed")
    open_matrix = stored(matrix.join(mixed, "token", "left_semi"), "open-matrix")
    unions = stored(open_matrix.groupBy("token", F.col("group").alias("other")).agg(F.lit(1).alias("one")).drop("one"), "unions")
    sizes = stored(matrix.groupBy(F.col("group").alias("other")).agg(F.min("n").alias("low"), F.max("n").alias("high")), "sizes")
    overlap = (open_matrix.join(unions, "token").where("other < group")
               .groupBy("id", "n", "other").agg(F.count("*").alias("overlap")))
    n = F.col("n")
    low = F.greatest("low", F.ceil(n * percent / 100))
    high = F.least("high", F.floor(n * 100 / percent))
    opened = (overlap.join(sizes, "other").where(low <= high)
              .where(F.col("overlap") >= _missing_among(n, low, high, percent)))
    sketches = stored(ids.select("id", *parities).distinct(), "sketches")
    members = stored(matrix.select(F.col("group").alias("other"), "id", F.col("n").alias("m")).distinct().join(sketches, "id")
                     .toDF("member", "other", "m", *(f"q{i}" for i in range(4))), "members")
    apart = sum(F.bit_count(F.col(f"p{i}").bitwiseXOR(F.col(f"q{i}"))) for i in range(4))
    met = (stored(opened.select("id", "n", "other").join(sketches, "id"), "opened").join(members, "other")
           .where((F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
                  & (apart * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent))))
    more = verified(met.select(F.col("id").alias("a"), F.col("member").alias("b")), texts, wide, percent)

    united = stored(components(links.union(more), "a", "b"), "united").toDF("id", "class")
    named = stored(ids.where("n > 0 and doc is not null").join(united, "id", "left")
                   .groupBy(F.coalesce("class", "id").alias("class")).agg(F.min("doc").alias("component_id")), "named")
    classes = stored(ids.select("id").distinct().join(united, "id", "left")
                     .select("id", F.coalesce("class", "id").alias("class")).join(named, "class").drop("class"), "classes")
    return (ids.join(classes, "id", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.when((F.col("n") > 0) & F.col("doc").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("doc")).alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 of 100 five-word shingles."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
