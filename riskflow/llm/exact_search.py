"""Exact top-k search by inner product, with histograms that locate each k-th score.

Every query is scored against every candidate, block by block, but no score is kept.  Tasks
only count scores per bin of each query's range; the merged histogram tells which bin holds
the query's k-th highest score, and the next pass splits that bin, until its width is one.
A last pass keeps the candidates that reach the k-th score and breaks ties by id.

Queries and candidates meet as packed blocks of bounded size, so a task holds two blocks and
their scores at a time.  A block adds at most ``k`` bins, and later ``k`` rows, per query:
what lies below its own k highest scores cannot be among the k highest of all.

Components are turned into whole numbers, ``floor(scale * x)``, so scores are exact.

Defined results: vectors that are null or hold a null or non-finite component take no part,
nor does a row without an id, nor a vector whose whole numbers add up to 2**30 or more in
size, as its scores may not fit a long.  Of vectors of unequal length, only the components
that both have count.  Rows with a query's own id are never its results; a query id given
twice is answered once, for the smaller vector; a repeated candidate fills one rank per row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions.sizing import spread
from riskflow.llm.links import stored
from riskflow.session import ship_package

SCALE = 1024
BINS = 4096
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1024
LARGEST = 1 << 30


def whole_numbers(vectors: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """Rows ``(id, vector)`` of the vectors that take part, as whole numbers."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")) & ~F.isnan(v.cast("double")))
    size = F.aggregate(x, F.lit(0.0), lambda total, v: total + F.abs(v.cast("double")) * scale + 1)
    return (vectors.where(F.col(key).isNotNull() & x.isNotNull() & finite & (size < LARGEST))
            .select(F.col(key).cast("long").alias("id"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def _pack(batches):
    """Consecutive rows as one row of raw arrays; shorter vectors are filled up with zeros."""
    for batch in batches:
        first = 0
        lengths = np.diff(batch.column("vector").offsets.to_numpy())
        while first < batch.num_rows:
            width = max(1, int(lengths[first:first + BLOCK_ROWS].max()))
            part = batch.slice(first, max(1, min(BLOCK_ROWS, BLOCK_BYTES // (8 * width))))
            size = lengths[first:first + part.num_rows]
            matrix = np.zeros((part.num_rows, width), np.int64)
            matrix[np.arange(width) < size[:, None]] = part.column("vector").flatten().to_numpy()
            numbers = [part.column(name).to_numpy() for name in part.schema.names if name != "vector"]
            yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()]) for block in (matrix, *numbers)],
                                             ["vector", *(n for n in part.schema.names if n != "vector")])
            first += part.num_rows


def packed(rows: DataFrame, prefix: str) -> DataFrame:
    """``rows`` in blocks of at most a megabyte or one row."""
    names = ["vector", *(name for name in rows.columns if name != "vector")]
    return rows.mapInArrow(_pack, ", ".join(f"{name} binary" for name in names)).toDF(*(prefix + name for name in names))


def _scores(batch: pa.RecordBatch):
    """For each pair of blocks: query columns, candidate ids, scores and which of them count."""
    for row in range(batch.num_rows):
        raw = {name: np.frombuffer(batch.column(name)[row].as_buffer(), np.int64) for name in batch.schema.names}
        left = raw["q_vector"].reshape(len(raw["q_id"]), -1)
        right = raw["c_vector"].reshape(len(raw["c_id"]), -1)
        width = min(left.shape[1], right.shape[1])
        left, right = left[:, :width], right[:, :width]
        if float(np.abs(left).sum(1).max()) * float(np.abs(right).max(initial=0)) < 2 ** 53:
            scores = (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
        else:
            scores = left @ right.T
        yield raw, scores, raw["q_id"][:, None] != raw["c_id"]


def _histograms(k: int):
    def run(batches):
        for batch in batches:
            for raw, scores, counted in _scores(batch):
                low, step = raw["q_low"][:, None], raw["q_step"][:, None]
                counted &= scores >= low
                bins = np.minimum((scores - low) // step, BINS)
                n = len(low)
                flat = (bins + np.arange(n)[:, None] * (BINS + 1))[counted]
                counts = np.bincount(flat, minlength=n * (BINS + 1)).reshape(n, BINS + 1)
                higher = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
                query, bin_ = np.nonzero((counts > 0) & (higher < k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(raw["q_id"][query]), pa.array(bin_), pa.array(counts[query, bin_])], ["id", "bin", "n"])
    return run


def _best(k: int):
    def run(batches):
        for batch in batches:
            for raw, scores, counted in _scores(batch):
                query, candidate = np.nonzero(counted & (scores >= raw["q_low"][:, None]))
                score, other = scores[query, candidate], raw["c_id"][candidate]
                order = np.lexsort((other, -score, query))
                # rows are in order of their query before and after sorting
                order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(raw["q_id"][query[order]]), pa.array(other[order]), pa.array(score[order])],
                    ["query_id", "vec_id", "score"])
    return run


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both frames come from :func:`whole_numbers`.  Equal scores rank by the smaller id.
    """
    ship_package(queries.sparkSession)
    blocks = stored(packed(spread(candidates), "c_"), "candidates")
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    size = F.aggregate("vector", F.lit(0).cast("long"), lambda total, v: total + F.abs(v))
    largest = candidates.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    # the k-th score lies in BINS bins of width step from low on
    reach = size * F.lit(largest)
    state = stored(queries.select("id", "vector", (-reach).alias("low"), F.floor(reach * 2 / BINS + 1).alias("step")), "queries")
    widest = state.agg(F.max("step")).first()[0] or 0
    while widest:
        counts = (packed(state, "q_").crossJoin(blocks).mapInArrow(_histograms(k), "id long, bin long, n long")
                  .groupBy("id", "bin").agg(F.sum("n").alias("n")))
        downwards = Window.partitionBy("id").orderBy(F.desc("bin"))
        kth = (counts.withColumn("reached", F.sum("n").over(downwards)).where(F.col("reached") >= k)
               .groupBy("id").agg(F.max("bin").alias("bin")))
        # a query with fewer than k candidates keeps its lower end, and thereby all of them
        low = F.col("low") + F.coalesce("bin", F.lit(0)) * F.col("step")
        state = stored(state.join(kth, "id", "left")
                       .select("id", "vector", low.alias("low"), F.ceil(F.col("step") / BINS).alias("step")), "queries")
        widest = -(-widest // BINS) if widest > 1 else 0
    found = packed(state.drop("step"), "q_").crossJoin(blocks).mapInArrow(_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_matching_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, among all embeddings, of those whose id is divisible by 100."""
    rows = whole_numbers(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_matches(rows.where("id % 100 = 0"), rows)
