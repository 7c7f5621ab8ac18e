"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

Every word is read as itself plus its character 3- to 5-grams (with word borders), each
hashed to one of ``BUCKETS`` embedding rows.  A text is the mean of its rows, and a
two-class softmax reads that mean.  Embeddings and softmax are trained jointly, so a
misspelling never seen in training still shares most of its n-gram vectors with the
spelling that was.

Because the softmax is linear, the trained model folds into one number per bucket; scoring
a text is a lookup and a mean, streamed over Arrow batches without a shuffle.

Defined results: a null or blank text scores the model's prior; repeated rows score alike;
other columns of the input are never read.  Labels that are null are ignored, and a text
labelled twice counts as toxic if any of its labels says so.  Without labelled texts of
both classes nothing can be learned and every score is 0.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.llm.words import Words, blocks, split_words
from riskflow.session import ship_package

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
GRAMS = (3, 4, 5)
TRAINING_TEXTS = 8000
# Buckets found in fewer training texts stay untrained.
MIN_TEXTS = 3
# Neutral n-grams added to every text, so that a few words alone never decide a score.
NEUTRAL = 600


@dataclass
class SubwordModel:
    """Trained classifier folded into one weight per bucket and a bias (log-odds)."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, fold_case=True)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, bounds in subwords(words):
            gained = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            total += gained[bounds[1:]] - gained[bounds[:-1]]
            count += np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(self.bias + total / (count + NEUTRAL), -50, 50)))


def subwords(words: Words):
    """Yield ``(buckets, bounds)`` for the words themselves and for each n-gram length."""
    shift = np.uint64(64 - BUCKET_BITS)
    yield (words.hashes >> shift).astype(np.int32), words.bounds
    lengths = words.ends - words.starts
    if not len(lengths):
        return
    # lower-cased bytes of all words, each word between single border bytes
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(owner)) + owner + 1
    letters = words.data[np.arange(len(owner)) + np.repeat(words.starts - first, lengths)]
    letters = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
    stream = np.zeros(len(owner) + len(lengths) + 1, np.uint64)
    stream[place] = letters
    border = stream == 0
    edges = np.append(first + np.arange(len(lengths)), len(stream) - 1)[words.bounds]
    for size in GRAMS:
        n = len(stream) - size + 1
        if n <= 0:
            continue
        gram, inside = np.full(n, size, np.uint64), np.ones(n, bool)
        for k in range(size):
            gram = gram * np.uint64(0x100000001B3) + stream[k:k + n]
            if 0 < k < size - 1:
                inside &= ~border[k:k + n]
        gram = (gram * np.uint64(0x9E3779B97F4A7C15)) >> shift
        kept = np.flatnonzero(inside)
        yield gram[kept].astype(np.int32), np.searchsorted(kept, edges)


def _bags(batches):
    """One row per text: its distinct buckets and how often each occurs."""
    for batch in blocks(batches):
        found = list(subwords(split_words(batch.column("text"), fold_case=True)))
        ids, counted = [], []
        for i in range(batch.num_rows):
            bag = np.concatenate([b[at[i]:at[i + 1]] for b, at in found])
            distinct, counts = np.unique(bag, return_counts=True)
            # gaps between sorted buckets are small and compress well
            ids.append(zlib.compress(np.diff(distinct, prepend=0).astype(np.int32).tobytes(), 1))
            counted.append(zlib.compress(counts.astype(np.uint32).tobytes(), 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array(ids, pa.binary()), pa.array(counted, pa.binary())],
            ["toxic", "ids", "counts"])


def fit(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> SubwordModel:
    """Train on rows ``(text, toxic)``, at most ``max_texts`` of them.

    The bound keeps the driver's share of the work constant; callers choose which rows.
    """
    ship_package(labelled.sparkSession)
    rows = (labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(_bags, "toxic int, ids binary, counts binary").limit(max_texts).toArrow())
    toxic = np.asarray(rows["toxic"].to_pylist(), np.float64)
    if not len(toxic) or toxic.min() == toxic.max():
        return SubwordModel(np.zeros(BUCKETS, np.float32), -50.0)

    def unpacked(name: str, i: int) -> np.ndarray:
        return np.frombuffer(zlib.decompress(rows[name][i].as_py()), np.uint32)

    # the bags are unpacked one at a time, into two arrays of just the size needed
    texts_with = np.zeros(BUCKETS, np.int32)
    for i in range(len(toxic)):
        texts_with[np.cumsum(unpacked("ids", i))] += 1
    known = texts_with >= MIN_TEXTS
    bounds = np.zeros(len(toxic) + 1, np.int64)
    ids = np.empty(texts_with[known].sum(), np.int32)
    shares = np.empty(len(ids), np.float32)
    for i in range(len(toxic)):
        bag, count = np.cumsum(unpacked("ids", i)), unpacked("counts", i)
        kept = known[bag]
        bounds[i + 1] = bounds[i] + kept.sum()
        ids[bounds[i]:bounds[i + 1]] = bag[kept]
        shares[bounds[i]:bounds[i + 1]] = count[kept] / np.float32(count.sum() + NEUTRAL)
    del rows
    return train(ids, shares, bounds, toxic)


def train(ids: np.ndarray, shares: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, size: int = 8,
          passes: int = 6, rate: float = 0.3, batch: int = 64, seed: int = 7) -> SubwordModel:
    """Joint gradient descent (Adagrad) on embeddings and softmax.

    Text i holds the buckets ``ids[bounds[i]:bounds[i + 1]]`` with their ``shares`` of its
    mean.  Buckets that no text holds stay untrained and weigh nothing.  A tenth of the texts
    is held back to place the decision point: the bias is shifted so that a score of 0.5
    separates the held-back texts with the fewest errors.
    """
    rng = np.random.default_rng(seed)
    known = np.zeros(BUCKETS, bool)
    known[ids] = True
    rows = rng.normal(0, 1 / size, (BUCKETS, size)).astype(np.float32)
    softmax = rng.normal(0, 1, (size, 2)).astype(np.float32)
    bias = np.log([1 - toxic.mean(), toxic.mean()])
    seen, seen_softmax = np.full(BUCKETS, 1e-8, np.float32), np.full(softmax.shape, 1e-8, np.float32)
    order = rng.permutation(len(toxic))
    # interleave the classes' held-back tenth so that both are present whenever possible
    held = np.concatenate([order[toxic[order] == c][::10] for c in (0, 1)])
    used = np.setdiff1d(order, held)
    for _ in range(passes):
        rng.shuffle(used)
        for at in range(0, len(used), batch):
            part = [i for i in used[at:at + batch] if bounds[i] < bounds[i + 1]]
            if not part:
                continue
            bag = np.concatenate([ids[bounds[i]:bounds[i + 1]] for i in part])
            share = np.concatenate([shares[bounds[i]:bounds[i + 1]] for i in part])
            lengths = np.array([bounds[i + 1] - bounds[i] for i in part])
            text = np.cumsum(lengths) - lengths
            mean = np.add.reduceat(rows[bag] * share[:, None], text, axis=0)
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = chance - np.stack([1 - toxic[part], toxic[part]], 1)
            grad = mean.T @ error
            # both classes' errors are opposite, so a row's gradient is its summed error
            # times the difference of the two softmax columns
            touched, slot = np.unique(bag, return_inverse=True)
            pull = np.bincount(slot, share * np.repeat(error[:, 1], lengths)).astype(np.float32)
            seen[touched] += pull ** 2
            step = pull / np.sqrt(seen[touched])
            rows[touched] -= rate * step[:, None] * (softmax[:, 1] - softmax[:, 0])
            seen_softmax += grad ** 2
            softmax -= 0.1 * rate * grad / np.sqrt(seen_softmax)
    weights = rows @ (softmax[:, 1] - softmax[:, 0]) * known
    prior = float(bias[1] - bias[0])
    margins = prior + np.array([float(weights[ids[bounds[i]:bounds[i + 1]]] @ shares[bounds[i]:bounds[i + 1]]) for i in held])
    return SubwordModel(weights.astype(np.float32), prior - _best_cut(margins, toxic[held]))


def _best_cut(margins: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the margin interval that separates the classes with fewest errors."""
    order = np.argsort(margins)
    m, t = margins[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(t)]) + np.concatenate([np.cumsum((1 - t)[::-1])[::-1], [0]])
    edges = np.concatenate([[m[0] - 1], m, [m[-1] + 1]])
    widths = np.diff(edges)
    best = np.lexsort((-widths, errors))[0]
    return float((edges[best] + edges[best + 1]) / 2)


def score(texts: DataFrame, model: SubwordModel, column: str = "text", output: str = "toxicity") -> DataFrame:
    """Append ``output`` (0 to 1) to every row of ``texts``, replacing a column of that name."""
    spark = texts.sparkSession
    texts = texts.drop(output)
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in blocks(batches, column):
            yield batch.append_column(output, pa.array(shared.value.scores(batch.column(column))))

    schema = T.StructType([*texts.schema.fields, T.StructField(output, T.DoubleType())])
    return texts.mapInArrow(run, schema)


def training_rows(documents: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> DataFrame:
    """A bounded, repeatable choice of labelled texts outside the held-out fifth.

    A document is held out when the CRC-32 of its id's decimal text is a multiple of 5.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").where(~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out(doc_id: str):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth.

    Columns: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 when score >= 0.5).
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit(training_rows(documents, labels))
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
