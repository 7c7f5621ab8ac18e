"""Benchmark passages in documents, found by SimHashes of item-sized windows.

For each benchmark item, every window of as many words is a suspect; a text with fewer words
is a single window.  Windows and items are
fingerprinted with a 64-bit SimHash of their five-word shingles.  A fingerprint is cut into
eight bytes; two fingerprints within ``RADIUS`` bits agree in at least one byte up to
``RADIUS // 8`` bits, so looking up each byte's close values returns every item within the
radius.  These candidates are then verified by exact weighted-shingle similarity, the
weight of a shingle being its number of occurrences.

A window can only reach the similarity if enough of its shingles occur in the benchmark at
all; the others are skipped before fingerprinting, which loses nothing.

The items travel to the tasks in blocks of at most ``ITEMS`` items, each matched against all
documents; the documents are streamed and never shuffled.

Defined results: words are compared with A-Z lower-cased; an item or text that is null or
has no words matches nothing; an item of fewer than five words has one shingle and only
matches verbatim; repeated rows match alike.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.llm.words import blocks, mix, rolling, split_words
from riskflow.session import ship_package

SHINGLE = 5
SIMILARITY = 0.8
# Similarity 0.8 of equally long shingle lists is a cosine of 0.89, so each of the 64 bits
# differs with chance 0.15: 9.7 bits on average, and 23 lie over four deviations beyond.
RADIUS = 23
ITEMS = 1 << 15
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1)


def simhash(sums: np.ndarray) -> np.ndarray:
    """Fingerprints as rows of eight bytes from summed signs, one column per bit."""
    return np.packbits(sums > 0, axis=-1)


def signs(shingles: np.ndarray) -> np.ndarray:
    """Each shingle as 64 values of plus or minus one."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


class BenchmarkIndex:
    """Shingles and multi-index SimHash blocks of a bounded list of items."""

    def __init__(self, texts: list[str | None], similarity: float = SIMILARITY):
        self.similarity = similarity
        words = split_words(pa.array(texts, pa.string()), fold_case=True)
        self.lengths = np.diff(words.bounds)
        self.shingles = [rolling(words.hashes[a:b], min(SHINGLE, max(b - a, 1)))
                         for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.counted = [np.unique(s, return_counts=True) for s in self.shingles]
        self.prints = np.array([simhash(signs(s).sum(0)) for s in self.shingles], np.uint8).reshape(-1, 8)
        close = _BYTE_BITS[np.arange(256)[:, None] ^ np.arange(256)] <= RADIUS // 8
        # for each byte place and value, the items whose byte is close, as packed bits
        self.close = np.stack([np.packbits(close[:, self.prints[:, place]], axis=1) for place in range(8)])
        self.sizes = {int(n): np.flatnonzero(self.lengths == n) for n in np.unique(self.lengths) if n > 0}
        self.known, self.marks = {}, {}
        for width in {min(SHINGLE, n) for n in self.sizes}:
            known = np.unique(np.concatenate([self.shingles[i] for n, items in self.sizes.items()
                                              if min(SHINGLE, n) == width for i in items]))
            self.known[width] = known
            self.marks[width] = np.zeros(1 << 20, bool)
            self.marks[width][known >> np.uint64(44)] = True

    def needed(self, size: int, window: int) -> int:
        """Shingles that a window of ``window`` shingles must share with an item of ``size`` words."""
        total = size - min(SHINGLE, size) + 1
        return int(np.ceil((total + window) * self.similarity / (1 + self.similarity) - 1e-9))

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, float]]:
        """``(text, item, first word, words, similarity)`` of each item's best window in each text."""
        words = split_words(texts, fold_case=True)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for width, known in self.known.items():
            sizes = [n for n in self.sizes if min(SHINGLE, n) == width]
            runs = rolling(words.hashes, width)
            hit = self.marks[width][runs >> np.uint64(44)]
            at = np.flatnonzero(hit)
            hit[at] = np.isin(runs[at], known)
            hits = np.concatenate([[0], np.cumsum(hit)])
            first, last = words.bounds[:-1], np.maximum(words.bounds[1:] - width + 1, words.bounds[:-1])
            last = np.minimum(last, len(runs))
            first = np.minimum(first, last)
            # the shortest window that can reach the similarity lies wholly within the item
            least = int(np.ceil((min(sizes) - width + 1) * self.similarity - 1e-9))
            for text in np.flatnonzero(hits[last] - hits[first] >= max(least, 1)).tolist():
                self._search_text(text, runs[first[text]:last[text]], hits[first[text]:last[text] + 1], sizes, best)
        lengths = np.diff(words.bounds)
        return [(text, item, start, int(min(self.lengths[item], lengths[text])), score)
                for (text, item), (score, start) in sorted(best.items())]

    def _search_text(self, text, runs, hits, sizes, best):
        for size in sizes:
            span = min(size - min(SHINGLE, size) + 1, len(runs))
            starts = np.flatnonzero(hits[span:] - hits[:-span] >= self.needed(size, span))
            for some in np.array_split(starts, -(-len(starts) // 256)) if len(starts) else ():
                prints = np.array([simhash(signs(runs[i:i + span]).sum(0)) for i in some.tolist()])
                found = np.bitwise_or.reduce([self.close[place][prints[:, place]] for place in range(8)])
                window, item = np.nonzero(np.unpackbits(found, axis=1, count=len(self.lengths)))
                near = (self.lengths[item] == size) & (_BYTE_BITS[prints[window] ^ self.prints[item]].sum(1) <= RADIUS)
                for w, i in zip(window[near].tolist(), item[near].tolist()):
                    start = int(some[w])
                    score = self._similarity(runs[start:start + span], i)
                    if score >= self.similarity and score > best.get((text, i), (0.0, 0))[0]:
                        best[text, i] = score, start

    def _similarity(self, window: np.ndarray, item: int) -> float:
        values, counts = np.unique(window, return_counts=True)
        known, weights = self.counted[item]
        _, a, b = np.intersect1d(values, known, assume_unique=True, return_indices=True)
        shared = int(np.minimum(counts[a], weights[b]).sum())
        return shared / (int(counts.sum() + weights.sum()) - shared)


def find_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                  key: str = "doc_id", items_at_once: int = ITEMS) -> DataFrame:
    """Rows ``(key, item_id, first_word, n_words, similarity)``: each item's best window per text."""
    kinds = [documents.schema[key].dataType, benchmark.schema["item_id"].dataType]
    schema = T.StructType([T.StructField(key, kinds[0]), T.StructField("item_id", kinds[1]),
                           T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("similarity", T.DoubleType())])

    def found_by(index) -> DataFrame:
        def run(batches):
            items, ids = index.value
            for batch in blocks(batches):
                rows = items.search(batch.column("text"))
                text, item, start, length, score = (np.array(c) for c in zip(*rows)) if rows else [np.zeros(0, int)] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(text)), ids.take(pa.array(item)), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(score, pa.float64())], schema.names)
        return documents.select(key, "text").mapInArrow(run, schema)

    return reduce(DataFrame.union, map(found_by, _indexes(documents.sparkSession, benchmark, similarity, items_at_once)))


def without_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                     items_at_once: int = ITEMS) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark item."""
    def cleaned_by(documents: DataFrame, index) -> DataFrame:
        def run(batches):
            for batch in blocks(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[row[0] for row in index.value[0].search(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))
        return documents.mapInArrow(run, documents.schema)

    return reduce(cleaned_by, _indexes(documents.sparkSession, benchmark, similarity, items_at_once), documents)


def _indexes(spark: SparkSession, benchmark: DataFrame, similarity: float, items_at_once: int):
    """Broadcast indexes of about ``items_at_once`` items each, with the items' ids."""
    ship_package(spark)
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    rounds = max(1, -(-items.count() // items_at_once))
    for number in range(rounds):
        share = items.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).toArrow()
        index = BenchmarkIndex(share["text"].to_pylist(), similarity)
        yield spark.sparkContext.broadcast((index, share["item_id"].combine_chunks()))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
