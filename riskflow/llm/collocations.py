"""Phrases whose words keep company: counted exactly, found with Misra-Gries summaries.

Most word sequences of a corpus occur a few times and need no exact count.  The first pass
deals hashes of all sequences over partitions, and each partition keeps a Misra-Gries
summary.  Tasks send what they have counted in one go, as summaries can be merged.  Whenever
a summary outgrows its capacity, a count that its smallest entries don't reach is taken off
all entries; what was taken off so far bounds the error of every count.  Once the capacity
exceeds the partition's mass divided by the threshold, the error stays below the threshold.
A summary that would pass it grows instead, so no frequent sequence is ever lost.  The
second pass counts the surviving sequences exactly, by their words.

A sequence is scored by the share of its parts' occurrences that it makes up, for the least
favourable place to cut it.  Sequences that mostly occur inside a longer one are dropped.

Defined results: A-Z equal a-z; a null text is empty; a null language is ``und``; documents
without words add nothing; equal rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.llm.filters import HashBitmap
from riskflow.llm.links import stored
from riskflow.llm.words import blocks, mix, text_bytes
from riskflow.session import ship_package

THRESHOLD = 10
COVERED_PERCENT = 50
TOP = 2000
#: Entries that a summary may hold before anything is taken off: 16 bytes each.
CAPACITY = 1 << 19
#: Entries that a task gathers before it sends them.
GATHERED = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True


class Phrases:
    """The distinct words and sequences of two and three words of a block of texts, counted.

    Words are numbered by a dictionary and sequences by the numbers of their words, so
    counting never relies on hashes.
    """

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, offsets = text_bytes(texts)
        data = _LOWER[data]
        solid = ~_GAP[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(solid & (edge[:-1] | np.append(True, ~solid[:-1])[:len(data)]))
        ends = np.flatnonzero(solid & (edge[1:] | np.append(~solid[1:], True)[:len(data)])) + 1
        letters = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(letters), pa.py_buffer(data[solid])]).dictionary_encode()
        spoken = languages.fill_null("und").dictionary_encode()
        text = np.searchsorted(offsets, starts, "right") - 1
        language = spoken.indices.to_numpy()[text].astype(np.int64)
        # a term is a word of one language
        keys, term, self.term_count = np.unique(language << 32 | words.indices.to_numpy(), return_inverse=True, return_counts=True)
        self.words, self.languages = words.dictionary.take(pa.array(keys & 0xFFFFFFFF)), spoken.dictionary
        self.language = keys >> 32
        piece = text + np.searchsorted(np.flatnonzero(_BREAK[data]), starts)
        joined = piece[1:] == piece[:-1]
        at = np.flatnonzero(joined)
        pairs, slot, self.pair_count = np.unique(term[at] << 32 | term[at + 1], return_inverse=True, return_counts=True)
        self.pairs = np.stack([pairs >> 32, pairs & 0xFFFFFFFF])
        next_joined = np.flatnonzero(np.diff(at) == 1)
        triples, self.triple_count = np.unique(slot[next_joined] << 32 | term[at[next_joined] + 2], return_counts=True)
        self.triples = np.concatenate([self.pairs[:, triples >> 32], [triples & 0xFFFFFFFF]])

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the pairs and of the triples, equal for equal sequences everywhere."""
        seeds = [xxhash.xxh3_64_intdigest(name.encode()) for name in self.languages.to_pylist()]
        words = np.array([xxhash.xxh3_64_intdigest(word) for word in self.words.to_pylist()], np.uint64)
        words = mix(words ^ np.array(seeds, np.uint64)[self.language]) if len(words) else words
        follow = lambda first, second: mix(first * np.uint64(0x9FB21C651E98DF25) + words[second])
        first, second, third = self.triples
        return follow(words[self.pairs[0]], self.pairs[1]), follow(follow(words[first], second), third)

    def rows(self, parts: np.ndarray, counts: np.ndarray, kept: np.ndarray) -> pa.RecordBatch:
        """Language, phrase, number of words and count of the sequences at ``kept``."""
        parts = parts[:, kept]
        phrase = pc.binary_join_element_wise(*(self.words.take(pa.array(part)) for part in parts), pa.scalar(b" ", pa.large_binary()))
        return pa.RecordBatch.from_arrays(
            [self.languages.take(pa.array(self.language[parts[0]])).cast(pa.string()), phrase.cast(pa.binary()).cast(pa.string()),
             pa.array(np.full(parts.shape[1], len(parts))), pa.array(counts[kept])], ["lang", "phrase", "size", "n"])


def _added(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One entry per distinct hash, with the sum of its counts."""
    hashes, counts = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """A Misra-Gries summary that never loses what occurs ``threshold`` times or more."""

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.error = threshold, capacity, 0
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def merge(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((hashes, counts))
        if sum(len(part) for part, _ in self.waiting) > self.capacity:
            self.settle()

    def settle(self) -> None:
        parts = [(self.hashes, self.counts), *self.waiting]
        self.waiting = []
        self.hashes, self.counts = _added(*map(list, zip(*parts)))
        while len(self.hashes) > self.capacity:
            at = len(self.counts) - self.capacity - 1
            excess = int(np.partition(self.counts, at)[at])
            if self.error + excess >= self.threshold:
                self.capacity *= 2  # the mass is more than the capacity was meant for
                continue
            self.error += excess
            left = self.counts > excess
            self.hashes, self.counts = self.hashes[left], self.counts[left] - excess

    def frequent(self) -> np.ndarray:
        """Hashes that may occur ``threshold`` times; none that does is missing."""
        self.settle()
        return self.hashes[self.counts + self.error >= self.threshold]


def _summaries(parts: int):
    """Counts of hashed sequences, one row of raw arrays per partition they belong to."""
    def send(gathered):
        hashes, counts = _added(*map(list, zip(*gathered)))
        part = hashes % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        part, hashes, counts = part[order], hashes[order], counts[order]
        edges = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)]).tolist() + [len(part)]
        spans = list(zip(edges[:-1], edges[1:]))
        return pa.RecordBatch.from_arrays(
            [pa.array(part[edges[:-1]].astype(np.int64)), pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())], ["part", "hashes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in blocks(batches):
            found = Phrases(batch.column("text"), batch.column("lang"))
            gathered += zip(found.hashes(), (found.pair_count, found.triple_count))
            if sum(len(hashes) for hashes, _ in gathered) > GATHERED:
                yield send(gathered)
                gathered = []
        if gathered:
            yield send(gathered)
    return run


def _survivors(threshold: int, capacity: int):
    def run(batches):
        summary = Summary(threshold, capacity)
        for batch in batches:
            for hashes, counts in zip(batch.column("hashes"), batch.column("counts")):
                summary.merge(np.frombuffer(hashes.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(summary.frequent().view(np.int64))], ["hash"])
    return run


def frequent_phrases(texts: DataFrame, threshold: int = THRESHOLD, capacity: int = CAPACITY) -> DataFrame:
    """Exact counts per language of words and of sequences of two and three words.

    ``texts`` has ``text`` and ``lang``.  Rows ``(lang, phrase, size, n)`` with ``n`` of at
    least ``threshold``, and one row of size 0 per language with its number of words.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts = texts.select("text", "lang")
    # a text has fewer sequences than bytes
    mass = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), mass // (threshold * capacity) + 1)
    dealt = texts.mapInArrow(_summaries(parts), "part long, hashes binary, counts binary").repartition(parts, "part")
    survivors = stored(dealt.mapInArrow(_survivors(threshold, capacity), "hash long"), "frequent-hashes")
    known = spark.sparkContext.broadcast(HashBitmap(survivors, "hash", survivors.count()))

    def count(batches):
        for batch in blocks(batches):
            found = Phrases(batch.column("text"), batch.column("lang"))
            pairs, triples = (np.flatnonzero(known.value(hashes)) for hashes in found.hashes())
            every = np.arange(len(found.language))
            yield found.rows(every[None], found.term_count, every)
            yield found.rows(found.pairs, found.pair_count, pairs)
            yield found.rows(found.triples, found.triple_count, triples)
            words = np.bincount(found.language, found.term_count, len(found.languages)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [found.languages.cast(pa.string()), pa.array([""] * len(words), pa.string()), pa.array(np.zeros(len(words), np.int64)),
                 pa.array(words)], ["lang", "phrase", "size", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, size long, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= threshold) | (F.col("size") == 0))


def collocations(texts: DataFrame, threshold: int = THRESHOLD, covered_percent: int = COVERED_PERCENT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of its parts at the least favourable cut, the language's number of words ``n``, and
    ``score``, ``1000000 * a * a / (l * r)`` rounded down.
    """
    counts = stored(frequent_phrases(texts, threshold), "phrase-counts")
    phrases = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    longer = (phrases.where(F.size("words") == 3)
              .select("lang", "a", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    cuts = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True)))
            .select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                    part(F.col("k") + 1, F.size("words")).alias("rest")))
    parts = counts.where("size > 0").select("lang", "phrase", "n")
    scored = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"])
              .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
              .withColumn("score", F.expr("(cast(a as decimal(38, 0)) * a * 1000000) div (cast(l as decimal(38, 0)) * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
