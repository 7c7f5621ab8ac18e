"""Removal of word passages that occur more than once in a corpus.

The documents are parsed relative to an index of all reference blocks, in the manner of
relative Lempel-Ziv: walking through a document, a factor grows for as long as the window
of ``span`` words at its end is found anywhere else in the corpus, and what such factors
cover is removed.  Every window is verified on its own, also those around the boundary of
two factors, so neighbouring factors copied from different places stay apart.

Looking up every window would shuffle the whole corpus several times over.  Each window is
therefore anchored at its smallest group of ``ANCHOR`` words, which any copy of the window
shares.  Only windows whose anchor repeats are indexed, and only windows in the index are
joined back to their text.

Defined results: a null text has no words; a text shorter than ``span`` keeps all its
words; of repeated passages, repeated rows included, no copy is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.llm.filters import HashBitmap
from riskflow.llm.links import stored
from riskflow.llm.words import Words, blocks, rolling, split_words
from riskflow.session import ship_package

SPAN = 35
ANCHOR = 8
_PLACE_BITS = 24


def anchors(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(window, anchor position, anchor hash)`` of every window that lies in one text.

    The anchor is the leftmost smallest word group of the window by the leading bits of its
    hash, which makes it a function of the window's words alone.
    """
    size = min(ANCHOR, span)
    groups = rolling(words.hashes, size)
    inside = np.zeros(len(words.hashes) + 1, np.int64)
    lengths = np.diff(words.bounds)
    long_enough = lengths >= span
    np.add.at(inside, words.bounds[:-1][long_enough], 1)
    np.add.at(inside, words.bounds[1:][long_enough] - span + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    if not len(windows):
        return windows, windows, groups[:0]
    place = np.uint64((1 << _PLACE_BITS) - 1)
    least = (groups & ~place) | (np.arange(len(groups), dtype=np.uint64) & place)
    reach, wanted = 1, span - size + 1
    while reach * 2 <= wanted:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if wanted > reach:
        least = np.minimum(least[:len(least) - (wanted - reach)], least[wanted - reach:])
    # positions were kept modulo 2 ** 24; the true one is the first at or after the window
    at = windows + ((least[windows] - windows.astype(np.uint64)) & place).astype(np.int64)
    return windows, at, groups[at]


def _repeats(documents: DataFrame, values: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Values found more than once over all texts; counts are summed per block first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found, count = np.unique(values(batch.column("text")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], ["hash", "n"])
    counted = documents.select("text").mapInArrow(run, "hash long, n long")
    return counted.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash")


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    index = np.flatnonzero(kept)
    counts = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    lengths = words.ends[index] - words.starts[index] + 1
    lengths[counts[1:][np.diff(counts) > 0] - 1] -= 1  # no space after a text's last word
    upto = np.concatenate([[0], np.cumsum(lengths)])
    source = np.repeat(words.starts[index] - upto[:-1], lengths) + np.arange(upto[-1])
    data = np.append(words.data, np.uint8(0x20))[source]
    gaps = upto[1:] - 1
    data[gaps[lengths > words.ends[index] - words.starts[index]]] = 0x20
    return pa.Array.from_buffers(pa.large_string(), len(counts) - 1,
                                 [None, pa.py_buffer(upto[counts].astype(np.int64)), pa.py_buffer(data)])


def remove_repeats(documents: DataFrame, span: int = SPAN, key: str = "doc_id") -> DataFrame:
    """Rows ``(key, n_words, n_removed, kept_text)`` for every row of ``documents``."""
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(key, "text")

    def anchor_hashes(texts: pa.Array) -> np.ndarray:
        _, at, hashes = anchors(split_words(texts), span)
        return hashes[np.flatnonzero(np.diff(at, prepend=-1))]

    repeated_anchor = spark.sparkContext.broadcast(HashBitmap(_repeats(rows, anchor_hashes), "hash"))

    def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
        start, _, anchor = anchors(words, span)
        start = start[repeated_anchor.value(anchor)]
        return start, rolling(words.hashes, span)[start]

    index = stored(_repeats(rows, lambda texts: windows(split_words(texts))[1]), "repeated-windows")
    repeated_window = spark.sparkContext.broadcast(HashBitmap(index, "hash"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            start, hashes = windows(words)
            found = repeated_window.value(hashes)
            start, hashes = start[found], hashes[found]
            text = np.searchsorted(words.bounds, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("content").take(pa.array(text)),
                 pa.array((start - words.bounds[text]).astype(np.int32))], ["hash", "content", "start"])

    # copies of one text share its content address, and so their factors
    content = F.xxhash64("text", F.length("text")).alias("content")
    located = rows.select("text", content).mapInArrow(locate, "hash long, content long, start int")
    factors = stored(located.join(index, "hash", "left_semi").groupBy("content")
                     .agg(F.collect_set("start").alias("starts")), "factors")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            starts = batch.column("starts")
            size = starts.value_lengths().fill_null(0).to_numpy()
            at = starts.flatten().to_numpy() + np.repeat(words.bounds[:-1], size)
            edges = np.bincount(at, minlength=len(words.hashes) + 1) \
                - np.bincount(at + span, minlength=len(words.hashes) + 1)
            covered = np.cumsum(edges)[:len(words.hashes)] > 0
            removed = np.concatenate([[0], np.cumsum(covered)])[words.bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(np.diff(words.bounds)), pa.array(np.diff(removed)),
                 _joined(words, ~covered).cast(batch.column("text").type)], schema.names)

    schema = T.StructType([documents.schema[key], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return (rows.withColumn("content", content).join(factors, "content", "left").select(key, "text", "starts")
            .mapInArrow(remove, schema))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere in the corpus."""
    cleaned = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
