"""Packing tokenised documents into training sequences by multiway differencing.

Each document becomes its token ids and one end id.  Whole windows are cut off its front;
what is left is cut into equal pieces of at most a quarter window.  Groups of such pieces
are spread over their windows by Karmarkar-Karp differencing: the two partial partitions
with the largest imbalance are merged, the fullest window of one with the emptiest of the
other, until one near-equal partition remains.  If a window still exceeds its capacity the
group gets one window more.

Every task packs its own documents, a bounded group at a time, so nothing is shuffled and a
lost task is simply run again.

Defined results: a null or empty text is a document of the end id alone; repeated rows and
ids are packed like any others.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskflow.llm.token_ids import encoder, vocabulary
from riskflow.llm.words import blocks
from riskflow.session import ship_package

CAPACITY = 1024
END_ID = 0
GROUP_WINDOWS = 48
# Tokens left free in each window of a group, so that near-equal windows stay within capacity.
SLACK = 2


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Partition items into ``windows`` near-equal sums; returns the items of each window.

    A partial partition lists its used windows as ``(sum, items)``, fullest first, with
    ``items`` a nested pair that is flattened at the end.
    """
    if windows == 1 or not sizes:
        return [list(range(len(sizes)))] + [[]] * (windows - 1)
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        alone = max(windows - len(b), 0)
        merged = a[:alone] + b[:max(windows - len(a), 0)]
        merged += [(a[i][0] + b[windows - 1 - i][0], (a[i][1], b[windows - 1 - i][1])) for i in range(alone, len(a))]
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
    out = []
    for _, items in heap[0][2]:
        flat, open_ = [], [items]
        while open_:
            item = open_.pop()
            if isinstance(item, tuple):
                open_ += item
            else:
                flat.append(item)
        out.append(flat)
    return out + [[]] * (windows - len(out))


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity`` for the items, as few as differencing allows."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        parts = spread(sizes, windows)
        if all(sum(sizes[i] for i in part) <= capacity for part in parts):
            return [part for part in parts if part]
        windows += 1


def cuts(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: whole windows, then equal parts of the rest."""
    whole, rest = divmod(tokens, capacity)
    parts = -(-rest // max(capacity // 4, 1))
    return [capacity] * whole + [rest // parts + (i < rest % parts) for i in range(parts)]


FIELDS = {"start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long", "sequence_id": "long",
          "offset": "long"}


def pack(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, key: str = "doc_id",
         text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: ``key``, its place in the document and its place in a sequence.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file.  ``with_ids`` adds the piece's
    ids as little-endian unsigned 32-bit integers.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary(tokenizer))
    documents = documents.select(key, text)
    schema = T.StructType([documents.schema[key], *(T.StructField(name, T.LongType()) for name in FIELDS),
                           *([T.StructField("ids", T.BinaryType())] if with_ids else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        sequence = TaskContext.get().partitionId() << 36
        keys, rows, waiting, size = [], [], [], 0

        def close(group):
            nonlocal sequence
            for window in fill([rows[i][1] for i in group], capacity):
                offset = 0
                for i in sorted(window):
                    rows[group[i]][4:6] = sequence, offset
                    offset += rows[group[i]][1]
                sequence += 1

        def flush():
            nonlocal keys, rows, waiting, size
            done = [i for i, row in enumerate(rows) if row[4] >= 0]
            columns = [pa.array([keys[i] for i in done], key_type)]
            columns += [pa.array([rows[i][f] for i in done], pa.int64()) for f in range(len(FIELDS))]
            columns += [pa.array([rows[i][-1] for i in done], pa.binary())] if with_ids else []
            keys, rows = [keys[i] for i in waiting], [rows[i] for i in waiting]
            waiting = list(range(len(rows)))
            return pa.RecordBatch.from_arrays(columns, schema.names)

        key_type = None
        for batch in blocks(batches, text):
            key_type = batch.column(key).type
            for name, ids in zip(batch.column(key).to_pylist(), encode(batch.column(text))):
                ids = np.append(ids, END_ID).astype("<u4")
                start = 0
                for length in cuts(len(ids), capacity):
                    part = ids[start:start + length].tobytes()
                    row = [start, length, zlib.crc32(part), len(ids), -1, 0, part if with_ids else None]
                    if length == capacity:
                        row[4] = sequence
                        sequence += 1
                    elif size + length > GROUP_WINDOWS * (capacity - SLACK):
                        close(waiting)
                        waiting, size = [], 0
                    if length < capacity:
                        waiting.append(len(rows))
                        size += length
                    keys.append(name)
                    rows.append(row)
                    start += length
            yield flush()
        if waiting:
            close(waiting)
            waiting = []
            yield flush()

    return documents.mapInArrow(run, schema)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
