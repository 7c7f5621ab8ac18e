"""Token sequences written in a keyed training order, for sequential and resumable reads.

Documents are tokenised where they lie and dealt into groups by a hash of their key and text.
Within its group, sorted by key, documents are joined end to end and cut into sequences of one
fixed length.  A keyed Feistel permutation gives every sequence its slot in the global order:
it permutes the next power of four, and walks on from slots past the end until it meets a real
one, so the order is a bijection that any reader can recompute from the key.

Sequences are then partitioned by slot range and written as raw records of one fixed stride:
slot s is record ``s % shard_size`` of shard ``s // shard_size``, so a reader seeks to any slot
and a stopped run resumes there.  Neither the groups nor the order depend on how the input is
partitioned: the same documents give the same bytes in every run.

The tokenised sequences are stored once in the shared folder before their number is known;
only a count per group is gathered, for at most ``MAX_GROUPS`` groups.

Defined results: a null or empty text is a document of the end id alone; repeated rows are
kept; the last sequence of a group is filled up with end ids; an empty table gives no shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from riskflow.llm.links import stored
from riskflow.llm.token_ids import encoder, vocabulary
from riskflow.llm.words import blocks, mix
from riskflow.session import checkpoint_root, ship_package

LENGTH = 1024
SHARD_SIZE = 4096
END_ID = 0
ROUNDS = 4
GROUP_DOCUMENTS = 4096
MAX_GROUPS = 1 << 16
BATCH = 4096


def permute(slots: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed bijection of ``0 .. total - 1``."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(slots, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for i in range(ROUNDS):
            seed = np.uint64((key * 0x9E3779B97F4A7C15 + i * 0xD1342543DE82EF95) & 0xFFFFFFFFFFFFFFFF)
            left, right = right, left ^ (mix(right + seed) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def token_width(tokenizer: str | None = None) -> str:
    """The type of stored ids: 16 bits where the vocabulary fits them, else 32."""
    return "<u2" if Tokenizer.from_str(vocabulary(tokenizer)).get_vocab_size() <= 1 << 16 else "<u4"


def tokenised(documents: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids, end id included, with its group: ``(group, doc, tie, ids)``."""
    spark = documents.sparkSession
    ship_package(spark)
    shared, width = spark.sparkContext.broadcast(vocabulary(tokenizer)), token_width(tokenizer)
    groups = min(MAX_GROUPS, documents.count() // GROUP_DOCUMENTS + 1)
    tie = F.xxhash64(F.col(text))
    placed = documents.select(F.pmod(F.xxhash64(F.col(key), tie), F.lit(groups)).cast("int").alias("group"),
                              F.col(key).alias("doc"), tie.alias("tie"), F.col(text).alias("text"))
    schema = T.StructType([*placed.schema.fields[:3], T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(shared.value), np.array([END_ID], width).tobytes()
        for batch in blocks(batches):
            ids = [i.astype(width).tobytes() + end for i in encode.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], schema.names)

    return placed.mapInArrow(run, schema)


def sequences(documents: DataFrame, tokenizer: str | None = None, length: int = LENGTH, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Fixed-length sequences: ``(group, number, ids, docs)``.

    ``ids`` holds little-endian unsigned integers of :func:`token_width`.  ``docs`` lists each
    document in the sequence with its first position there and the number of its ids before it.
    """
    rows = tokenised(documents, tokenizer, key, text)
    width = np.dtype(token_width(tokenizer))
    stride = length * width.itemsize
    filling = np.full(length, END_ID, width).tobytes()
    place = T.StructType([T.StructField("doc", rows.schema["doc"].dataType), T.StructField("at", T.IntegerType()),
                          T.StructField("start", T.LongType())])
    schema = T.StructType([T.StructField("group", T.IntegerType()), T.StructField("number", T.LongType()),
                           T.StructField("ids", T.BinaryType()), T.StructField("docs", T.ArrayType(place))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None

        def packed(cut):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*cut), types)], schema.names)

        def documents_of():
            nonlocal types
            for batch in batches:
                types = types or [pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.struct(
                    [("doc", batch.column("doc").type), ("at", pa.int32()), ("start", pa.int64())]))]
                yield from zip(batch.column("group").to_pylist(), batch.column("doc").to_pylist(), batch.column("ids"))

        done = []
        for group, members in groupby(documents_of(), key=lambda row: row[0]):
            number, held, docs = 0, bytearray(), []
            for _, doc, ids in members:
                ids, start = memoryview(ids.as_buffer()), 0
                while start < len(ids):
                    docs.append({"doc": doc, "at": len(held) // width.itemsize, "start": start // width.itemsize})
                    part = ids[start:start + stride - len(held)]
                    held += part
                    start += len(part)
                    if len(held) == stride:
                        done.append((group, number, bytes(held), docs))
                        number, held, docs = number + 1, bytearray(), []
                        if len(done) == BATCH:
                            yield packed(done)
                            done = []
            if held:
                done.append((group, number, bytes(held) + filling[len(held):], docs))
        if done:
            yield packed(done)

    return rows.repartition("group").sortWithinPartitions("group", "doc", "tie").mapInArrow(run, schema)


def with_slots(cut: DataFrame, key: int = 0, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Sequences with their place in the order of ``key``: ``(slot, shard, ids, docs)``, unsorted.

    ``cut`` is the stored result of :func:`sequences`.
    """
    counts = cut.groupBy("group").agg(F.count("*").alias("n"))  # at most MAX_GROUPS rows
    before = F.sum("n").over(Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1))
    firsts = counts.select("group", F.coalesce(before, F.lit(0)).alias("first"))
    total = cut.count()

    @F.pandas_udf("long")
    def slot(index):
        import pandas as pd
        return pd.Series(permute(index.to_numpy(), total, key))

    return (cut.join(F.broadcast(firsts), "group")
            .select(slot(F.col("first") + F.col("number")).alias("slot"), "ids", "docs")
            .select("slot", F.expr(f"slot div {shard_size}").alias("shard"), "ids", "docs"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the ids of ``placed`` below ``folder``: one file per shard, one record per slot.

    A record is the ids of a sequence and a line feed, so all have the same stride.  Each task
    writes the whole shards of one slot range, in order.
    """
    shards = (placed.agg(F.max("shard")).first()[0] or 0) + 1
    parts = min(shards, max(1, int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    # Spark's text writer puts out the bytes of a value as they are
    records = placed.select("shard", "slot", F.col("ids").cast("string").alias("record"))
    (records.repartitionById(parts, F.expr(f"cast(shard * {parts} div {shards} as int)"))
     .sortWithinPartitions("shard", "slot").select("shard", "record")
     .write.partitionBy("shard").option("lineSep", "\n").option("compression", "none").text(folder))


def read_from(folder: str, slot: int, length: int = LENGTH, shard_size: int = SHARD_SIZE,
              width: str = "<u2") -> Iterator[np.ndarray]:
    """The ids of the sequences from ``slot`` on, in order, for a training process.

    Opens the slot's shard, seeks to its record and reads on; earlier records are not read.
    """
    system, root = fs.FileSystem.from_uri(folder)
    stride = length * np.dtype(width).itemsize + 1
    while True:
        found = system.get_file_info(fs.FileSelector(f"{root}/shard={slot // shard_size}", allow_not_found=True))
        shard = [file.path for file in found if file.base_name.startswith("part-")]
        if not shard:
            return
        with system.open_input_file(shard[0]) as records:
            records.seek(slot % shard_size * stride)
            while record := records.read(stride):
                yield np.frombuffer(record[:-1], width)
                slot += 1
        if slot % shard_size:
            return


def order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shards in the training order of key 0; returns what each slot holds."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    placed = with_slots(stored(sequences(documents), "sequences"))
    write_shards(placed, f"{checkpoint_root(spark)}/training-order/{uuid.uuid4().hex}")
    return placed
