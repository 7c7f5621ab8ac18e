"""Fill-in-the-middle examples made with piece tables.

A document becomes a list of pieces, each a range of a buffer that never changes: its own
text, or the sentinels.  Cutting splits a piece, arranging permutes pieces, and both hashing
and writing stream over them, so no intermediate text is ever built.  Restoring cuts the
arranged text at its sentinels and applies the inverse permutation.

A text is cut between units: runs of letters A-Z and a-z, and single other characters.  The
cuts follow from a hash of the document's key, so every run gives the same examples.

Defined results: a null text is empty; an empty text, or one that holds a sentinel, stays
plain; a null key counts as an empty one; equal rows give equal examples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskflow.llm.words import blocks, text_bytes
from riskflow.session import ship_package

SENTINELS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = (0, 3), (3, 6), (6, 9)
#: Each form as its sentinels, in order, with the part of the text that follows each:
#: 0 the prefix, 1 the middle, 2 the suffix.
FORMS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
PERCENT_ARRANGED = 90
PERCENT_SUFFIX_FIRST = 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class PieceTable:
    """A text as pieces ``(buffer, start, end)`` of unchanging buffers."""

    def __init__(self, text: memoryview):
        self.buffers = (text, memoryview(SENTINELS))
        self.pieces = [(0, 0, len(text))]

    def cut(self, at: int) -> None:
        """Split the last piece in two at a position of its buffer."""
        buffer, start, end = self.pieces.pop()
        self.pieces += [(buffer, start, at), (buffer, at, end)]

    def arrange(self, form: str) -> None:
        """Order prefix, middle and suffix as ``form`` says, each behind its sentinel."""
        self.pieces = [piece for sentinel, part in FORMS[form] for piece in ((1, *sentinel), self.pieces[part])]

    def restore(self, form: str) -> None:
        """Undo :meth:`arrange` on a table over the arranged text."""
        text = bytes(self.buffers[0])
        for sentinel, _ in FORMS[form]:
            found = text.index(SENTINELS[slice(*sentinel)], self.pieces[-1][1])
            self.cut(found)
            self.cut(found + sentinel[1] - sentinel[0])
        # an empty piece, then a sentinel before each part
        parts = {part: self.pieces[2 * i + 2] for i, (_, part) in enumerate(FORMS[form])}
        self.pieces = [parts[part] for part in range(3)]

    def stream(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield self.buffers[buffer][start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.stream():
            digest.update(part)
        return digest.hexdigest()


def draws(key: int | None, seed: int) -> list[int]:
    """Four pseudo-random 32-bit numbers for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def _strings(tables: list[PieceTable]) -> pa.Array:
    parts = [b"".join(table.stream()) for table in tables]
    return pa.array(parts, pa.binary()).cast(pa.string())


def arranged(documents: DataFrame, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """One example per row of ``documents``.

    Columns: the key, ``n`` units, ``form`` (plain, psm or spm), ``prefix_chars`` and
    ``middle_chars`` (null when plain), ``output`` and ``output_sha256``.
    """
    def run(batches):
        for batch in blocks(batches):
            data, offsets = text_bytes(batch.column("text"))
            character = (data & 0xC0) != 0x80
            letter = _LETTER[data]
            unit = character.copy()
            unit[1:] &= ~(letter[1:] & letter[:-1])
            unit[offsets[:-1][offsets[:-1] < len(data)]] = True
            starts = np.flatnonzero(unit)
            bounds = np.searchsorted(starts, offsets).tolist()
            view, ends = memoryview(data), offsets.tolist()
            tables, columns = [], []
            for i, doc in enumerate(batch.column("key").to_pylist()):
                begin, end = ends[i], ends[i + 1]
                table, n = PieceTable(view[begin:end]), bounds[i + 1] - bounds[i]
                first, second, arrange, suffix_first = draws(doc, seed)
                text = bytes(view[begin:end])
                form, sizes = "plain", (None, None)
                if text and arrange % 100 < PERCENT_ARRANGED and not any(s in text for s in (b"<P>", b"<S>", b"<M>")):
                    form = "spm" if suffix_first % 100 < PERCENT_SUFFIX_FIRST else "psm"
                    at = [end if cut == n else int(starts[bounds[i] + cut])
                          for cut in sorted((first % (n + 1), second % (n + 1)))]
                    sizes = [int(np.count_nonzero(character[a:b])) for a, b in ((begin, at[0]), at)]
                    for cut in at:
                        table.cut(cut - begin)
                    table.arrange(form)
                tables.append(table)
                columns.append((n, form, *sizes, table.sha256()))
            n, form, prefix, middle, digest = zip(*columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), _strings(tables), pa.array(digest)],
                [key, "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])
    ship_package(documents.sparkSession)
    rows = documents.selectExpr(f"cast(`{key}` as bigint) as key", "text")
    return rows.mapInArrow(run, f"`{key}` long, n long, form string, prefix_chars long, middle_chars long, "
                                "output string, output_sha256 string")


def restored(examples: DataFrame) -> DataFrame:
    """The rows of :func:`arranged` with the original text, rebuilt from ``output`` and ``form``.

    Adds ``restored`` and ``restored_sha256``.
    """
    def run(batches):
        for batch in blocks(batches, "output"):
            tables = []
            data, offsets = text_bytes(batch.column("output"))
            for form, begin, end in zip(batch.column("form").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                table = PieceTable(memoryview(data)[begin:end])
                if form != "plain":
                    table.restore(form)
                tables.append(table)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _strings(tables), pa.array([table.sha256() for table in tables])],
                [*batch.schema.names, "restored", "restored_sha256"])
    added = [T.StructField(name, T.StringType()) for name in ("restored", "restored_sha256")]
    return examples.mapInArrow(run, T.StructType([*examples.schema, *added]))


def arranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, each proven to restore its text."""
    examples = arranged(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return restored(examples).drop("output", "restored")
