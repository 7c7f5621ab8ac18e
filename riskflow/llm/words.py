"""Word and shingle fingerprints of Arrow text columns, computed column-wise with NumPy.

A word is a run of bytes other than space and the control characters tab to carriage
return.  A word's fingerprint is the sum of one pseudo-random 64-bit number per byte and place,
so a block of texts needs a handful of array passes and no Python object per word.  The
numbers follow no rule that texts could follow too, so different words share a fingerprint
by chance only, however alike or regular they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_SLICE = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLACES = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def place_values(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A pseudo-random number for each value (below 2 ** 16) at its place in a sequence."""
    return mix((places.astype(np.uint64) + np.uint64(1)) << np.uint64(16) | values.astype(np.uint64))


def _place_table(fold_case: bool) -> np.ndarray:
    """:func:`place_values` of all bytes at the first places; white space weighs nothing."""
    byte = np.arange(256)
    if fold_case:
        byte[ord("A"):ord("Z") + 1] += 32
    table = place_values(np.tile(byte, _PLACES), np.repeat(np.arange(_PLACES), 256))
    table.reshape(_PLACES, 256)[:, _SPACE] = 0
    return table


_TABLES = {True: _place_table(True), False: _place_table(False)}


def _byte_values(data: np.ndarray, places: np.ndarray, fold_case: bool) -> np.ndarray:
    values = _TABLES[fold_case][np.minimum(places, _PLACES - 1) << 8 | data]
    far = np.flatnonzero(places >= _PLACES)
    if len(far):
        far = far[~_SPACE[data[far]]]
        byte = data[far]
        if fold_case:
            byte = byte + np.uint8(32) * ((byte >= 65) & (byte <= 90))
        values[far] = place_values(byte, places[far])
    return values


@dataclass
class Words:
    """The words of a block of texts: text i owns words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray      # UTF-8 bytes of the block
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray    # uint64 fingerprint of each word
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null reads as empty."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, whole rows only."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find and fingerprint the words of ``texts``; ``fold_case`` equates A-Z with a-z."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    last = solid
    last[:-1] &= ~solid[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        origin = int(starts[i])
        j = max(int(np.searchsorted(ends, origin + _SLICE, "right")), i + 1)
        if ends[i] - origin > _SLICE:  # one word longer than a slice
            hashes[i] = sum((_byte_values(data[at:min(at + _SLICE, ends[i])], np.arange(at, min(at + _SLICE, ends[i])) - origin, fold_case)
                             .sum(dtype=np.uint64) for at in range(origin, int(ends[i]), _SLICE)), np.uint64(0))
        else:
            at = starts[i:j] - origin
            span = int(ends[j - 1] - origin)
            places = np.arange(span) - np.repeat(at, np.diff(at, append=span))
            hashes[i:j] = np.add.reduceat(_byte_values(data[origin:origin + span], places, fold_case), at)
        i = j
    return Words(data, starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of ``size`` neighbouring values (ignores text borders).

    Runs are built by doubling, so the cost grows with the logarithm of ``size``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, covered, power, length = None, 0, hashes, 1
    rest = size
    while rest:
        if rest & 1:
            part = power[covered:covered + n]
            out = part.copy() if out is None else mix(out * np.uint64(0xD6E8FEB86659FD93) + part)
            covered += length
        rest >>= 1
        if rest:
            power = mix(power[:len(power) - length] * np.uint64(0xA0761D6478BD642F) + power[length:])
            length *= 2
    return out


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, its sorted distinct ``size``-word shingles.

    A text of fewer words has its whole word sequence as the only shingle; one without
    words has none.
    """
    runs = rolling(words.hashes, size)
    for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - begin >= size:
            found = np.sort(runs[begin:end - size + 1])
            fresh = np.empty(len(found), bool)
            fresh[0] = True
            np.not_equal(found[1:], found[:-1], out=fresh[1:])
            yield found[fresh]
        elif end > begin:
            yield mix(rolling(words.hashes[begin:end], end - begin) + np.uint64(end - begin))
        else:
            yield words.hashes[:0]
