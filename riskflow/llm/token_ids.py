"""Token ids of text columns from a byte-level BPE vocabulary file.

Texts repeat their words far more than their sentences.  A block of texts is therefore
cut into the vocabulary's pre-tokens with array operations, and only pre-tokens that this
worker has not met are merged into ids.  Merging single pre-tokens is the work of
``tiktoken``, whose ranks are the ids of the same vocabulary file.  Texts outside the range
that the cut covers (characters past U+02FF, spelled-out special tokens) go whole to the
``tokenizers`` library, which defines the ids everywhere.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from riskflow.llm.words import mix, place_values

_COVERED = 0x300
_LETTER, _NUMBER, _BLANK, _OTHER = range(4)
_SLICE = 1 << 16
_KNOWN_PIECES = 800_000


def _kinds() -> np.ndarray:
    kinds = np.full(_COVERED, _OTHER, np.uint8)
    for code in range(_COVERED):
        major = unicodedata.category(chr(code))[0]
        kinds[code] = {"L": _LETTER, "N": _NUMBER}.get(major, _OTHER)
    kinds[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0]] = _BLANK
    return kinds


_KIND = _kinds()
_PLACES = 64
_TABLE = place_values(np.tile(np.arange(_COVERED), _PLACES), np.repeat(np.arange(_PLACES), _COVERED))


def vocabulary(path: str | None = None) -> str:
    """The text of a ``tokenizers`` JSON file; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def merge_ranks(vocab: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by raw bytes; the file writes each byte as one printable character."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    return {bytes(byte_of[char] for char in token): rank for token, rank in vocab.items()}


@lru_cache(maxsize=2)
def encoder(text: str) -> "PieceEncoder":
    """The encoder of a vocabulary, kept for the life of a Python worker."""
    return PieceEncoder(text)


def piece_starts(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of concatenated texts start.

    ``texts`` marks the first character of each text.  Pre-tokens are runs of letters,
    of digits or of other characters, each with at most one space before it; the endings
    of English contractions; and the white space left over.
    """
    kind = _KIND[codes]
    start = texts.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # the last blank before a text's next word stands alone, or joins the word if a space
    last = np.flatnonzero((kind[:-1] == _BLANK) & (kind[1:] != _BLANK) & ~texts[1:])
    start[last] = True
    start[last[codes[last] == 0x20] + 1] = False
    quote = np.flatnonzero((codes[:-1] == 0x27) & start[:-1] & (kind[1:] == _LETTER) & ~texts[1:])
    if len(quote):
        one = codes[quote + 1]
        at = np.minimum(quote + 2, len(codes) - 1)
        two = np.where((quote + 2 < len(codes)) & ~texts[at], codes[at], 0)
        pair = (np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, np.where(pair, 2, 0))
        quote, length = quote[length > 0], length[length > 0]
        start[quote + 1] = False
        after = quote + 1 + length
        start[after[after < len(codes)]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes Arrow string arrays, remembering the ids of the pre-tokens met so far."""

    def __init__(self, text: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(text)
        content = json.loads(text)
        self.special = [token["content"] for token in content["added_tokens"]]
        vocab = {token: rank for token, rank in content["model"]["vocab"].items() if token not in self.special}
        pieces = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=merge_ranks(vocab), special_tokens={})
        self.merge = pieces.encode_ordinary
        self._forget()

    def _forget(self):
        self.known: dict[int, int] = {}
        self.first, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without special tokens; none for a null or empty text."""
        plain = [text or "" for text in texts.to_pylist()]
        joined = "".join(plain)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.cumsum([0, *map(len, plain)])
        far = np.add.reduceat(np.append(codes >= _COVERED, False), bounds[:-1]) * (np.diff(bounds) > 0) > 0 \
            if len(plain) else np.zeros(0, bool)
        for token in self.special:
            if token in joined:
                far |= np.array([token in text for text in plain])
        out: list[np.ndarray] = [self.pool[:0]] * len(plain)
        whole = np.flatnonzero(far).tolist()
        for i, found in zip(whole, self.tokenizer.encode_batch([plain[i] for i in whole], add_special_tokens=False)):
            out[i] = np.array(found.ids, np.uint32)
        if whole:
            plain = ["" if skip else text for skip, text in zip(far.tolist(), plain)]
            joined = "".join(plain)
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            bounds = np.cumsum([0, *map(len, plain)])
        if joined:
            ids, ends = self._encode_covered(joined, codes, bounds)
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                out[i] = ids[ends[i]:ends[i + 1]]
        return out

    def _encode_covered(self, joined: str, codes: np.ndarray, bounds: np.ndarray):
        first = np.zeros(len(codes), bool)
        first[bounds[:-1][bounds[:-1] < len(codes)]] = True
        starts = piece_starts(codes, first)
        ends = np.append(starts[1:], len(codes))
        hashes, i = np.empty(len(starts), np.uint64), 0
        while i < len(starts):
            j = max(int(np.searchsorted(ends, starts[i] + _SLICE, "right")), i + 1)
            for k in range(i, j) if ends[j - 1] - starts[i] > _SLICE else ():  # one piece longer than a slice
                hashes[k] = hash(joined[starts[k]:ends[k]]) & 0xFFFFFFFFFFFFFFFF
            if ends[j - 1] - starts[i] <= _SLICE:
                # summed over the places in the piece, so equal pieces hash alike anywhere
                at = starts[i:j] - starts[i]
                place = np.arange(ends[j - 1] - starts[i]) - np.repeat(at, ends[i:j] - starts[i:j])
                part = codes[starts[i]:ends[j - 1]]
                value = _TABLE[np.minimum(place, _PLACES - 1) * _COVERED + part]
                far = np.flatnonzero(place >= _PLACES)
                value[far] = place_values(part[far], place[far])
                hashes[i:j] = np.add.reduceat(value, at)
            i = j
        distinct, where, slot = np.unique(mix(hashes), return_index=True, return_inverse=True)
        if len(self.known) > _KNOWN_PIECES:
            self._forget()
        keys = distinct.tolist()
        fresh = [i for i, key in enumerate(keys) if key not in self.known]
        if fresh:
            begin, end = starts[where[fresh]].tolist(), ends[where[fresh]].tolist()
            found = [self.merge(joined[a:b]) for a, b in zip(begin, end)]
            length = np.fromiter(map(len, found), np.int64, len(found))
            for place, i in enumerate(fresh, len(self.first)):
                self.known[keys[i]] = place
            self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(length) - length])
            self.length = np.concatenate([self.length, length])
            self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(found), np.uint32, length.sum())])
        place = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[slot]
        length = self.length[place]
        upto = np.concatenate([[0], np.cumsum(length)])
        ids = self.pool[np.repeat(self.first[place] - upto[:-1], length) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, bounds)]
