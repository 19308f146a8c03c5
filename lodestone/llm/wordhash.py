"""Vectorised word hashing: turns a batch of texts into one flat array of 64-bit word hashes.

Operators that compare texts by word sequences (near duplicates, repeated passages) need every word of
every document as a number. Doing that one word at a time in Python would dominate their cost, so a
whole Arrow batch is hashed at once: separators are found with a lookup table over the UTF-8 bytes, and
each word's polynomial hash is read off one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

#: All ASCII characters but letters and digits.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())

#: Texts are hashed in slices of about this many bytes, which bounds a task's memory (about 60 bytes a byte).
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word; ``seed`` gives independent hashes."""
    with np.errstate(over="ignore"):
        z = x + _U((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
        z = (z ^ (z >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> _U(27))) * _U(0x94D049BB133111EB)
        return z ^ (z >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, _U(base), dtype=np.uint64)
    if n:
        out[0] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of texts; a word is a maximal run of bytes that are not separators.

    ``lower`` folds the letters A-Z only. With ``split_symbols`` a run also ends where ASCII punctuation
    meets letters or digits, so ``end***`` is two words. Nulls and empty texts have no words.
    """

    def __init__(self, separators: bytes = SPACES, lower: bool = False, split_symbols: bool = False):
        self.kind = np.ones(256, dtype=np.uint8)
        if split_symbols:
            symbols = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
            self.kind[symbols] = 2
        self.kind[list(separators)] = 0
        self.fold = np.arange(1, 257, dtype=np.uint64)
        if lower:
            self.fold[65:91] = self.fold[97:123]
        self.power = _powers(_BASE, 0)
        self.inverse = _powers(1, 0)

    def _grow(self, n: int) -> None:
        if len(self.power) < n:
            self.power = _powers(_BASE, n)
            self.inverse = _powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(hashes, offsets, starts, ends)``: text i owns words ``offsets[i]:offsets[i+1]``.

        ``starts`` and ``ends`` are byte positions in the concatenated texts (see ``text_bytes``).
        """
        data, edges = text_bytes(texts)
        self._grow(len(data) + 1)
        kind = self.kind[data]
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = kind[1:] != kind[:-1]
        cut[edges] = True
        inside = kind > 0
        starts = np.flatnonzero(inside & cut[:-1])
        ends = np.flatnonzero(inside & cut[1:]) + 1
        with np.errstate(over="ignore"):
            total = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(self.fold[data] * self.power[: len(data)], out=total[1:])
            hashes = mix((total[ends] - total[starts]) * self.inverse[starts], 1)
        return hashes, np.searchsorted(starts, edges), starts, ends


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 positions where texts begin and end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(edges) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def runs(hashes: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``k`` consecutive entries (``len - k + 1`` of them), order-sensitive."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(k if n else 0):
            out = out * _U(0xD6E8FEB86659FD93) + hashes[i : i + n]
    return mix(out, seed)


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``; one long text is never split."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(
            pc.fill_null(pc.binary_length(batch.column("text")), 0), dtype=np.int64
        )
        group = np.cumsum(lengths) // size
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(a, b - a)
