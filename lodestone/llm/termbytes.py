"""Exact words of a batch of texts, as slices of one byte array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lodestone.llm.wordhash import text_bytes


def words_of(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, starts, ends, offsets)``: text i owns words ``offsets[i]:offsets[i + 1]``.

    Words are maximal runs of bytes that are no ``separators``, with A-Z lower-cased. ``data`` holds them with
    one space after each, so that words in sequence are one slice as well. Nulls have no words.
    """
    kept = np.ones(256, dtype=bool)
    kept[list(separators)] = False
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] = lower[97:123]
    raw, edges = text_bytes(texts)
    inside = kept[raw]
    cut = np.ones(len(raw) + 1, dtype=bool)
    cut[1:-1] = inside[1:] != inside[:-1]
    cut[edges] = True
    begins = np.flatnonzero(inside & cut[:-1])
    lengths = np.flatnonzero(inside & cut[1:]) + 1 - begins
    ends = np.cumsum(lengths + 1) - 1
    data = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, dtype=np.uint8)
    data[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = lower[raw[inside]]
    return data, ends - lengths, ends, np.searchsorted(begins, edges)
