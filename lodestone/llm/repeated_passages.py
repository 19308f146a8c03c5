"""Removes passages that an earlier document already has, by looking up every window of 13 words.

A window that a document with a smaller id also has is repeated, and all its words go. Windows that touch or
overlap make up one passage, so every shared run of 13 words or more is found in full.

The index of windows is spread over the cluster by content. Every window of 13 words picks one
four-word anchor inside it, by smallest hash; equal windows pick equal anchors, so all places where a
passage occurs send the windows around an anchor to the same task, where the smallest document that holds
each window is found. Neighbouring anchors share a passage between them, so each window is judged by itself
and a passage is put together again where its parts touch. An anchor with its windows travels as one row.

Windows that occur twice among the texts read together are settled before the shuffle, so a passage that
stands in a third of all documents sends a few rows from each task and not one from each document.

Defined results: windows are judged on the documents as given, not on what is left of them; null, empty and
short texts keep all words; rows without ``doc_id`` are left out; repeated rows have one id, so neither
removes words from the other. Windows are compared by 104 bits of hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.wordhash import WordHasher, mix, runs, slices, text_bytes

WINDOW_WORDS = 13
ANCHOR_WORDS = 4

#: Bytes that travel for each window, beside the eight of its anchor.
_TAIL = 5

_INDEX = "anchor long, doc_id long, start int, windows binary"
_SPANS = "doc_id long, start int, n int"


def _first_docs(groups: list[np.ndarray], docs: np.ndarray) -> np.ndarray:
    """For each entry, the smallest document among the entries that agree in all ``groups``."""
    order = np.lexsort([docs, *groups])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for g in groups:
        new[1:] |= g[order][1:] != g[order][:-1]
    out = np.empty_like(docs)
    out[order] = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else docs
    return out


def _pieces(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of the stretches in which no key changes."""
    n = len(keys[0])
    cut = np.ones(n, dtype=bool)
    if n:
        cut[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.flatnonzero(cut)
    return first, np.diff(np.append(first, n))


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows by anchor; those already found in an earlier text of the slice come without their hashes."""
    hasher = WordHasher()
    for batch in slices(batches):
        words, offsets, _, _ = hasher(batch.column("text"))
        if len(words) < WINDOW_WORDS:
            continue
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        start = np.arange(len(words)) - offsets[:-1][owner]
        at = np.flatnonzero(start + WINDOW_WORDS <= sizes[owner])
        if not len(at):
            continue
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[owner[at]]
        windows = runs(words, WINDOW_WORDS)[at]
        anchors = runs(words, ANCHOR_WORDS, seed=5)
        inside = np.lib.stride_tricks.sliding_window_view(anchors, WINDOW_WORDS - ANCHOR_WORDS + 1)
        anchor_at = at + inside.argmin(axis=1)[at]
        repeated = _first_docs([windows], docs) < docs
        first, n = _pieces(anchor_at, repeated, at - np.arange(len(at)))
        tails = windows.view(np.uint8).reshape(-1, 8)[:, :_TAIL].reshape(-1)
        edges = (np.append(first, len(at)) * _TAIL).astype(np.int32)
        known = repeated[first]
        payload = pa.Array.from_buffers(
            pa.binary(), len(first), [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(tails.tobytes())]
        )
        anchor = anchors[anchor_at[first]]
        spread = mix(docs[first].view(np.uint64) + start[at[first]].astype(np.uint64), 9)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.where(known, spread, anchor).view(np.int64)),
                pa.array(docs[first]),
                pa.array(np.where(known, -1 - start[at[first]], start[at[first]]).astype(np.int32)),
                pa.array([b"\0" * int(k) if r else p.as_py() for k, r, p in zip(n, known, payload)], pa.binary())
                if known.any() else payload,
            ],
            names=["anchor", "doc_id", "start", "windows"],
        )


def _repeated_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that an earlier document holds, from index rows sorted by anchor and document.

    Rows of one anchor may go on in the next batch; what carries over is each window's first document. As
    documents come in order, no later batch can hold a smaller one.
    """
    carry = (np.zeros(0, np.int64), np.zeros((0, _TAIL), np.uint8), np.zeros(0, np.int64))
    for batch in batches:
        anchor, docs, start = (batch.column(i).to_numpy() for i in range(3))
        payload = batch.column(3)
        edges = np.frombuffer(payload.buffers()[1], dtype=np.int32)[payload.offset : payload.offset + len(payload) + 1]
        data = np.frombuffer(payload.buffers()[2] or b"", dtype=np.uint8)[edges[0] : edges[-1]]
        known = start < 0
        size = np.diff(edges)
        n = np.where(known, size, size // _TAIL)
        if known.any():
            yield _spans(docs[known], -1 - start[known], n[known])
            data = data[np.repeat(~known, size)]
            anchor, docs, start, n = anchor[~known], docs[~known], start[~known], n[~known]
        if not len(anchor):
            continue
        row = np.repeat(np.arange(len(anchor)), n)
        tails = np.concatenate([carry[1], data.reshape(-1, _TAIL)])
        keys = np.concatenate([carry[0], anchor[row]])
        owners = np.concatenate([carry[2], docs[row]])
        wide = np.zeros((len(tails), 8), dtype=np.uint8)
        wide[:, :_TAIL] = tails
        hashes = wide.view(np.int64).reshape(-1)
        firsts = _first_docs([hashes, keys], owners)
        old = len(carry[0])
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        hit = firsts[old:] < docs[row]
        if hit.any():
            at, own = place[hit], docs[row][hit]
            first, length = _pieces(own, at - np.arange(len(at)))
            yield _spans(own[first], at[first], length)
        last = np.flatnonzero(keys == anchor[-1])
        _, once = np.unique(hashes[last], return_index=True)
        last = last[once]
        carry = (keys[last], tails[last], firsts[last])


def _spans(docs: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(docs), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n"])


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in slices(batches):
        words, offsets, starts, ends = hasher(batch.column("text"))
        data, edges = text_bytes(batch.column("text"))
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            for s in spans or ():
                change[offsets[i] + s["start"]] += 1
                change[offsets[i] + s["start"] + s["n"] + WINDOW_WORDS - 1] -= 1
        gone = np.cumsum(change)[:-1] > 0
        text_end = np.repeat(edges[1:], np.diff(offsets))
        shown = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(shown, starts[~gone], 1)
        np.add.at(shown, np.minimum(ends + 1, text_end)[~gone], -1)
        shown = np.cumsum(shown)[: len(data)] > 0
        spaced = data.copy()
        spaced[hasher.kind[data] == 0] = 0x20
        texts = [
            spaced[a:z][shown[a:z]].tobytes().strip(b" ") for a, z in zip(edges[:-1].tolist(), edges[1:].tolist())
        ]
        removed = np.concatenate(([0], np.cumsum(gone)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(offsets).astype(np.int64)),
                pa.array((removed[offsets[1:]] - removed[offsets[:-1]]).astype(np.int64)),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                pa.array([t.decode("utf-8", "replace") for t in texts]),
            ],
            names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: runs of window starts (word number, count) found in documents with smaller ids."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return (
        texts.mapInArrow(_index_batches, _INDEX)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(_repeated_batches, _SPANS)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256, kept_text)``: each document without its repeated passages.

    ``kept_text`` has the kept words joined by single spaces; ``kept_sha256`` is the digest of its UTF-8.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return texts.join(repeated_spans(documents).hint("merge"), "doc_id", "left").mapInArrow(
        _kept_batches, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
