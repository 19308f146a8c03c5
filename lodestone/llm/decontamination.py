"""Finds documents that hold benchmark items, also reworded ones, by latent semantic retrieval.

Passages become TF-IDF vectors over hashed words, with document frequencies counted over the whole corpus. The
benchmark's passages are dealt into blocks, and a singular value decomposition of each block gives a latent
space. A block has no more passages than a space has columns, so every passage lies wholly inside the space of
its block, whatever the benchmark's size. Every document is cut into overlapping passages that are folded into
the spaces and compared with the benchmark passages by cosine. This is only the candidate search: each
candidate is checked on the words themselves. A document holds an item if a long common subsequence covers
most of the item's words; a shorter one is enough when the item's answer, its last words, is there as well.

Exact copies do not depend on that search: every item's word sequence is also looked up directly, by the hash
of a few of its rarest neighbouring words. Items of fewer than ``LEAST_WORDS`` words are only found this way,
as a part of so few words says nothing.

The documents are scanned once for every ``SCAN_ITEMS`` benchmark items, which bounds a task's memory.

Defined results: null texts and texts without words match nothing; rows without an id are left out; repeated
rows give each pair once; an empty benchmark gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.store import stored
from lodestone.llm.wordhash import PUNCTUATION, WordHasher, runs, slices

FEATURES = 1 << 18

#: Columns of a latent space, and the most passages it is made from.
DIMENSIONS = 192

#: Documents are read in cells of this many words; a passage is two cells, so passages overlap by half.
CELL_WORDS = 16

#: Benchmark items are cut into equal passages of at most this many words. Wherever a passage of more than 46
#: words is copied, a passage of the document lies wholly inside the copy.
PART_WORDS = 64

#: Weight of words that all texts hold; rarer words have more.
LEAST_WEIGHT = 0.1

#: Least cosine of a candidate.
COSINE = 0.25

#: Shares of an item's words that the common subsequence must cover: alone, and along with the answer.
COVERED = 0.75
COVERED_WITH_ANSWER = 0.5
ANSWER_WORDS = 6
LEAST_WORDS = 8

#: Most words of an item that are hashed together to look its word sequence up; a power of two.
KEY_WORDS = 8

#: Bits of the table that tells which hashes are worth a search.
KEY_BITS = 20

#: Benchmark items compared in one scan of the documents.
SCAN_ITEMS = 1024

#: Cells folded together, which bounds the memory of the words' rows.
FOLD_CELLS = 512


def _frequency_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each feature occurs; the last entry counts the texts."""
    hasher, total = WordHasher(PUNCTUATION, lower=True), np.zeros(FEATURES + 1, dtype=np.int64)
    for batch in slices(batches):
        words, offsets, _, _ = hasher(batch.column("text"))
        owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        pairs = np.sort(owner * FEATURES + (words % np.uint64(FEATURES)).astype(np.int64))
        once = pairs[np.diff(pairs, prepend=-1) > 0] % FEATURES
        total[:FEATURES] += np.bincount(once, minlength=FEATURES)
        total[FEATURES] += batch.num_rows
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["feature", "n"])


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """The weight of every feature, from all texts of ``documents``."""
    counts = (
        documents.select("text").mapInArrow(_frequency_batches, "feature long, n long")
        .groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    )
    table = np.zeros(FEATURES + 1)
    table[counts["feature"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy()
    return np.maximum(LEAST_WEIGHT, np.log((2 + table[FEATURES]) / (1 + table[:FEATURES])))


def _cells(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(words, offsets, cell starts, text of each cell)``; a cell is up to ``CELL_WORDS`` words of one text."""
    words, offsets, _, _ = hasher(texts)
    sizes = np.diff(offsets)
    cells = -(-sizes // CELL_WORDS)
    owner = np.repeat(np.arange(len(sizes)), cells)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    return words, offsets, offsets[:-1][owner] + within * CELL_WORDS, owner


@dataclass
class LatentSpace:
    """Folds word features into latent dimensions: ``rows[lookup[feature]]``; the last row is zero.

    ``passages`` are the folded benchmark passages that the space is made from, ``items`` their items.
    """

    lookup: np.ndarray
    rows: np.ndarray
    passages: np.ndarray
    items: np.ndarray

    def fold(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The sum of the words' rows from each start to the next, at most ``CELL_WORDS`` words."""
        out = np.zeros((len(starts), self.rows.shape[1]), dtype=self.rows.dtype)
        places = np.append(self.lookup[features], len(self.rows) - 1)
        ends = np.append(starts[1:], len(features))
        for a in range(0, len(starts), FOLD_CELLS):
            first, end, part = starts[a : a + FOLD_CELLS], ends[a : a + FOLD_CELLS], out[a : a + FOLD_CELLS]
            for k in range(CELL_WORDS):
                part += self.rows[places[np.where(first + k < end, first + k, len(features))]]
        return out


def latent_spaces(texts: pa.Array, idf: np.ndarray) -> list[LatentSpace]:
    """One latent space for every ``DIMENSIONS`` passages of the benchmark texts.

    Its columns are the right singular vectors of the passages' TF-IDF vectors, all that are not zero.
    """
    words, offsets, _, _ = WordHasher(PUNCTUATION, lower=True)(texts)
    features = (words % np.uint64(FEATURES)).astype(np.int64)
    parts = -(-np.diff(offsets) // PART_WORDS)
    owner = np.repeat(np.arange(len(parts)), parts)
    within = np.arange(len(owner)) - (np.cumsum(parts) - parts)[owner]
    starts = offsets[:-1][owner] + within * np.diff(offsets)[owner] // parts[owner]
    sizes = np.diff(np.append(starts, len(words)))
    spaces = []
    for a in range(0, len(starts), DIMENSIONS):
        n = sizes[a : a + DIMENSIONS]
        row = np.repeat(np.arange(len(n)), n)
        own = features[starts[a : a + DIMENSIONS][row] + np.arange(len(row)) - (np.cumsum(n) - n)[row]]
        used, place = np.unique(own, return_inverse=True)
        vectors = np.zeros((len(n), len(used)))
        np.add.at(vectors, (row, place), idf[own])
        length = np.sqrt(np.bincount(row, np.square(idf[own]), len(n)))
        vectors /= np.maximum(length, 1e-6)[:, None]
        _, values, right = np.linalg.svd(vectors, full_matrices=False)
        right = right[values > 1e-9 * max(values.max(), 1e-300)]
        lookup = np.full(FEATURES, len(used), dtype=np.int32)
        lookup[used] = np.arange(len(used))
        rows = np.vstack([right.T * idf[used][:, None], np.zeros(len(right))]).astype(np.float32)
        spaces.append(LatentSpace(lookup, rows, (vectors @ right.T).astype(np.float32), owner[a : a + DIMENSIONS]))
    return spaces


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence of two word lists, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in text:
        hit = row & places.get(w, 0)
        if hit:
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _candidates(
    features: np.ndarray, starts: np.ndarray, owner: np.ndarray, spaces: list[LatentSpace], idf: np.ndarray
) -> list[tuple[int, int]]:
    """``(cell, item)`` where the passage that begins with the cell is near one of the item's passages.

    A passage is two neighbouring cells, over the length of its whole TF-IDF vector. Words outside the
    benchmark's vocabulary vanish in the latent space but still lengthen a vector, so a passage that shares
    only common words with the benchmark stays far from it.
    """
    mass = np.concatenate(([0.0], np.cumsum(np.square(idf[features]))))
    mass = np.diff(mass[np.append(starts, len(features))])[:, None]
    length = np.sqrt(np.maximum(_pairs(mass, owner), 1e-12)).astype(np.float32)
    found = set()
    for space in spaces:
        folded = _pairs(space.fold(features, starts), owner) / length
        some = np.flatnonzero(folded.any(axis=1))
        at, which = np.nonzero(folded[some] @ space.passages.T >= COSINE)
        found.update(zip(some[at].tolist(), space.items[which].tolist()))
    return sorted(found)


def best_cover(item: list[int], region: list[int]) -> tuple[float, bool]:
    """``(share of the item's words covered, whether its answer is there)`` in the best part of ``region``.

    Parts are half as long again as the item and overlap by most of their length: a longer text would match
    the common words of any item.
    """
    n, answer = len(item), item[-ANSWER_WORDS:]
    wide, best = n + n // 2, (0.0, False)
    everywhere = set(region)
    if sum(w in everywhere for w in item) < COVERED_WITH_ANSWER * n:
        return best
    for low in range(0, max(1, len(region) - wide + n // 4 + 1), max(1, n // 4)):
        part = region[low : low + wide]
        known = set(part)
        if sum(w in known for w in item) < COVERED_WITH_ANSWER * n:
            continue
        covered = common_subsequence(item, part) / n
        if covered > best[0]:
            best = (covered, common_subsequence(answer, part) == len(answer))
    return best


class ExactSequences:
    """Finds the places where items stand word for word."""

    def __init__(self, items: list[np.ndarray], idf: np.ndarray):
        self.items = items
        self.keys: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for i, item in enumerate(items):
            if len(item):
                k = min(KEY_WORDS, 1 << len(item).bit_length() - 1)
                weight = np.convolve(idf[(item % np.uint64(FEATURES)).astype(np.int64)], np.ones(k), "valid")
                at = int(weight.argmax())
                key = int(runs(item[at : at + k], k)[0])
                self.keys.setdefault(k, {}).setdefault(key, []).append((i, at))
        self.known = {k: np.zeros(1 << KEY_BITS, dtype=bool) for k in self.keys}
        for k, keys in self.keys.items():
            self.known[k][np.array(list(keys), dtype=np.uint64) >> np.uint64(64 - KEY_BITS)] = True

    def find(self, words: np.ndarray, edges: np.ndarray) -> set[tuple[int, int]]:
        """``(text, item)`` for texts that own the words from each edge to the next."""
        found = set()
        for k, keys in self.keys.items():
            hashes = runs(words, k)
            at = np.flatnonzero(self.known[k][hashes >> np.uint64(64 - KEY_BITS)])
            at = at[np.argsort(hashes[at], kind="stable")]
            values, first = np.unique(hashes[at], return_index=True)
            for key, places in zip(values.tolist(), np.split(at, first[1:])):
                for i, skipped in keys.get(key, ()):
                    item, start = self.items[i], places - skipped
                    text = np.searchsorted(edges, places, "right") - 1
                    whole = (start >= edges[text]) & (start + len(item) <= edges[text + 1])
                    start, text = start[whole], text[whole]
                    for j, word in enumerate(item):
                        same = words[start + j] == word
                        start, text = start[same], text[same]
                    found.update((d, i) for d in np.unique(text).tolist())
        return found


def _matches(items: list[tuple[int, str]], idf: np.ndarray):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, wanted = WordHasher(PUNCTUATION, lower=True), pa.array([t for _, t in items], pa.string())
        spaces = latent_spaces(wanted, idf)
        words, offsets, _, _ = hasher(wanted)
        sequences = [words[a:z] for a, z in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        exact, texts = ExactSequences(sequences, idf), [s.tolist() for s in sequences]
        for batch in slices(batches):
            own, edges, cells, doc = _cells(hasher, batch.column("text"))
            features = (own % np.uint64(FEATURES)).astype(np.int64)
            ids, copies = batch.column("doc_id").to_pylist(), exact.find(own, edges)
            rows = [(ids[d], items[i][0], 1.0, True) for d, i in sorted(copies)]
            for cell, i in _candidates(features, cells, doc, spaces, idf):
                item, d = texts[i], int(doc[cell])
                if len(item) < LEAST_WORDS or (d, i) in copies:
                    continue
                low = max(int(edges[d]), int(cells[cell]) - len(item))
                high = min(int(edges[d + 1]), int(cells[cell]) + 2 * CELL_WORDS + len(item))
                covered, answer = best_cover(item, own[low:high].tolist())
                if covered >= (COVERED_WITH_ANSWER if answer else COVERED):
                    rows.append((ids[d], items[i][0], covered, answer))
            yield pa.RecordBatch.from_pylist([dict(zip(_FOUND.names, r)) for r in rows], schema=_FOUND)

    return match


def _pairs(cells: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Each cell plus the next one of the same text."""
    out = cells.copy()
    same = np.flatnonzero(owner[1:] == owner[:-1])
    out[same] += cells[same + 1]
    return out


_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("covered", pa.float64()), ("answer", pa.bool_())])


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, covered, answer)``: benchmark items found in ``documents(doc_id, text)``.

    ``covered`` is the share of the item's words in the common subsequence; ``answer`` tells whether the
    item's last words are all there.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = stored(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
        .where("item_id IS NOT NULL AND text IS NOT NULL").distinct(),
        "items",
    )
    scans = -(-items.count() // SCAN_ITEMS)
    if not scans:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, covered double, answer boolean")
    idf = inverse_frequencies(texts)
    found = None
    for k in range(scans):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == k).collect()
        part = texts.mapInArrow(
            _matches([(r.item_id, r.text) for r in rows], idf),
            "doc_id long, item_id long, covered double, answer boolean",
        )
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.max("answer").alias("answer"))
