"""Ranked lexical search: the best documents for each of many search items, found by a dual-tree search.

A document scores by the search terms that it holds: rare terms count more, repeats count less and less, and
long documents are held back. Instead of scoring every document for every item, both sides form hierarchies
whose nodes hold the highest value of each term among their members. The highest values of two nodes give a
bound that no document below the one can exceed for any item below the other. Where it stays under the
weakest of the items' current k-th scores, the whole batch of pairs is left out, and no result is lost.

Texts are read once: their counts of search terms are stored, and give both the statistics and the search.
Each task searches its own documents, and the best of all tasks are merged. Items are searched in blocks of a
bounded number of distinct terms; an item whose own text has more is a block of its own.

Scores are whole numbers below 2^53, which the sums over doubles keep exact.

Defined results: null, empty and termless texts are not found and find nothing. Equal rows among the items
count once; equal rows among the documents are ranked each. Documents without ``doc_id`` count in the
statistics, but are not returned.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.llm.store import stored
from lodestone.llm.termbytes import words_of
from lodestone.llm.wordhash import PUNCTUATION, slices

#: Distinct terms of one block of items.
BLOCK_TERMS = 1 << 15

#: Cells (documents times terms) of one tree of documents, children of a node, items of a leaf.
TREE_CELLS, FANOUT, LEAF_ITEMS = 1 << 21, 4, 8

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}

COUNTS = "doc_id {id}, n long, terms array<int>, counts array<int>"


def item_terms(text: str | None) -> list[str]:
    """The distinct terms of an item, in order."""
    return sorted(set(_TERM.findall((text or "").translate(_LOWER))))


def item_blocks(items: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[list[tuple[object, list[str]]]]:
    """The items as ``(item_id, terms)`` in blocks; the driver holds one block at a time."""
    block, known = [], set()
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        terms = item_terms(row["text"])
        if not terms:
            continue
        if block and len(known.union(terms)) > block_terms:
            yield block
            block, known = [], set()
        block.append((row["item_id"], terms))
        known.update(terms)
    if block:
        yield block


def term_counts(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Each document with its number of terms ``n`` and its counts of the terms of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array([f"{term} " for term in vocabulary], pa.large_string())
        for batch in slices(batches):
            data, starts, _, offsets = words_of(batch.column("text"), PUNCTUATION)
            edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
            words = pa.LargeStringArray.from_buffers(len(starts), edges, pa.py_buffer(data))
            term = pc.fill_null(pc.index_in(words, known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            n = np.diff(offsets)
            owner = np.repeat(np.arange(len(n)), n)
            held, times = np.unique((owner * len(vocabulary) + term)[term >= 0], return_counts=True)
            lists = pa.array(np.searchsorted(held, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n),
                    pa.ListArray.from_arrays(lists, pa.array((held % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32))),
                ],
                ["doc_id", "n", "terms", "counts"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, COUNTS.format(id=id_type))


@dataclass(frozen=True)
class Statistics:
    """What a score needs to know of all documents: how many hold terms, all their terms, and term weights."""

    documents: int
    terms: int
    weights: np.ndarray


def statistics(counted: DataFrame, n_terms: int) -> Statistics:
    """Document frequencies of the block's terms (at most one row each) and totals."""
    total = counted.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    documents = total["documents"]
    frequency = np.zeros(n_terms, dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()]
    return Statistics(documents, total["terms"] or 0, np.array(weights, dtype=np.float64))


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """A hierarchy over rows: each level holds the column maxima of ``FANOUT`` rows of the one below."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT), axis=0))
    return levels


class ItemTree:
    """A hierarchy over a block of items; a node is a range of items with the union of their terms."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray):
        # Items that share their rarest term are neighbours, so that a node's union stays small.
        self.order = sorted(range(len(terms)), key=lambda i: (-weights[terms[i]].max(), int(terms[i][0]), i))
        self.terms = [terms[i] for i in self.order]
        self.weights = weights
        self.root = self._node(0, len(terms))

    def _node(self, a: int, b: int) -> tuple:
        union = np.unique(np.concatenate(self.terms[a:b]))
        if b - a <= LEAF_ITEMS:
            factors = np.zeros((len(union), b - a))
            for i in range(a, b):
                factors[np.searchsorted(union, self.terms[i]), i - a] = self.weights[self.terms[i]]
            return a, b, union, factors, ()
        middle = (a + b) // 2
        return a, b, union, None, (self._node(a, middle), self._node(middle, b))


class TopScores:
    """The ``k`` best documents of every item so far: by score, then by smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = [np.zeros(0)] * items
        self.ids: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * items
        #: Documents must reach this score to enter an item's list; at least 1, as 0 is no match.
        self.floor = np.ones(items)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor[item]
        if not good.any():
            return
        scores = np.concatenate([self.scores[item], scores[good]])
        ids = np.concatenate([self.ids[item], ids[good]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores[item], self.ids[item] = scores[best], ids[best]
        if len(best) == self.k:
            self.floor[item] = scores[best[-1]]


class DocumentTree:
    """A hierarchy over documents; ``impacts`` holds a row for each and a column for each term of the block."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, weights: np.ndarray):
        # Documents whose weightiest term is the same are neighbours.
        order = np.argsort((impacts * weights).argmax(axis=1), kind="stable")
        self.ids = ids[order]
        self.levels = _levels(impacts[order])
        self.weights = weights
        self.scored = 0

    def search(self, items: ItemTree, top: TopScores) -> int:
        """Adds the documents to ``top``; returns how many pairs of item and document were scored."""
        self._visit(items.root, len(self.levels) - 1, np.arange(len(self.levels[-1])), top)
        return self.scored

    def _below(self, level: int, rows: np.ndarray) -> np.ndarray:
        inside = (rows[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return inside[inside < len(self.levels[level - 1])]

    def _score(self, node: tuple, rows: np.ndarray, top: TopScores) -> None:
        a, b, union, factors, _ = node
        scores = self.levels[0][rows[:, None], union] @ factors
        self.scored += scores.size
        for i in range(a, b):
            top.add(i, scores[:, i - a], self.ids[rows])

    def _visit(self, node: tuple, level: int, rows: np.ndarray, top: TopScores) -> None:
        a, b, union, factors, children = node
        if children:
            bounds = self.levels[level][rows[:, None], union] @ self.weights[union]
            rows = rows[bounds >= top.floor[a:b].min()]
            if len(rows):
                deeper = level > 1
                rows = self._below(level, rows) if deeper else rows
                for child in children:
                    self._visit(child, level - deeper, rows, top)
            return
        # Few items are left: each has its own bound.
        bounds = self.levels[level][rows[:, None], union] @ factors
        alive = (bounds >= top.floor[a:b]).any(axis=1)
        rows, bounds = rows[alive], bounds[alive]
        if level > 1 and len(rows):
            self._visit(node, level - 1, self._below(level, rows), top)
        elif level == 1 and len(rows):
            # The most promising batches come first, and raise the scores that the others must reach.
            first = np.unique(np.argmax(bounds, axis=0))
            self._score(node, self._below(1, rows[first]), top)
            bounds[first] = -1
            rest = rows[(bounds >= top.floor[a:b]).any(axis=1)]
            if len(rest):
                self._score(node, self._below(1, rest), top)
        elif len(rows):
            self._score(node, rows, top)


def impact_rows(
    n: np.ndarray, terms: pa.ListArray, counts: pa.ListArray, known: Statistics
) -> np.ndarray:
    """How much each term counts in each document: more for repeats, less in long documents."""
    out = np.zeros((len(n), len(known.weights)))
    held = terms.flatten().to_numpy().astype(np.int64)
    times = counts.flatten().to_numpy().astype(np.int64)
    length = np.diff(terms.offsets.to_numpy())
    share = 100 - 90 + (90 * n * known.documents) // max(known.terms, 1)
    owner = np.repeat(np.arange(len(n)), length)
    out[owner, held] = (1_000_000_000 * times) // (1000 * times + 8 * share[owner])
    return out


def search_block(counted: DataFrame, terms: list[np.ndarray], known: Statistics, k: int) -> DataFrame:
    """``(item, doc_id, score)``: each task's ``k`` best documents of every item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ItemTree(terms, known.weights)
        top = TopScores(len(terms), k)
        size = max(FANOUT, TREE_CELLS // len(known.weights))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                n = part.column("n").to_numpy()
                impacts = impact_rows(n, part.column("terms"), part.column("counts"), known)
                DocumentTree(ids, impacts, known.weights).search(tree, top)
        item = np.repeat(tree.order, [len(s) for s in top.scores])
        ids, scores = np.concatenate(top.ids), np.concatenate(top.scores).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    id_type = counted.schema["doc_id"].dataType.simpleString()
    wanted = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    return wanted.mapInArrow(search, f"item long, doc_id {id_type}, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best-scoring documents of every item, ties by smaller id."""
    spark = documents.sparkSession
    types = (items.schema["item_id"].dataType.simpleString(), documents.schema["doc_id"].dataType.simpleString())
    schema = "item_id {}, rank int, doc_id {}, score long".format(*types)
    found = None
    for block in item_blocks(items, block_terms):
        vocabulary = sorted({term for _, terms in block for term in terms})
        place = {term: i for i, term in enumerate(vocabulary)}
        terms = [np.array([place[t] for t in own]) for _, own in block]
        counted = stored(term_counts(documents, vocabulary), "term-counts")
        best = search_block(counted, terms, statistics(counted, len(vocabulary)), k)
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item long, item_id {types[0]}")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        part = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], schema) if found is None else found
