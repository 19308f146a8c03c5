"""Importance resampling and ranked search against plain versions, on small rows that include odd ones.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lodestone.llm.importance import MATRIX_BYTES, checksums, resample
from lodestone.llm.ranked_search import DocumentTree, ItemTree, TopScores, rank_documents

WORDS = ["the", "of", "and", "Über", "naïve", "x2", "tree", "river", "stone", "MOON", "日本", "cart", "l0ng" * 30]
SCHEMA = "doc_id long, text string, score string, rank string, n string, bucket string"


def text(rng: random.Random, n: int) -> str:
    marks = [" ", " ", ", ", "\n", "-", "..."]
    return "".join(WORDS[min(int(rng.expovariate(0.3)), len(WORDS) - 1)] + rng.choice(marks) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    odd = [None, "", " -\t- ", "the", "The  THE", "!", text(rng, 20_000)]
    texts = odd + [text(rng, rng.randint(1, 80)) for _ in range(150)]
    return [(3 * i + 1, t) for i, t in enumerate(texts + texts[20:30])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    texts = ["the river and the stone", "moon MOON tree", None, "", "unheardof", "日本 cart über of", "of"]
    return spark.createDataFrame(list(enumerate([*texts, *(f"tree x2 word{i}" for i in range(20))])), "item_id long, text string")


def words(value: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_checksums_equal_the_standard_ones():
    rng = random.Random(1)
    data = rng.randbytes(5000)
    starts = [rng.randrange(4000) for _ in range(300)]
    lengths = [rng.choice([0, 1, 2, 7, MATRIX_BYTES, MATRIX_BYTES + 1, 900]) for _ in starts]
    got = checksums(np.frombuffer(data, dtype=np.uint8), np.array(starts), np.array(lengths))
    assert got.tolist() == [zlib.crc32(data[s : s + n]) for s, n in zip(starts, lengths)]


def plain_resample(rows, target):
    def buckets(value):
        own = words(value)
        return [zlib.crc32(f.encode()) % 10_000 for f in own + [f"{a} {b}" for a, b in zip(own, own[1:])]]

    found = {i: buckets(t) for i, t in rows}
    s, t = Counter(b for f in found.values() for b in f), Counter(b for x in target for b in buckets(x))
    n_s, n_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    out = {}
    for i, f in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in f]
        weight = sum(gains) // len(gains) if gains else 0
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    long_enough = sorted((i for i, t in rows if len(words(t)) >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(long_enough[: len(long_enough) * 25 // 100], 1):
        out[i][3] = rank
    return {i: tuple(r) for i, r in out.items()}


def test_importance_resampling_matches_a_plain_version(documents, items, rows):
    want = plain_resample(rows, [r.text for r in items.collect()])
    got = resample(documents, items).collect()
    assert len(got) == len(rows) and {r[0]: tuple(r[1:]) for r in got} == want
    assert sum(r[3] is not None for r in want.values()) > 10


def test_importance_resampling_of_empty_tables_and_rows_without_id(spark, documents, items):
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, items).count() == 0
    assert resample(documents, empty.selectExpr("doc_id AS item_id", "text")).where("rank IS NOT NULL").count() > 10
    nameless = spark.createDataFrame([(None, "the tree " * 20)] * 8, "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in resample(nameless, items).collect()) == [0] * 6 + [1, 2]


def plain_ranking(rows, items, k=10):
    counts = {i: Counter(words(t)) for i, t in rows}
    n_documents, n_terms = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    out = []
    for item, value in items:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n_documents // max(n_terms, 1)
            weight = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1))) for t in set(words(value))}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items() if c[t]), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [5, 1 << 15])
def test_ranked_search_matches_a_plain_version(documents, items, rows, block_terms):
    want = plain_ranking(rows, [tuple(r) for r in items.collect()])
    assert len(want) > 100
    assert sorted(map(tuple, rank_documents(documents, items, block_terms=block_terms).collect())) == want
    assert sorted(map(tuple, rank_documents(documents, items.union(items), block_terms=block_terms).collect())) == want


def test_ranked_search_of_empty_tables_and_rows_without_id(spark, documents, items):
    assert rank_documents(spark.createDataFrame([], SCHEMA), items).count() == 0
    assert rank_documents(documents, items.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "the tree"), (5, "river")], "doc_id long, text string")
    assert {r.doc_id for r in rank_documents(nameless, items).collect()} == {5}


def test_tree_search_leaves_out_batches_and_loses_nothing():
    rng = np.random.default_rng(4)
    n_terms, weights = 60, np.full(60, 100.0)
    terms = [np.array([i, i + 1, i + 2]) for i in range(0, 57, 3)]
    tree, top = ItemTree(terms, weights), TopScores(len(terms), 3)
    scored, everything = 0, []
    for block in range(6):
        impacts = np.zeros((400, n_terms))
        impacts[np.arange(400), rng.integers(0, n_terms, 400)] = rng.integers(1, 1000, 400)
        ids = np.arange(400) + 400 * block
        everything.append(impacts)
        scored += DocumentTree(ids, impacts, weights).search(tree, top)
    whole = np.concatenate(everything)
    for place, item in enumerate(tree.order):
        scores = whole[:, terms[item]] @ weights[terms[item]]
        best = np.lexsort((np.arange(len(scores)), -scores))[:3]
        assert top.ids[place].tolist() == best.tolist()
    assert scored < 0.5 * len(whole) * len(terms)
