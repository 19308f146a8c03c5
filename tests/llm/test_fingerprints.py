"""Fingerprints against true similarities, on small made-up rows that include odd ones."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestone.llm.fingerprints import fingerprints, likeness


def similarity(one: str, other: str) -> float:
    a, b = (Counter(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in (one, other))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


@pytest.fixture(scope="module")
def pairs():
    """Pairs of texts from alike to unlike, with repeated words, so that weights matter."""
    rng = random.Random(5)
    out = []
    for k in range(120):
        base = [f"w{min(int(rng.expovariate(0.05)), 90)}" for _ in range(rng.randint(5, 300))]
        other = [w if rng.random() > k / 120 else f"v{rng.randrange(50)}" for w in base]
        out.append((" ".join(base), "\n".join(rng.sample(other, len(other)))))
    return out


@pytest.mark.parametrize("samples,tolerance", [(32, 0.075), (256, 0.03)])
def test_likeness_estimates_the_generalised_jaccard_similarity(spark, pairs, samples, tolerance):
    rows = [(k, side, text) for k, pair in enumerate(pairs) for side, text in enumerate(pair)]
    found = fingerprints(spark.createDataFrame(rows, "_text long, side int, text string"), ["_text", "side"], samples)
    sides = found.groupBy("_text").agg(*(F.max(F.when(F.col("side") == s, F.col("fingerprint"))).alias(f"f{s}") for s in (0, 1)))
    got = {r[0]: r[1] for r in sides.select("_text", likeness(F.col("f0"), F.col("f1"))).collect()}
    errors = [got[k] - similarity(*pair) for k, pair in enumerate(pairs)]
    assert len(got) == len(pairs)
    assert sum(abs(e) for e in errors) / len(errors) < tolerance
    assert abs(sum(errors)) / len(errors) < tolerance / 2


def test_fingerprints_of_odd_rows(spark):
    long_text = " ".join(f"word{i % 7000}" for i in range(50_000))
    texts = [None, "", " \t\n", "one two", "two  one\n", "one two", "one two two", "Ünï 日本", long_text, long_text + " "]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, "one two", "x", "y"), (3, "other", "x", "y"), (None, "one two", "x", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, _word string")
    got = fingerprints(documents, ["doc_id"]).collect()
    assert len(got) == len(rows) - 1
    prints = {r.doc_id: r.fingerprint for r in got if r.doc_id != 3}
    assert prints[0] == prints[1] == prints[2] == ""
    assert prints[4] == prints[5] == prints[None] != prints[6] and len(prints[5]) == 128
    assert {r.fingerprint for r in got if r.doc_id == 3} > {prints[5]}
    assert prints[8] == prints[9] and prints[7] != ""
    assert fingerprints(documents.limit(0), ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        fingerprints(documents, ["doc_id"], 12)


def test_likeness_of_texts_without_words(spark):
    row = spark.range(1).select(*(likeness(F.lit(a), F.lit(b)) for a, b in [("", ""), ("", "ABCD"), ("ABCD", ""), ("ABCD0000", "ABCD1111")]))
    assert tuple(row.first()) == (1.0, 0.0, 0.0, 0.5)
