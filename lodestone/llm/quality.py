"""Quality classifier: logistic regression on hashed word n-grams, trained follow-the-regularised-leader.

A document's features are its words and word pairs, counted in a fixed number of hashed buckets and scaled
to length one. Runs of punctuation are words of their own, so markup and decoration count however
they are attached. Training visits labelled documents in a fixed pseudorandom order and updates one weight
vector by the follow-the-regularised-leader rule, which keeps weights of uninformative buckets at zero.
Scoring is a sparse dot product, made where the text is read: scoring never shuffles a document.

The fit uses at most ``max_examples`` labelled documents (those with the smallest hashed ids), which bounds
the one task that runs the sequential updates; every document is scored.

Defined results: null and empty texts have only the bias and score the share of good labels; rows with
null ``doc_id`` are scored too; without any usable label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.wordhash import WordHasher, runs, slices

BUCKETS = 1 << 18
MAX_EXAMPLES = 20_000
#: Passes over the examples: at least ``EPOCHS``, and more when there are few, up to about ``UPDATES`` updates.
EPOCHS = 2
UPDATES = 40_000

#: Step size, its damping, and the weights of the two penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.01, 0.01


def features(hasher: WordHasher, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(buckets, values)`` of each text: its words and word pairs, counted and scaled to length one."""
    words, offsets, _, _ = hasher(texts)
    single = (words % np.uint64(BUCKETS)).astype(np.uint32)
    double = (runs(words, 2, seed=7) % np.uint64(BUCKETS)).astype(np.uint32)
    out = []
    for a, z in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        buckets, n = np.unique(np.concatenate([single[a:z], double[a : max(a, z - 1)]]), return_counts=True)
        out.append((buckets, (n / max(1.0, float(np.sqrt(n @ n)))).astype(np.float32)))
    return out


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower=True, split_symbols=True)
    for batch in slices(batches):
        found = features(hasher, batch.column("text"))
        packed = [pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("place"), batch.column("label"), *packed], names=["place", "label", "buckets", "counts"]
        )


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The updates themselves: one pass over the examples for each epoch, on bounded arrays."""
    examples = []
    for batch in batches:
        for y, raw, counts in zip(*(batch.column(c).to_pylist() for c in ("label", "buckets", "counts"))):
            examples.append((float(y), np.frombuffer(raw, np.uint32), np.frombuffer(counts, np.float32)))
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for _ in range(max(EPOCHS, UPDATES // max(1, len(examples)))):
        for y, own, counts in examples:
            at, value = np.append(own, BUCKETS), np.append(counts, 1.0)
            g = (_logistic(_weights(z[at], n[at]) @ value) - y) * value
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * _weights(z[at], n[at])
            n[at] += g * g
    weights = _weights(z, n)
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["bucket", "weight"])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Weights by bucket (the last is the bias) from ``documents(doc_id, text)`` and ``labels(doc_id, label)``."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .select("doc_id", "label", F.xxhash64("doc_id").alias("place"))
        .orderBy("place", "doc_id")
        .limit(max_examples)
    )
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("place", "label", "text")
        .mapInArrow(_feature_batches, "place long, label double, buckets binary, counts binary")
        .repartition(1)
        .sortWithinPartitions("place", "label")
        .mapInArrow(_fit, "bucket long, weight double")
        .toPandas()
    )
    weights = np.zeros(BUCKETS + 1)
    weights[rows["bucket"].to_numpy(dtype=np.int64)] = rows["weight"].to_numpy()
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with ``score`` (0 to 1), computed from ``text`` alone; other columns pass through."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True, split_symbols=True)
        for batch in slices(batches):
            sums = [
                weights[at] @ value + weights[-1] for at, value in features(hasher, batch.column("text"))
            ]
            kept = [c for c in batch.schema.names if c != "score"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(_logistic(np.array(sums)))], names=[*kept, "score"]
            )

    kept = documents.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(score, f"{fields}, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds
