"""Importance resampling: draws the documents whose words look most like those of a target text collection.

Every run of one or two words is a feature, and a feature's CRC-32 puts it into one of 10,000 buckets. A
bucket's gain is the logarithm of how much more often the target uses it than the documents do; a document's
weight is the mean gain of its features. Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement, with probabilities that follow the weights. The noise is a function of the
document's id, so that the draw is repeatable.

The checksums are what costs time, so a batch of texts computes them together, once for each distinct feature:
features of equal length form the rows of a byte matrix, and one pass over its columns updates the checksums of
all rows.

Defined results: null, empty and wordless texts have no features and weight 0. Rows that repeat take part
each. Rows without ``doc_id`` share one noise and stand behind others of their score. With an empty target,
its buckets count as equally likely.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.store import stored
from lodestone.llm.termbytes import words_of
from lodestone.llm.wordhash import PUNCTUATION, slices
from lodestone.operators.positions import with_position

BUCKETS = 10_000

#: Features longer than this many bytes are rare, and checked one by one.
MATRIX_BYTES = 64


def _crc_table() -> np.ndarray:
    """What each byte value adds to a CRC-32 (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every slice ``data[start : start + length]``."""
    out = np.zeros(len(starts), dtype=np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, firsts[1:])):
        if size > MATRIX_BYTES:
            out[rows] = [zlib.crc32(data[s : s + size]) for s in starts[rows].tolist()]
            continue
        matrix = data[starts[rows, None] + np.arange(size)]
        crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix.T:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """``(found, offsets)``: the bucket of every feature; text i owns ``found[offsets[i]:offsets[i + 1]]``."""
    data, starts, ends, offsets = words_of(texts, PUNCTUATION)
    n = len(starts)
    words = pa.LargeStringArray.from_buffers(
        n, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)
    ).dictionary_encode()
    word = words.indices.to_numpy().astype(np.int64)
    last = np.zeros(n, dtype=bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    first_of_two = np.flatnonzero(~last)
    pairs = pa.array(word[first_of_two] * (len(words.dictionary) + 1) + word[first_of_two + 1]).dictionary_encode()
    pair = pairs.indices.to_numpy()

    # Any one place of a distinct feature stands for all of them.
    place = np.zeros(len(words.dictionary), dtype=np.int64)
    place[word] = np.arange(n)
    pair_place = np.zeros(len(pairs.dictionary), dtype=np.int64)
    pair_place[pair] = first_of_two
    begin = np.concatenate([starts[place], starts[pair_place]])
    end = np.concatenate([ends[place], ends[pair_place + 1]]) if len(pair_place) else ends[place]
    bucket = (checksums(data, begin, end - begin) % buckets).astype(np.int64)

    # A document's features are its words and, after each but the last, the pair that begins there.
    found = np.zeros(n + len(first_of_two), dtype=np.int64)
    at = np.arange(n) + np.concatenate([[0], np.cumsum(~last)])[:n]
    found[at] = bucket[word]
    found[at[first_of_two] + 1] = bucket[len(place) + pair]
    return found, np.append(at, len(found))[offsets]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; only these totals reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            total += np.bincount(feature_buckets(batch.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the documents."""
    n, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
            for s, t in zip(documents.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_features, weight)`` of every document; the weight is the floored mean gain of its features."""

    def mean_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, offsets = feature_buckets(batch.column("text"), len(gains))
            sums = np.concatenate([[0], np.cumsum(gains[found])])
            n = np.diff(offsets)
            weight = np.diff(sums[offsets]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(weight)], ["doc_id", "n_features", "weight"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_features long, weight long"
    return documents.select("doc_id", "text").mapInArrow(mean_gains, schema)


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7
) -> DataFrame:
    """All ``documents`` as ``(doc_id, n_features, weight, score, rank)``; ``rank`` is null for those not drawn.

    Draws ``percent`` of the documents that have at least ``least_words`` words.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    noise = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(noise, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(
        weigh(documents, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))),
        "importance",
    )
    # n words make 2n - 1 features.
    eligible = F.col("n_features") >= max(2 * least_words - 1, 0)
    drawn = percent * scored.where(eligible).count() // 100
    order = [eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = with_position(scored, order, "_place")
    rank = F.when(F.col("_place") <= drawn, F.col("_place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
