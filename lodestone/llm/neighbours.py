"""Approximate nearest neighbours by a permutation index: vectors near each other see pivots in the same order.

A bounded sample of vectors serves as pivots. Every vector is represented by its order of the pivots, from the
nearest on, and is posted in the inverted files of the first few. A query visits the files of its own nearest pivots,
ranks the vectors there by the footrule distance between pivot orders, and computes exact cosines for the
best ranked. The index covers every vector; only the pivots are a sample.

An inverted file is cut into parts of bounded size, each served by its own task together with a bounded
number of queries, so neither a dense region nor thousands of copies of one vector end up in one task. Each
task returns the few best rows for each of its queries.

Defined results: vectors that are null, zero, of another length than most pivots, or hold null or non-finite
components take no part; ties in cosine go to the smaller id; a repeated row counts once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.llm.store import stored

PIVOTS = 256

#: Inverted files that a vector is posted in, and files that a query visits. Queries are the fewer rows, so
#: they travel to many files, and vectors to few.
POSTED = 3
VISITED = 72

#: Vectors of a part that get an exact cosine for each query, and the largest sizes of a part.
RERANKED = 160
PART_VECTORS = 4096
PART_QUERIES = 512

_ENTRY = "vec_id long, near array<short>, places binary, vector array<double>"


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, all components finite."""
    x = vector.cast("array<double>")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return x.isNotNull() & ~bad & F.exists(x, lambda c: c != 0)


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Up to ``pivots`` distinct vectors, those with the smallest hashes of their content; unit length."""
    rows = vectors.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()
    found = [np.array(r.vector) for r in rows]
    lengths = [len(v) for v in found]
    size = max(set(lengths), key=lambda n: (lengths.count(n), n), default=0)
    kept = np.array([v for v in found if len(v) == size]).reshape(-1, max(1, size))
    return kept / np.linalg.norm(kept, axis=1, keepdims=True) if len(kept) else kept


def _orders(pivots: np.ndarray):
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.array([len(v) == pivots.shape[1] for v in batch.column("vector")], dtype=bool)
            batch = batch.filter(pa.array(fits))
            if not batch.num_rows:
                continue
            flat = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            order = np.argsort(-(flat @ pivots.T), axis=1, kind="stable")
            places = np.empty(order.shape, dtype=np.int16)
            np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
            near = order[:, :VISITED].astype(np.int16)
            rows = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * near.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.ListArray.from_arrays(rows, pa.array(near.reshape(-1))),
                    pa.array([p.tobytes() for p in places], pa.binary()),
                    batch.column("vector"),
                ],
                names=["vec_id", "near", "places", "vector"],
            )

    return order


def _search(k: int):
    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id").drop_duplicates("vec_id")
            ids = held["vec_id"].to_numpy()
            vectors = np.stack(held["vector"].to_list())
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            places = np.stack([np.frombuffer(p, np.int16) for p in held["places"]])
            for own, place, q in zip(asked["vec_id"], asked["places"], asked["vector"]):
                footrule = np.abs(places - np.frombuffer(place, np.int16)).sum(axis=1, dtype=np.int64)
                footrule[ids == own] = np.iinfo(np.int64).max
                best = np.argsort(footrule, kind="stable")[:RERANKED]
                best = best[ids[best] != own]
                cosine = (vectors[best] * q).sum(axis=1) / (norms[best] * np.sqrt((q * q).sum()))
                for i in np.lexsort([ids[best], -cosine])[:k].tolist():
                    found.append((own, int(ids[best[i]]), float(cosine[i])))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(embeddings: DataFrame, queries: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``queries`` holds, its ``k`` nearest other rows.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``score`` is the cosine of the original vectors.
    """
    vectors = (
        embeddings.select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
        )
        .where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    )
    chosen = choose_pivots(vectors, pivots)
    if not len(chosen):
        none = "query_id long, rank int, vec_id long, score double"
        return embeddings.sparkSession.createDataFrame([], none)
    index = stored(vectors.mapInArrow(_orders(chosen), _ENTRY), "orders")

    posted = index.withColumn("pivot", F.explode(F.slice("near", 1, POSTED))).drop("near")
    asked = index.where(queries).withColumn("pivot", F.explode("near")).drop("near")
    sizes = posted.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"))
    loads = asked.groupBy("pivot").agg(F.count(F.lit(1)).alias("m"))
    cuts = {
        r.pivot: (math.ceil(r.n / PART_VECTORS), math.ceil(r.m / PART_QUERIES))
        for r in sizes.join(loads, "pivot").collect()
    }
    parts = index.sparkSession.createDataFrame(
        [(p, a, b) for p, (a, b) in cuts.items()], "pivot short, parts int, loads int"
    )

    def spread(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        out = (
            rows.join(F.broadcast(parts), "pivot")
            .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own_count)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_count) - 1)))
        )
        return out.toDF(*out.columns)

    keys = ["pivot", "part", "load"]
    held = spread(posted, "part", "parts", "load", "loads").groupBy(*keys)
    wanted = spread(asked, "load", "loads", "part", "parts").groupBy(*keys)
    near = wanted.cogroup(held).applyInPandas(
        _search(k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        near.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
