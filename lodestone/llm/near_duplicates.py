"""Near-duplicate documents: fast similarity sketches, banding, and links confirmed on whole shingle sets.

Method. A document is the set of its distinct five-word shingles. Its sketch has one value per coordinate,
filled by rounds of hashed bin placement: in round i every shingle is thrown into one coordinate with a
value that sorts after those of earlier rounds, and rounds go on until no coordinate is empty. A second
series of rounds that serves the coordinates one by one guarantees that end for the smallest sets. Two
sketches agree in a coordinate with the probability of the sets' similarity, at a cost near one hash per
shingle. Sketches are cut into bands; documents that agree in a whole band meet in a bucket.

Exactness. Buckets only propose pairs. Every link is confirmed by intersecting the two full sets. In a
bucket, each document is first compared with the bucket's smallest id; buckets that still hold several
components afterwards compare the documents outside their largest component with all others, in blocks of
bounded size. So a bucket of thousands of copies costs one comparison per copy, and no link that a bucket
can show is missed. A pair at the threshold shares no bucket with a probability of about 5 in a million.

Defined results: texts that are null, empty or without words have an empty set and are linked with
nothing; texts of fewer than five words have their whole word sequence as their one shingle; rows without
``doc_id`` are left out, since nothing could refer to them; a repeated row is returned as often as it came.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.store import stored
from lodestone.llm.wordhash import WordHasher, mix, runs, slices
from lodestone.operators.graph import component_labels, undirected

SHINGLE_WORDS = 5
BANDS = 32
ROWS_PER_BAND = 4
COORDINATES = BANDS * ROWS_PER_BAND

#: Documents that one task compares at once in a bucket that needs all its comparisons.
BLOCK_DOCS = 512

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, offsets)``: the distinct shingle hashes of each text, sorted, one text after another."""
    words, offsets, _, _ = hasher(texts)
    shingles = runs(words, SHINGLE_WORDS)
    sets = []
    for a, z in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if z - a >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[a : z - SHINGLE_WORDS + 1]))
        else:
            sets.append(runs(words[a:z], z - a, seed=z - a) if z > a else words[:0])
    edges = np.zeros(len(sets) + 1, dtype=np.int64)
    np.cumsum([len(s) for s in sets], out=edges[1:])
    return np.concatenate(sets) if sets else words[:0], edges


def sketches(shingles: np.ndarray, offsets: np.ndarray, t: int = COORDINATES) -> np.ndarray:
    """One row of ``t`` values for each set; rows of empty sets stay at the largest value."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    out = np.full((len(sizes), t), _EMPTY)
    flat = out.reshape(-1)
    for i in range(2 * t):
        if not len(owner):
            break
        h = mix(shingles, 1000 + i)
        place = (h % np.uint64(t)).astype(np.int64) if i < t else i - t
        value = (np.uint64(i) << np.uint64(55)) | (h >> np.uint64(9))
        np.minimum.at(flat, owner * t + place, value)
        open_rows = (out == _EMPTY).any(axis=1)[owner]
        owner, shingles = owner[open_rows], shingles[open_rows]
    return out


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower=True)
    for batch in slices(batches):
        shingles, offsets = shingle_sets(hasher, batch.column("text"))
        sizes = np.diff(offsets)
        rows = sketches(shingles, offsets).reshape(-1, BANDS, ROWS_PER_BAND)
        keys = np.zeros(rows.shape[:2], dtype=np.uint64)
        with np.errstate(over="ignore"):
            for r in range(ROWS_PER_BAND):
                keys = keys * np.uint64(0xD6E8FEB86659FD93) + rows[:, :, r]
        keys = mix(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), 3)
        sums = []
        for seed in (1, 2):
            total = np.zeros(len(shingles) + 1, dtype=np.uint64)
            np.cumsum(mix(shingles, seed), out=total[1:])
            sums.append((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64))
        bands = pa.ListArray.from_arrays(
            pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1).view(np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(sums[0]), pa.array(sums[1]), bands],
            names=["doc_id", "n_shingles", "print_a", "print_b", "bands"],
        )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower=True)
    for batch in slices(batches):
        shingles, offsets = shingle_sets(hasher, batch.column("text"))
        sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["doc_id", "shingles"])


def _cross_links(similarity: int):
    """Compares, in one block of a bucket, every query document with the members of other components."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        members = block[~block["is_query"]]
        sizes = members["shingles"].map(len).to_numpy()
        labels = members["label"].to_numpy()
        found = set()
        if len(members):
            values = np.concatenate(members["shingles"].to_list())
            owner = np.repeat(np.arange(len(members)), sizes)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
        for label, own in zip(block["label"][block["is_query"]], block["shingles"][block["is_query"]]):
            if not len(members):
                break
            low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
            n = high - low
            at = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
            shared = np.bincount(owner[at], minlength=len(members))
            near = 100 * shared >= similarity * (len(own) + sizes - shared)
            found |= {(label, x) for x in labels[near & (labels != label)].tolist()}
        return pd.DataFrame(sorted(found), columns=["src", "dst"], dtype="int64")

    return compare


def near_duplicate_components(documents: DataFrame, similarity: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document ``(doc_id, text)``.

    Documents are linked when 100 * shared shingles >= ``similarity`` * all their shingles;
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks that document.
    ``similarity`` below 75 needs more bands than are made here.
    """
    if not 75 <= similarity <= 100:
        raise ValueError("similarity is a percentage from 75 to 100")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sketched = stored(
        texts.mapInArrow(
            _sketch_batches, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"
        ),
        "sketches",
    )
    same = ["print_a", "print_b", "n_shingles"]
    classes = stored(
        sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")), "classes"
    )
    firsts = sketched.join(
        classes.select(F.col("rep").alias("doc_id"), *same), ["doc_id", *same], "left_semi"
    ).dropDuplicates(["doc_id", "print_a"])
    entries = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.min("doc_id").alias("lead"), F.count(F.lit(1)).alias("n"))
    met = stored(entries.join(buckets.where("n > 1"), "bucket"), "buckets")

    pairs = stored(met.where("doc_id != lead").select("lead", "doc_id").distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("lead", "doc_id")).alias("doc_id")).distinct()
    sets = stored(
        texts.join(wanted.hint("merge"), "doc_id", "left_semi").mapInArrow(_set_batches, "doc_id long, shingles array<long>"),
        "shingles",
    )
    lead_sets = sets.select(F.col("doc_id").alias("lead"), F.col("shingles").alias("lead_shingles"))
    shared = F.size(F.array_intersect("shingles", "lead_shingles"))
    links = (
        pairs.join(lead_sets, "lead")
        .join(sets, "doc_id")
        .select("lead", "doc_id", shared.alias("i"), (F.size("shingles") + F.size("lead_shingles")).alias("both"))
        .where(100 * F.col("i") >= similarity * (F.col("both") - F.col("i")))
    )
    labels = component_labels(undirected(links, "lead", "doc_id"))

    more = _missing_links(met, labels, sets, similarity)
    merged = component_labels(undirected(more, "src", "dst"))
    labels = (
        labels.join(merged.select(F.col("node").alias("label"), F.col("label").alias("top")), "label", "full")
        .select(F.coalesce("node", "label").alias("rep"), F.coalesce("top", "label").alias("component"))
    )
    labels = labels.groupBy("rep").agg(F.min("component").alias("component"))
    components = stored(classes.join(labels, "rep", "left").select(*same, "rep", "component"), "components")
    return (
        sketched.drop("bands")
        .join(components, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _missing_links(met: DataFrame, labels: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """``(src, dst)``: links between components that meet in a bucket but not through its smallest id."""
    labelled = stored(
        met.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "bucket", "doc_id", "n", "lead", F.coalesce("label", "doc_id").alias("label")
        ),
        "labelled",
    )
    per_label = labelled.where("n > 2").groupBy("bucket", "label").agg(
        F.count(F.lit(1)).alias("docs"), F.max(F.col("doc_id") != F.col("lead")).alias("open")
    )
    mixed = (
        per_label.groupBy("bucket")
        .agg(F.max_by("label", F.struct("docs", "label")).alias("largest"), F.sum(F.col("open").cast("int")).alias("k"))
        .where("k > 1")
    )
    rows = labelled.join(mixed, "bucket").select(
        "bucket", "doc_id", "label", (F.col("label") != F.col("largest")).alias("asks"),
        F.ceil(F.col("n") / BLOCK_DOCS).cast("int").alias("blocks"),
    )
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    member = rows.select("bucket", "doc_id", "label", F.col("own").alias("block"), F.explode(every).alias("part"),
                         F.lit(False).alias("is_query"))
    query = rows.where("asks").select("bucket", "doc_id", "label", F.explode(every).alias("block"),
                                      F.col("own").alias("part"), F.lit(True).alias("is_query"))
    asked = query.select("bucket", "part").distinct()
    member = member.join(asked, ["bucket", "part"], "left_semi").select(query.columns)
    return (
        member.unionByName(query)
        .join(sets, "doc_id")
        .groupBy("bucket", "block", "part")
        .applyInPandas(_cross_links(similarity), "src long, dst long")
        .distinct()
    )
