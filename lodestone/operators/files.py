"""Whole small files ``(path, content)``: exact de-duplication, duplicate groups and merging.

Contents are compared byte for byte (no decoding, newline or case folding), in two phases. Hashes are
counted first; only contents whose hash occurs more than once are then grouped by their bytes. So contents
that occur once are never shuffled, and a content copied into a large share of all files collapses within
each task before the shuffle.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lodestone.operators.joins import DEFAULT_BROADCAST_LIMIT, broadcast_if_small, measured_bytes
from lodestone.operators.positions import with_position
from lodestone.session import work_dir

#: Bytes of a content that place it among the others, and the bytes of contents that may share one place.
SLICE_BYTES = 64
PLACE_LIMIT = 128 * 1024 * 1024


def recurring(files: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame | None:
    """``files`` with ``recurs``: whether the content's hash occurs more than once.

    The recurring hashes are held on every worker, so no content moves. None when they exceed ``limit_bytes``.
    """
    work_dir(files.sparkSession)
    content_hash = F.xxhash64("content").alias("_hash")
    counts = files.select(content_hash).groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
    hashes = counts.where(F.col("n") > 1).select("_hash", F.lit(True).alias("_recurs")).checkpoint()
    if measured_bytes(hashes) > limit_bytes:
        return None
    marked = files.withColumn("_hash", F.xxhash64("content")).join(F.broadcast(hashes), "_hash", "left")
    return marked.withColumn("recurs", F.coalesce("_recurs", F.lit(False))).drop("_hash", "_recurs")


def _grouped(files: DataFrame) -> DataFrame:
    return files.groupBy("content").agg(F.count(F.lit(1)).alias("n_files"), F.min("path").alias("first_path"))


def distinct_contents(files: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``(content, n_files, first_path)``: one row per distinct content.

    With more recurring hashes than ``limit_bytes`` hold, all contents are grouped by their bytes.
    """
    marked = recurring(files, limit_bytes)
    if marked is None:
        return _grouped(files)
    single = marked.where(~F.col("recurs")).select("content", F.lit(1).cast("long").alias("n_files"), F.col("path").alias("first_path"))
    return single.unionByName(_grouped(marked.where("recurs")))


def _fingerprint(content: str = "content"):
    return [F.sha2(F.col(content), 256).alias("digest"), F.length(F.col(content)).alias("size")]


def duplicate_groups(files: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``(path, group_path, group_size)`` for every path whose content another path also holds.

    Only contents with a recurring hash are grouped by their bytes. Paths are then joined to their group on a
    fixed-size fingerprint (SHA-256 digest and length), so contents are shuffled once at most.
    """
    marked = recurring(files, limit_bytes)
    candidates = files if marked is None else marked.where("recurs").select("path", "content")
    groups = (
        _grouped(candidates)
        .where(F.col("n_files") > 1)
        .select(*_fingerprint(), F.col("first_path").alias("group_path"), F.col("n_files").alias("group_size"))
    )
    return candidates.select("path", *_fingerprint()).join(groups, ["digest", "size"]).select(
        "path", "group_path", "group_size"
    )


@F.udf(IntegerType())
def _shared_bytes(first, last):
    return len(commonprefix([bytes(first), bytes(last)]))


def with_place(contents: DataFrame, limit: int = PLACE_LIMIT) -> DataFrame:
    """Distinct contents with ``place``: a short key whose order never contradicts that of the contents.

    The key is the first bytes of a content. Where contents of more than ``limit`` bytes share a key, as files
    with a long common header do, the bytes that follow their common start are added, until no key is crowded.
    """
    placed = contents.withColumn("place", F.substring("content", 1, SLICE_BYTES))
    while True:
        crowded = (
            placed.groupBy("place")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("content")).alias("size"))
            .where((F.col("n") > 1) & (F.col("size") > limit))
            .select("place")
            .checkpoint()
        )
        if crowded.isEmpty():
            return placed
        shared = (
            placed.join(broadcast_if_small(crowded), "place")
            .groupBy("place")
            .agg(F.min("content").alias("first"), F.max("content").alias("last"))
            .select("place", _shared_bytes("first", "last").alias("skip"))
        )
        further = F.substring("content", F.col("skip") + 1, F.lit(SLICE_BYTES))
        placed = placed.join(broadcast_if_small(shared), "place", "left").select(
            "content", F.concat("place", F.coalesce(further, F.lit(b""))).alias("place")
        )


def merged_contents(files: DataFrame, limit: int = PLACE_LIMIT) -> DataFrame:
    """``(content, pos)``: each distinct content once, positioned in unsigned byte order.

    Contents are spread over tasks by the short keys of ``with_place`` and sorted there by all their bytes.
    """
    work_dir(files.sparkSession)
    placed = with_place(files.select("content").distinct().checkpoint(), limit)
    return with_position(placed, [F.col("content").asc()], place=[F.col("place").asc()]).drop("place")
