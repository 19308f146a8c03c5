"""Queries over a storage listing ``(path, is_dir, length, ...)``, such as a file-system inventory.

They select and summarise paths and never touch the files. Ancestors of a path are derived with array
expressions (a path has a bounded depth), so per-directory totals are one aggregation over
``(ancestor, length)`` pairs, reduced partially in every task even for the root, which every file is
under.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.paths import ancestor_dirs, is_under
from lodestone.operators.joins import broadcast_if_small
from lodestone.operators.positions import with_position, with_total_before
from lodestone.session import scratch_path


def _root(root: str) -> str:
    return root.rstrip("/") or "/"


LISTING = "path string, is_dir boolean, length long"

#: Bytes of one storage block.
BLOCK_BYTES = 128 * 1024 * 1024


def read_storage_listing(spark: SparkSession, root: str) -> DataFrame:
    """``(path, is_dir, length)`` of every file and folder beneath the folder ``root``, a full path or URI.

    The tree is walked level by level: the folders of a level are listed by many tasks at once, and their entries
    are written to the shared folder, where the next level starts. Names that begin with '_' or '.' are listed too;
    the files themselves are never read. ``root`` is not listed; a missing one fails.
    """
    start = fs.FileSystem.from_uri(root)[1]
    work, depth = scratch_path(spark, "listing"), 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders = spark.createDataFrame([(start,)], "path string")
    while True:
        listed = folders.mapInPandas(lambda batches: _entries_of(root, batches), LISTING)
        listed.write.parquet(f"{work}/level={depth}")
        level = spark.read.schema(LISTING).parquet(f"{work}/level={depth}").where("is_dir").select("path")
        if level.isEmpty():
            return spark.read.schema(LISTING).parquet(*(f"{work}/level={i}" for i in range(depth + 1)))
        folders, depth = level.repartition(tasks, "path"), depth + 1


def _entries_of(root: str, folders: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The immediate entries of each folder, one table per folder."""
    storage = fs.FileSystem.from_uri(root)[0]
    for batch in folders:
        for path in batch["path"]:
            found = storage.get_file_info(fs.FileSelector(path))
            rows = [(f.path, f.type == fs.FileType.Directory, f.size or 0) for f in found]
            yield pd.DataFrame(rows, columns=["path", "is_dir", "length"])


def files_under(entries: DataFrame, root: str) -> DataFrame:
    """``(path, length)`` of every file beneath ``root`` at any depth."""
    return entries.where(~F.col("is_dir") & is_under("path", _root(root))).select("path", "length")


def list_directory(entries: DataFrame, root: str) -> DataFrame:
    """``(path, is_dir, length)`` of the immediate entries of ``root``."""
    prefix = _root(root).rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return entries.where(F.col("path").startswith(prefix) & (rest != "") & ~rest.contains("/")).select("path", "is_dir", "length")


def files_by_suffix(entries: DataFrame, root: str, suffix: str) -> DataFrame:
    """``(path)`` of files beneath ``root`` whose path ends with ``suffix`` (case-sensitive)."""
    return entries.where(
        ~F.col("is_dir") & is_under("path", _root(root)) & F.col("path").endswith(suffix)
    ).select("path")


def _in_scope(root: str):
    r = _root(root)
    return (F.col("path") == r) | is_under("path", r)


def _ancestors_in_scope(files: DataFrame, root: str) -> DataFrame:
    r = _root(root)
    above = ancestor_dirs("path")
    if r == "/":
        above = F.concat(F.array(F.lit(r)), above)
    return files.select(F.explode(above).alias("dir"), "length").where(
        (F.col("dir") == r) | is_under("dir", r)
    )


def empty_paths(entries: DataFrame, root: str) -> DataFrame:
    """``(path, is_dir)``: empty files, and directories with no non-empty file beneath them."""
    scoped = entries.where(_in_scope(root))
    nonempty_files = scoped.where(~F.col("is_dir") & (F.col("length") > 0))
    holding = _ancestors_in_scope(nonempty_files, root).select(F.col("dir").alias("path")).distinct()
    empty_dirs = scoped.where(F.col("is_dir")).join(holding, "path", "left_anti").select("path", "is_dir")
    empty_files = scoped.where(~F.col("is_dir") & (F.col("length") == 0)).select("path", "is_dir")
    return empty_dirs.unionByName(empty_files)


def directory_sizes(entries: DataFrame, root: str) -> DataFrame:
    """``(path, n_files, total_bytes)`` for the root and every directory beneath it."""
    scoped = entries.where(_in_scope(root))
    totals = (
        _ancestors_in_scope(scoped.where(~F.col("is_dir")), root)
        .groupBy(F.col("dir").alias("path"))
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes"))
    )
    return (
        scoped.where(F.col("is_dir"))
        .select("path")
        .join(totals, "path", "left")
        .select(
            "path",
            F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
            F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
        )
    )


def pack_small_files(entries: DataFrame, block: int = BLOCK_BYTES) -> DataFrame:
    """``(path, archive_no, start, length)``: which archive takes each file shorter than ``block``, and where.

    Archives follow the byte order of paths and hold ``block`` bytes at most. The files, laid end to end, are cut
    at every multiple of ``block``. Files within one stretch share an archive; a file that lies across a cut joins
    the stretch after it if both fit, else it stands alone. No cut depends on an earlier one, so all archives are
    planned at once, and there are at most twice as many as the bytes would fill.
    """
    files = entries.where(~F.col("is_dir") & (F.col("length") < block)).select("path", "length")
    placed = with_total_before(with_position(files, [F.col("path").asc()]), "length")
    stretch = F.floor(F.col("before") / block)
    across = F.col("before") + F.col("length") > (stretch + 1) * block
    pieces = placed.withColumn("piece", 2 * stretch + across.cast("int")).checkpoint()
    sizes = pieces.groupBy("piece").agg(F.sum("length").alias("size"), F.min("before").alias("begin"))
    after = sizes.select((F.col("piece") - 1).alias("piece"), F.col("size").alias("next_size"))
    joins_next = (F.col("piece") % 2 == 1) & (F.col("size") + F.col("next_size") <= block)
    joined = sizes.join(after, "piece", "left").withColumn(
        "archive", F.col("piece") + F.coalesce(joins_next, F.lit(False)).cast("int")
    )
    begins = joined.groupBy("archive").agg(F.min("begin").alias("begin"))
    archives = with_position(begins, [F.col("archive").asc()], name="archive_no")
    index = joined.select("piece", "archive").join(archives, "archive").select("piece", "archive_no", "begin")
    return pieces.join(broadcast_if_small(index), "piece").select(
        "path", F.col("archive_no").cast("long").alias("archive_no"), (F.col("before") - F.col("begin")).alias("start"), "length"
    )
