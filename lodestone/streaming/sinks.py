"""Versioned table folders written from micro-batches.

A table lives under a root folder as ``version=<n>`` sub-folders. Micro-batch ``n`` reads the newest
committed version below ``n`` and writes version ``n`` in full; a replayed batch rewrites the same
version with the same content, so upserts are idempotent and a reader never sees a half-written
table (only versions with a ``_SUCCESS`` marker count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Micro-batches whose changes share one version of an upserted table.
BATCHES_PER_VERSION = 100


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    """Folder of one full table version."""
    return f"{root.rstrip('/')}/version={version:012d}"


def read_latest(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """The newest committed version (optionally only versions below ``below``), or None."""
    versions = [v for v in committed_versions(spark, root) if below is None or v < below]
    if not versions:
        return None
    return spark.read.parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as table version ``version`` (a replay rewrites the same version)."""
    df.write.mode("overwrite").parquet(version_path(root, version))


def snapshot_writer(root: str):
    """foreachBatch function writing each micro-batch's complete result table as version ``epoch``.

    Used with output mode 'complete': every version is the whole result after that batch, and a
    replayed batch rewrites the same version.
    """

    def write(df: DataFrame, epoch: int) -> None:
        write_version(df, root, epoch)

    return write


def newest_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """For every ``key``, the row of its newest micro-batch."""
    rest = [c for c in changes.columns if c not in (*key, "batch")]
    newest = F.max_by(F.struct(*rest), "batch").alias("_row")
    return changes.groupBy(*key).agg(newest, F.max("batch").alias("batch")).select(
        *key, *[F.col(f"_row.{c}").alias(c) for c in rest], "batch"
    )


def upsert_writer(root: str, key: Sequence[str], batches_per_version: int = BATCHES_PER_VERSION):
    """foreachBatch function that appends a micro-batch's changed rows to the table under ``root``.

    A micro-batch writes only its own rows, marked with its number; readers take the newest row of every key.
    Writing a batch a second time adds equal rows, which changes nothing. Every ``batches_per_version``
    micro-batches a new version starts with the newest rows of the one before, so a reader lists the files of
    a bounded number of batches. Keep that number as it is for the life of a table.
    """

    def write(changed: DataFrame, batch: int) -> None:
        version, place = divmod(batch, batches_per_version)
        rows = changed.withColumn("batch", F.lit(batch).cast("long"))
        if version and not place:
            earlier = changed.sparkSession.read.schema(rows.schema).parquet(version_path(root, version - 1))
            rows = rows.unionByName(newest_rows(earlier, key))
        rows.write.mode("append").parquet(version_path(root, version))

    return write


def read_upserted(spark: SparkSession, root: str, schema: str, key: Sequence[str]) -> DataFrame:
    """The current rows of a table written by ``upsert_writer``; empty before its first micro-batch."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(f"{schema}, batch long").parquet(version_path(root, versions[-1]))
    return newest_rows(changes, key).drop("batch")
