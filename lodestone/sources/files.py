"""Whole-file reads: one record per file, bytes unchanged, never split inside a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """``(path, content, modified, length)`` for every file beneath ``path``.

    Spark's file sources skip names that start with ``_`` or ``.``; listings that must include those
    come from a storage inventory instead (see ``operators.inventory``).
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path).select(
        "path", "content", F.col("modificationTime").alias("modified"), "length"
    )
