"""Reading the input tables of a folder, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file_path string, line_no bigint, line string"

SCHEMAS = {
    "text_lines": LINE_SCHEMA,
    "flow_records": LINE_SCHEMA + ", logged_at timestamp",
    "score_lines": LINE_SCHEMA,
    "friend_lists": LINE_SCHEMA,
    "order_lines": LINE_SCHEMA,
    "product_lines": LINE_SCHEMA,
    "kv_cells": "row_key string, family string, qualifier string, value binary, ts timestamp",
    "kv_cell_versions": "row_key string, family string, qualifier string, value binary, ts timestamp",
    "kv_mutations": (
        "seq bigint, row_key string, family string, qualifier string, op string, "
        "value binary, ts timestamp"
    ),
    "fs_entries": (
        "path string, is_dir boolean, length bigint, modified timestamp, owner string, "
        "file_id bigint"
    ),
    "small_files": "path string, content binary, modified timestamp",
    "topic_messages": (
        "topic string, partition int, offset bigint, key binary, value binary, "
        "timestamp timestamp"
    ),
    "topic_arrivals": (
        "topic string, partition bigint, offset bigint, key binary, value binary, "
        "timestamp timestamp, arrived_at timestamp"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` is stored in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` (stored as ``<name>.parquet``), read with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
