"""Stream sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.sources.tables import SCHEMAS

MESSAGE_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp")


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table as they arrive, with the table's declared schema.

    ``path`` is a folder of Parquet files or a glob naming them.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming exactly ``<tables_dir>/<name>.parquet`` (file sources need a folder or glob)."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def stream_topic(spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to message topics from the earliest offset: ``(topic, partition, offset, key, value, timestamp)``.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)
