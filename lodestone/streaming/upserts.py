"""Tables kept current by a stream: phone traffic totals, cells, and the sessions of sending devices.

The running aggregate lives in the stream's state; output mode 'update' hands each micro-batch only the keys
it changed, and ``sinks.upsert_writer`` appends just those. A line or record seen in an earlier batch is
recognised by the stream's de-duplication state, so it never counts twice, even across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.operators import cells as K
from lodestone.operators.flows import classify_flow_lines
from lodestone.sources.lines import failed_lines
from lodestone.streaming.sinks import committed_versions, read_upserted, version_path
from lodestone.streaming.words import RECORD_ID

TOTALS_SCHEMA = "phone string, up_flow bigint, down_flow bigint"
CHANGES_SCHEMA = "row_key string, family string, qualifier string, op string, value binary"
ACTIVITY_KEY = ("key", "slot")
ACTIVITY_SCHEMA = "key binary, slot timestamp, first timestamp, last timestamp, n_records bigint"

#: Longest pause inside a session.
SESSION_GAP = "30 minutes"


def changed_flow_totals(lines: DataFrame) -> DataFrame:
    """Streaming per-phone sums over distinct valid lines (use output mode 'update')."""
    valid = (
        classify_flow_lines(lines)
        .select("file_path", "line_no", "phone", "up_flow", "down_flow", F.col("reason").isNull().alias("ok"))
        .dropDuplicates(["file_path", "line_no"])
        .where("ok")
    )
    return valid.groupBy("phone").agg(F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))


def rejected_flow_lines(lines: DataFrame) -> DataFrame:
    """Streaming ``(file_path, line_no, line, reason)`` of invalid lines, each once."""
    return failed_lines(classify_flow_lines(lines)).dropDuplicates(["file_path", "line_no"])


def read_totals(spark: SparkSession, table_root: str) -> DataFrame:
    """The current per-phone totals table."""
    totals = read_upserted(spark, table_root, TOTALS_SCHEMA, ["phone"])
    return totals.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))


def latest_cell_changes(mutations: DataFrame) -> DataFrame:
    """Streaming winner per cell: the mutation with the highest seq so far (output mode 'update')."""
    return K.latest_changes(mutations)


def load_base_cells(base: DataFrame, table_root: str) -> None:
    """Write the starting cell table, older than any micro-batch (once, before the stream)."""
    if not committed_versions(base.sparkSession, table_root):
        puts = base.select(*K.CELL_KEY, F.lit("put").alias("op"), "value", F.lit(-1).cast("long").alias("batch"))
        puts.write.mode("append").parquet(version_path(table_root, 0))


def read_cells(spark: SparkSession, table_root: str) -> DataFrame:
    """The current cell table: cells whose newest change is not a delete."""
    changes = read_upserted(spark, table_root, CHANGES_SCHEMA, K.CELL_KEY)
    return changes.where(F.col("op") == "put").select(*K.CELL_COLUMNS)


def device_activity(messages: DataFrame) -> DataFrame:
    """Streaming first and last record and record count per device and half hour (output mode 'update').

    Records of one half hour are never more than a session's longest pause apart, so sessions can be built
    from these rows alone. They are kept without a watermark: no record is too late.
    """
    records = messages.where("key IS NOT NULL").select(*RECORD_ID, "key", "timestamp").dropDuplicates(list(RECORD_ID))
    return (
        records.groupBy("key", F.window("timestamp", SESSION_GAP).start.alias("slot"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n_records"))
    )


def read_sessions(spark: SparkSession, table_root: str) -> DataFrame:
    """``(key, session_start, session_end, n_records)`` from the stored activity of every device.

    A session goes on while the next record follows within ``SESSION_GAP``. A device has at most one row per
    half hour here, however many records it sends.
    """
    activity = read_upserted(spark, table_root, ACTIVITY_SCHEMA, ACTIVITY_KEY)
    in_time = Window.partitionBy("key").orderBy("slot")
    pause = F.col("first") > F.lag("last").over(in_time) + F.expr(f"INTERVAL {SESSION_GAP}")
    starts = activity.withColumn("starts", F.coalesce(pause, F.lit(False)).cast("int"))
    return (
        starts.withColumn("session", F.sum("starts").over(in_time))
        .groupBy("key", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("n_records").alias("n_records"),
        )
        .drop("session")
    )
