"""Streaming jobs. Each ``start_*`` function starts a query on any streaming source; the named jobs
run it over the files of a table folder with an available-now trigger (every file present, then
stop) and return the resulting table, so a run over a fixed folder gives the same answer as the
batch job while exercising the streaming state, checkpoint and sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodestone.operators import cells as K
from lodestone.session import scratch_path
from lodestone.sources.tables import read_table
from lodestone.streaming import sinks as SK
from lodestone.streaming import upserts as U
from lodestone.streaming import words as SW
from lodestone.streaming.sources import stream_table, table_glob

WORD_TOPIC = "wordlines"


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_message_word_count(messages: DataFrame, topic: str, snapshots_root: str, checkpoint: str,
                             available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Running word count; after every micro-batch the complete table is written as a new version."""
    return start_complete_snapshots(SW.running_word_count(messages, topic), snapshots_root, checkpoint,
                                    available_now, processing_time)


def start_complete_snapshots(aggregated: DataFrame, snapshots_root: str, checkpoint: str,
                             available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Emit the complete result table of a streaming aggregation after every micro-batch."""
    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(SK.snapshot_writer(snapshots_root))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def _start_appends(rows: DataFrame, table_path: str, checkpoint: str,
                   available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def start_message_landing(messages: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append each distinct record, decoded, to a Parquet table exactly once (file sink + checkpoint)."""
    return _start_appends(SW.landed_records(messages), table_path, checkpoint, available_now, processing_time)


def start_upserts(changes: DataFrame, key: Sequence[str], table_root: str, checkpoint: str,
                  available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep a table current: each micro-batch writes the rows of the keys it changed."""
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(SK.upsert_writer(table_root, key))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def start_windowed_word_count(messages: DataFrame, topic: str, table_root: str, checkpoint: str,
                              window: str = "10 minutes", watermark: str = "1 hour",
                              available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Per-window word counts, current after every micro-batch; records behind the watermark are dropped."""
    counts = SW.windowed_word_count(messages, topic, window, watermark)
    return start_upserts(counts, SW.WINDOW_KEY, table_root, checkpoint, available_now, processing_time)


def start_flow_totals(lines: DataFrame, table_root: str, checkpoint: str,
                      available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep per-phone totals current: each micro-batch upserts the phones it changed."""
    totals = U.changed_flow_totals(lines)
    return start_upserts(totals, ["phone"], table_root, checkpoint, available_now, processing_time)


def start_flow_quarantine(lines: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append each invalid traffic line to a Parquet table exactly once, with the reason."""
    return _start_appends(U.rejected_flow_lines(lines), table_path, checkpoint, available_now, processing_time)


def start_cell_mutations(mutations: DataFrame, base_cells: DataFrame, table_root: str, checkpoint: str,
                         available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Apply streamed puts and deletes to the cell table; each micro-batch writes the cells it changed."""
    U.load_base_cells(base_cells, table_root)
    changes = U.latest_cell_changes(mutations)
    return start_upserts(changes, K.CELL_KEY, table_root, checkpoint, available_now, processing_time)


def start_device_activity(messages: DataFrame, table_root: str, checkpoint: str,
                          available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep the activity of every sending device current; ``upserts.read_sessions`` makes sessions of it."""
    activity = U.device_activity(messages)
    return start_upserts(activity, U.ACTIVITY_KEY, table_root, checkpoint, available_now, processing_time)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_or_empty(spark: SparkSession, root: str, schema: str) -> DataFrame:
    latest = SK.read_latest(spark, root)
    return latest if latest is not None else spark.createDataFrame([], schema)


def stream_message_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final complete word-count table of the 'wordlines' topic, computed as a stream."""
    work = scratch_path(spark, "stream_message_word_count")
    messages = stream_table(spark, table_glob(tables_dir, "topic_messages"), "topic_messages")
    _run(start_message_word_count(messages, WORD_TOPIC, f"{work}/snapshots", f"{work}/checkpoint", available_now=True))
    return _latest_or_empty(spark, f"{work}/snapshots", "word string, cnt bigint")


def stream_messages_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct topic record landed once in a table, with its value decoded."""
    work = scratch_path(spark, "stream_messages_to_table")
    messages = stream_table(spark, table_glob(tables_dir, "topic_messages"), "topic_messages")
    _run(start_message_landing(messages, f"{work}/table", f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/table")


def stream_word_count_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute window word counts of the 'wordlines' topic with a one-hour watermark."""
    work = scratch_path(spark, "stream_word_count_windowed")
    messages = stream_table(spark, table_glob(tables_dir, "topic_messages"), "topic_messages")
    _run(start_windowed_word_count(messages, WORD_TOPIC, f"{work}/table", f"{work}/checkpoint", available_now=True))
    return SK.read_upserted(spark, f"{work}/table", SW.WINDOW_SCHEMA, SW.WINDOW_KEY)


def stream_phone_flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone totals table kept current by a stream of traffic lines; invalid lines go to a table of their own."""
    work = scratch_path(spark, "stream_phone_flow_totals")
    lines = stream_table(spark, table_glob(tables_dir, "flow_records"), "flow_records")
    _run(start_flow_totals(lines, f"{work}/totals", f"{work}/checkpoint", available_now=True))
    _run(start_flow_quarantine(lines, f"{work}/invalid", f"{work}/invalid-checkpoint", available_now=True))
    return U.read_totals(spark, f"{work}/totals")


def stream_cell_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell table after a stream of mutations has been applied batch by batch."""
    work = scratch_path(spark, "stream_cell_mutations")
    base = read_table(spark, tables_dir, "kv_cells")
    mutations = stream_table(spark, table_glob(tables_dir, "kv_mutations"), "kv_mutations")
    _run(start_cell_mutations(mutations, base, f"{work}/cells", f"{work}/checkpoint", available_now=True))
    return U.read_cells(spark, f"{work}/cells")


def stream_device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of activity of every sending device: records at most 30 minutes apart."""
    work = scratch_path(spark, "stream_device_sessions")
    messages = stream_table(spark, table_glob(tables_dir, "topic_arrivals"), "topic_arrivals")
    _run(start_device_activity(messages, f"{work}/activity", f"{work}/checkpoint", available_now=True))
    return U.read_sessions(spark, f"{work}/activity")


# Reference SQL: the final tables the streams must reach, stated over the whole input.

STREAM_MESSAGE_WORD_COUNT_SQL = """
with r as (select distinct topic, partition, "offset", value from topic_messages where topic = 'wordlines'),
t as (select try(decode(value)) as txt from r where value is not null),
w as (select unnest(case when txt = '' then [''] when rtrim(txt, ' ') = '' then []::varchar[]
                         else string_split(rtrim(txt, ' '), ' ') end) as word from t where txt is not null)
select word, count(*)::bigint as cnt from w group by word
"""

STREAM_MESSAGES_TO_TABLE_SQL = """
select distinct topic, partition, "offset", key, value, try(decode(value)) as value_text, timestamp from topic_messages
"""

STREAM_DEVICE_SESSIONS_SQL = """
with r as (select distinct topic, partition, "offset", key, timestamp as t from topic_arrivals where key is not null),
g as (select key, t, "offset", partition, topic,
             coalesce(t > lag(t) over (partition by key order by t) + interval 30 minutes, false)::int as starts from r),
s as (select key, t, sum(starts) over (partition by key order by t range unbounded preceding) as session from g)
select key, min(t) as session_start, max(t) as session_end, count(*) as n_records from s group by key, session
"""
