"""Streaming word counts over message topics.

A record counts once per ``(topic, partition, offset)`` however often it is delivered: the stream's state
remembers the ranges of offsets that it has seen (see ``streaming.seen``). Records whose value is null or not
valid UTF-8 are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions.split import split_tokens
from lodestone.streaming.seen import first_deliveries

RECORD_ID = ("topic", "partition", "offset")
WINDOW_KEY = ("window_start", "window_end", "word")
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, word string, cnt bigint"


def decoded_text(value: str = "value"):
    """UTF-8 text of a binary value; NULL when the value is null or not valid UTF-8."""
    return F.try_validate_utf8(F.col(value).cast("string"))


def message_words(messages: DataFrame, topic: str) -> DataFrame:
    """One row per space-separated token of each distinct record of ``topic`` (Java split rules)."""
    records = first_deliveries(messages.where(F.col("topic") == topic).select(*RECORD_ID, "value"))
    text = decoded_text()
    return records.where(text.isNotNull()).select(F.explode(split_tokens(text, " ")).alias("word"))


def running_word_count(messages: DataFrame, topic: str) -> DataFrame:
    """``(word, cnt)`` since the stream began; emit with output mode 'complete'."""
    return message_words(messages, topic).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def windowed_word_count(messages: DataFrame, topic: str, window: str = "10 minutes",
                        watermark: str = "1 hour") -> DataFrame:
    """``(window_start, window_end, word, cnt)`` per window of message time.

    The watermark trails the newest message time by ``watermark``; records older than it are dropped
    and windows behind it are final. Output mode 'update' emits a window whenever its counts change. Copies of a record are
    removed while they arrive within the watermark. With two stateful steps (de-duplication, then the
    window count) Spark judges lateness against the watermark of the previous micro-batch, so a record
    is dropped once it is older than the watermark that batch had already reached.
    """
    records = (
        messages.where(F.col("topic") == topic)
        .withWatermark("timestamp", watermark)
        .dropDuplicatesWithinWatermark(list(RECORD_ID))
    )
    text = decoded_text()
    words = records.where(text.isNotNull()).select("timestamp", F.explode(split_tokens(text, " ")).alias("word"))
    return (
        words.groupBy(F.window("timestamp", window).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt")
    )


def landed_records(messages: DataFrame) -> DataFrame:
    """Distinct records with their value decoded: the landing table's rows."""
    # As a number, the time is passed on unchanged in every session time zone.
    exact = messages.select(*RECORD_ID, "key", "value", F.unix_micros("timestamp").alias("micros"))
    return first_deliveries(exact).select(
        *RECORD_ID, "key", "value", decoded_text().alias("value_text"), F.timestamp_micros("micros").alias("timestamp")
    )
