"""Jobs without an exact answer, checked against exact computations on the real tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from lodestone.functions.split import split_tokens
from lodestone.plans import flows, streams, words
from lodestone.sources.tables import read_table
from lodestone.streaming.words import decoded_text


def test_quantile_positions_within_tolerance(spark, sf_mid):
    totals = sorted(r.total_flow for r in flows.phone_flow_totals(spark, sf_mid).collect())
    p = len(totals)
    for row in flows.approx_phone_total_quantiles(spark, sf_mid).collect():
        target = math.ceil(row.q * p)
        positions = [i + 1 for i, v in enumerate(totals) if v == row.value]
        assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * p


def test_distinct_estimate_within_five_percent(spark, sf_mid):
    exact = words.word_count_tab(spark, sf_mid).count()
    estimate = words.approx_distinct_words(spark, sf_mid).first().distinct_words
    assert abs(estimate - exact) <= 0.05 * exact


def test_windowed_counts_equal_batch_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {(r.window_start, r.word): r.cnt for r in streams.stream_word_count_windowed(spark, tables).collect()}
    messages = read_table(spark, tables, "topic_messages").where(F.col("topic") == "wordlines")
    records = messages.dropDuplicates(["topic", "partition", "offset"]).where(decoded_text().isNotNull())
    batch = (
        records.select("timestamp", F.explode(split_tokens(decoded_text(), " ")).alias("word"))
        .groupBy(F.window("timestamp", "10 minutes").alias("w"), "word")
        .count()
    )
    want = {(r.w.start, r.word): r["count"] for r in batch.collect()}
    assert got == want and len(want) > 100
