"""Streaming jobs: per-batch snapshots, restarts from a checkpoint, redelivered records, late data."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lodestone.operators import cells as K
from lodestone.operators import flows as FL
from lodestone.plans import streams as ST
from lodestone.sources.tables import read_table
from lodestone.streaming import seen
from lodestone.streaming import sinks as SK
from lodestone.streaming import upserts as U
from lodestone.streaming.sources import stream_table
from lodestone.streaming.words import WINDOW_KEY, WINDOW_SCHEMA
from tests.conftest import rows_of

MSG_SCHEMA = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("key", pa.binary()), ("value", pa.binary()), ("timestamp", pa.timestamp("us", tz="UTC"))])
T0 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def folder():
    return tempfile.mkdtemp(prefix="lodestone-stream-")


def write_messages(path, name, records):
    rows = [{"topic": t, "partition": p, "offset": o, "key": None, "value": v, "timestamp": ts}
            for t, p, o, v, ts in records]
    pq.write_table(pa.Table.from_pylist(rows, schema=MSG_SCHEMA), os.path.join(path, name))


def snapshots(spark, root):
    return [{r.word: r.cnt for r in spark.read.parquet(SK.version_path(root, v)).collect()}
            for v in SK.committed_versions(spark, root)]


def test_complete_table_after_every_batch(spark):
    src, work = folder(), folder()
    write_messages(src, "0.parquet", [("wordlines", 0, 0, b"a b a", T0)])
    write_messages(src, "1.parquet", [("wordlines", 0, 1, b"b c", T0)])
    messages = stream_table(spark, src, "topic_messages", max_files_per_trigger=1)
    q = ST.start_message_word_count(messages, "wordlines", f"{work}/snap", f"{work}/ck", available_now=True)
    q.awaitTermination()
    assert snapshots(spark, f"{work}/snap") == [{"a": 2, "b": 1}, {"a": 2, "b": 2, "c": 1}]


def test_restart_counts_redelivered_record_once(spark):
    src, work = folder(), folder()
    write_messages(src, "0.parquet", [("wordlines", 0, 0, b"x y", T0), ("other", 0, 0, b"zzz", T0),
                                      ("wordlines", 1, 0, None, T0), ("wordlines", 1, 1, b"\xff\xfe", T0)])

    def run():
        ST.start_message_word_count(
            stream_table(spark, src, "topic_messages"), "wordlines", f"{work}/snap", f"{work}/ck", available_now=True
        ).awaitTermination()

    run()
    write_messages(src, "1.parquet", [("wordlines", 0, 0, b"x y", T0), ("wordlines", 0, 1, b" x  ", T0)])
    run()
    assert snapshots(spark, f"{work}/snap")[-1] == {"x": 2, "y": 1, "": 1}


def test_landing_exactly_once_across_restart(spark):
    src, work = folder(), folder()
    write_messages(src, "0.parquet", [("t", 0, 0, b"a", T0), ("t", 0, 0, b"a", T0), ("t", 1, 0, None, T0)])
    for extra in (None, "1.parquet"):
        if extra:
            write_messages(src, extra, [("t", 0, 0, b"a", T0), ("t", 0, 1, b"\xc3\x28", T0)])
        ST.start_message_landing(stream_table(spark, src, "topic_messages"), f"{work}/table", f"{work}/ck",
                                 available_now=True).awaitTermination()
    got = sorted((r.topic, r.partition, r.offset, r.value_text) for r in spark.read.parquet(f"{work}/table").collect())
    assert got == [("t", 0, 0, "a"), ("t", 0, 1, None), ("t", 1, 0, None)]


def test_windowed_counts_drop_late_records(spark):
    src, work = folder(), folder()
    write_messages(src, "0.parquet", [("w", 0, 0, b"a", T0), ("w", 0, 1, b"a b", T0 + dt.timedelta(hours=2))])
    time.sleep(1.1)
    write_messages(src, "1.parquet", [("w", 0, 2, b"c", T0 + dt.timedelta(hours=3))])
    time.sleep(1.1)
    write_messages(src, "2.parquet", [("w", 0, 3, b"late", T0 - dt.timedelta(minutes=30)),
                                      ("w", 0, 4, b"a", T0 + dt.timedelta(hours=5))])
    messages = stream_table(spark, src, "topic_messages", max_files_per_trigger=1)
    ST.start_windowed_word_count(messages, "w", f"{work}/table", f"{work}/ck", available_now=True).awaitTermination()
    table = SK.read_upserted(spark, f"{work}/table", WINDOW_SCHEMA, WINDOW_KEY)
    got = sorted((r.window_start.hour, r.word, r.cnt) for r in table.collect())
    assert got == [(10, "a", 1), (12, "a", 1), (12, "b", 1), (13, "c", 1), (15, "a", 1)]


def _split_table(spark, df, path, parts):
    """Write ``df`` as ``parts`` Parquet files (in a shuffled order) to feed a file stream."""
    pdf = df.toPandas().sample(frac=1.0, random_state=3)
    size = -(-len(pdf) // parts)
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/_tmp{i}")
        name = [f for f in os.listdir(f"{path}/_tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{path}/_tmp{i}/{name}", f"{path}/{i:03d}.parquet")


def test_flow_totals_stream_equals_batch_with_restart(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, tables, "flow_records")
    repeated = lines.unionByName(lines.limit(50))
    src, work = folder(), folder()
    _split_table(spark, repeated, src, 4)
    for _ in range(2):
        ST.start_flow_totals(stream_table(spark, src, "flow_records", max_files_per_trigger=1), f"{work}/totals",
                             f"{work}/ck", available_now=True).awaitTermination()
    final = U.read_totals(spark, f"{work}/totals")
    assert rows_of(final) == rows_of(FL.flow_totals(FL.valid_flows(lines)))


def test_cell_mutation_stream_ignores_older_changes(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    cells = read_table(spark, tables, "kv_cells")
    mutations = read_table(spark, tables, "kv_mutations")
    src, work = folder(), folder()
    _split_table(spark, mutations, src, 3)
    stream = stream_table(spark, src, "kv_mutations", max_files_per_trigger=1)
    ST.start_cell_mutations(stream, cells, f"{work}/cells", f"{work}/ck", available_now=True).awaitTermination()
    assert rows_of(U.read_cells(spark, f"{work}/cells")) == rows_of(K.apply_changes(cells, mutations))


def test_micro_batch_writes_only_its_changes_and_may_be_repeated(spark):
    root = os.path.join(folder(), "table")
    write = SK.upsert_writer(root, ["k"], batches_per_version=2)

    def batch(*rows):
        return spark.createDataFrame(rows, "k string, v long")

    def table():
        return sorted(tuple(r) for r in SK.read_upserted(spark, root, "k string, v long", ["k"]).collect())

    assert table() == []
    write(batch(("a", 1), ("b", 1)), 0)
    for _ in range(2):
        write(batch(("a", 2)), 1)
    assert table() == [("a", 2), ("b", 1)]
    assert spark.read.parquet(SK.version_path(root, 0)).where("batch = 1").distinct().count() == 1
    for _ in range(2):
        write(batch(("c", None)), 2)
    assert SK.committed_versions(spark, root) == [0, 1]
    assert table() == [("a", 2), ("b", 1), ("c", None)]


def test_invalid_flow_lines_are_set_aside_once_across_a_restart(spark):
    src, work = folder(), folder()
    lines = [("f", 1, "138\tx\t10\t20"), ("f", 2, "138\tx\tten\t20"), ("f", 3, "")]
    for name, rows in (("0", lines[:2]), ("1", lines)):
        frame = pa.Table.from_pylist([{"file_path": f, "line_no": n, "line": t} for f, n, t in rows])
        pq.write_table(frame, os.path.join(src, f"{name}.parquet"))
        ST.start_flow_quarantine(stream_table(spark, src, "flow_records"), f"{work}/bad", f"{work}/ck",
                                 available_now=True).awaitTermination()
    assert sorted(r.line_no for r in spark.read.parquet(f"{work}/bad").collect()) == [2, 3]


def test_late_records_join_sessions(spark):
    src, work = folder(), folder()
    minutes = [("0", [0, 30, 90, 200]), ("1", [60, 0]), ("2", [121])]
    schema = pa.schema([(n, t) for n, t in zip(MSG_SCHEMA.names, MSG_SCHEMA.types)])
    for name, batch in minutes:
        rows = [{"topic": "t", "partition": 0, "offset": m, "key": b"dev", "value": None,
                 "timestamp": T0 + dt.timedelta(minutes=m)} for m in batch]
        rows.append({**rows[0], "offset": 1000, "key": None})
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(src, f"{name}.parquet"))
        ST.start_device_activity(stream_table(spark, src, "topic_messages"), f"{work}/a", f"{work}/ck",
                                 available_now=True).awaitTermination()
    got = sorted((r.session_start, r.session_end, r.n_records) for r in U.read_sessions(spark, f"{work}/a").collect())
    start = got[0][0]
    assert [((a - start).seconds // 60, (b - start).seconds // 60, n) for a, b, n in got] == [
        (0, 90, 4), (121, 121, 1), (200, 200, 1)]


def test_cell_mutation_stream_resumes_after_new_files(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    cells = read_table(spark, tables, "kv_cells")
    mutations = read_table(spark, tables, "kv_mutations")
    staged, src, work = folder(), folder(), folder()
    _split_table(spark, mutations, staged, 3)
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))

    def run():
        stream = stream_table(spark, src, "kv_mutations", max_files_per_trigger=1)
        ST.start_cell_mutations(stream, cells, f"{work}/cells", f"{work}/ck", available_now=True).awaitTermination()

    for name in parts[:2]:
        os.link(os.path.join(staged, name), os.path.join(src, name))
    run()
    time.sleep(1.1)
    os.link(os.path.join(staged, parts[2]), os.path.join(src, parts[2]))
    run()
    assert rows_of(U.read_cells(spark, f"{work}/cells")) == rows_of(K.apply_changes(cells, mutations))


def test_runs_of_places_equal_a_set_of_places():
    rng = random.Random(2)
    known, runs = set(), np.zeros((0, 2), dtype=np.int64)
    for _ in range(200):
        batch = np.array(sorted({rng.randrange(120) for _ in range(rng.randint(0, 6))}), dtype=np.int64)
        new = seen.unseen(batch, runs)
        assert batch[new].tolist() == [p for p in batch.tolist() if p not in known]
        runs = seen.with_places(batch[new], runs)
        known |= set(batch.tolist())
        assert {p for a, b in runs.tolist() for p in range(a, b)} == known
        assert (runs[1:, 0] > runs[:-1, 1]).all()
    assert len(runs) < len(known) / 3


def test_state_of_a_long_ordered_stream_stays_small(spark):
    """Three runs over two topic partitions; the last delivers old records again, from one end to the other."""
    src, work, n = folder(), folder(), 30_000
    batches = [range(n // 2), range(n // 2, n), range(0, n + 100, 7)]
    for i, offsets in enumerate(batches):
        write_messages(src, f"{i}.parquet", [("wordlines", p, o, b"w", T0) for p in (0, 1) for o in reversed(offsets)])
        q = ST.start_message_word_count(stream_table(spark, src, "topic_messages"), "wordlines", f"{work}/snap", f"{work}/ck",
                                        available_now=True)
        q.awaitTermination()
        kept = sum(s["numRowsTotal"] for s in q.lastProgress["stateOperators"])
        assert kept <= 2 * seen.STRIPES + 1
    late = len([o for o in batches[2] if o >= n])
    assert snapshots(spark, f"{work}/snap") == [{"w": n}, {"w": 2 * n}, {"w": 2 * (n + late)}]
