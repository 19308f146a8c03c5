"""Whole files, storage listings, text readers and writers."""

from __future__ import annotations

import os
import tempfile

import pytest

from lodestone.operators import files as FI
from lodestone.operators import inventory as INV
from lodestone.sources.lines import read_text_lines
from lodestone.sources.sinks import write_delimited, write_merged_file, write_partitioned_delimited

INVENTORY = [("/r", True, 0), ("/r/a.txt", False, 5), ("/r/notxt", False, 2), ("/r/e", True, 0), ("/r/e/f", True, 0),
             ("/r/e/z.log", False, 0), ("/r/txt", True, 0), ("/r/txt/b.csv", False, 3), ("/r/x.TXT", False, 1),
             ("/r/c.txt.gz", False, 1), ("/r/_hidden.txt", False, 0), ("/rr/a.txt", False, 1)]


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame(INVENTORY, "path string, is_dir boolean, length bigint")


def scratch():
    return tempfile.mkdtemp(prefix="lodestone-io-")


def test_files_by_suffix(listing):
    got = sorted(r.path for r in INV.files_by_suffix(listing, "/r", "txt").collect())
    assert got == ["/r/_hidden.txt", "/r/a.txt", "/r/notxt"]


def test_empty_paths(listing):
    got = sorted((r.path, r.is_dir) for r in INV.empty_paths(listing, "/r").collect())
    assert got == [("/r/_hidden.txt", False), ("/r/e", True), ("/r/e/f", True), ("/r/e/z.log", False)]


def test_directory_sizes_and_listing(listing):
    got = {r.path: (r.n_files, r.total_bytes) for r in INV.directory_sizes(listing, "/r").collect()}
    assert got == {"/r": (7, 12), "/r/e": (1, 0), "/r/e/f": (0, 0), "/r/txt": (1, 3)}
    top = sorted(r.path for r in INV.list_directory(listing, "/r").collect())
    assert top == ["/r/_hidden.txt", "/r/a.txt", "/r/c.txt.gz", "/r/e", "/r/notxt", "/r/txt", "/r/x.TXT"]
    assert INV.files_under(listing, "/r/e").count() == 1


def test_merge_dedups_and_orders_bytes(spark):
    files = spark.createDataFrame([("p1", bytearray(b"b")), ("p2", bytearray(b"a\nc")), ("p3", bytearray(b"b")),
                                   ("p4", bytearray(b"")), ("p5", bytearray(b"\xff\xfe")), ("p6", bytearray(b"a"))],
                                  "path string, content binary")
    merged = FI.merged_contents(files).orderBy("pos").collect()
    assert [bytes(r.content) for r in merged] == [b"", b"a", b"a\nc", b"b", b"\xff\xfe"]
    out = os.path.join(scratch(), "merged")
    write_merged_file(FI.merged_contents(files), out, "content", "pos")
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), "rb") as fh:
        assert fh.read() == b"\na\na\nc\nb\n\xff\xfe\n"


def test_merge_spreads_files_with_a_common_header(spark):
    header = b"\xff\x00" * 100
    contents = [header + bytes([i]) + tail for i in range(40) for tail in (b"", b"x" * 90 + bytes([i % 7]), b"x" * 90)]
    contents += [b"", header, header[:50], b"\x7f"]
    files = spark.createDataFrame([(str(i), bytearray(c)) for i, c in enumerate(contents * 2)], "path string, content binary")
    placed = FI.with_place(files.select("content").distinct(), limit=400).collect()
    assert len({bytes(r.place) for r in placed}) > 40
    merged = FI.merged_contents(files, limit=400).orderBy("pos").collect()
    assert [bytes(r.content) for r in merged] == sorted(set(contents))
    assert [r.pos for r in merged] == list(range(1, len(set(contents)) + 1))


def test_duplicate_groups(spark):
    files = spark.createDataFrame([("b", bytearray(b"x")), ("a", bytearray(b"x")), ("c", bytearray(b"y")),
                                   ("d", bytearray(b"")), ("e", bytearray(b""))], "path string, content binary")
    got = sorted(tuple(r) for r in FI.duplicate_groups(files).collect())
    assert got == [("a", "a", 2), ("b", "a", 2), ("d", "d", 2), ("e", "d", 2)]
    distinct = {bytes(r.content): (r.n_files, r.first_path) for r in FI.distinct_contents(files).collect()}
    assert distinct == {b"x": (2, "a"), b"y": (1, "c"), b"": (2, "d")}


def test_delimited_writer_refuses_existing_folder(spark):
    out = os.path.join(scratch(), "wc")
    df = spark.createDataFrame([("a", 1), (None, 2)], "word string, cnt bigint")
    write_delimited(df, out, ["word", "cnt"])
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["\t2", "a\t1"]
    with pytest.raises(Exception):
        write_delimited(df, out, ["word", "cnt"])


def test_partitioned_writer_one_folder_per_value(spark):
    out = os.path.join(scratch(), "buckets")
    df = spark.createDataFrame([(0, "b", 1), (0, "a", 2), (2, "Z", 3)], "bucket int, word string, cnt bigint")
    write_partitioned_delimited(df, out, "bucket", ["word", "cnt"], sort_within=["word"])
    assert sorted(d for d in os.listdir(out) if d.startswith("bucket=")) == ["bucket=0", "bucket=2"]
    lines = [r.value for r in spark.read.text(os.path.join(out, "bucket=0")).collect()]
    assert lines == ["a\t2", "b\t1"]


def test_text_reader_numbers_lines_per_file(spark):
    folder = scratch()
    with open(os.path.join(folder, "one.txt"), "w") as fh:
        fh.write("x\n\ny\r\nz")
    with open(os.path.join(folder, "two.txt"), "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(1, 2001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    one = sorted((r.line_no, r.line) for r in rows if r.file_path.endswith("one.txt"))
    assert one == [(1, "x"), (2, ""), (3, "y"), (4, "z")]
    two = {r.line_no: r.line for r in rows if r.file_path.endswith("two.txt")}
    assert len(two) == 2000 and all(two[i] == f"line {i}" for i in range(1, 2001))


def test_listing_from_the_file_system_root(spark):
    rows = [("/", True, 0), ("/a", True, 0), ("/a/x.txt", False, 5), ("/b", True, 0), ("/y", False, 0)]
    entries = spark.createDataFrame(rows, "path string, is_dir boolean, length long")
    sizes = {r.path: (r.n_files, r.total_bytes) for r in INV.directory_sizes(entries, "/").collect()}
    assert sizes == {"/": (2, 5), "/a": (1, 5), "/b": (0, 0)}
    assert {r.path for r in INV.list_directory(entries, "/").collect()} == {"/a", "/b", "/y"}
    assert {r.path for r in INV.empty_paths(entries, "/").collect()} == {"/b", "/y"}
