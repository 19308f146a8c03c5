"""Typed delimited reads, text round trips, folder merges and a mixed-folder join from real files."""

from __future__ import annotations

import os
import tempfile

import pytest
from lodestone.operators import cells as K
from lodestone.plans import files, flows, words
from lodestone.sources.delimited import parse_delimited, read_delimited


def scratch():
    return tempfile.mkdtemp(prefix="lodestone-read-")


def write_text(folder, name, text, mode="w"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as fh:
        fh.write(text)
    return path


def test_positional_fields_from_the_end(spark):
    lines = spark.createDataFrame([("13800\tmac\t1.2.3.4\thost\t10\t20",), ("13900\tmac\t1.2.3.4\t 5\t6",)], "line string")
    got = parse_delimited(lines, "\t", "phone string, up bigint, down bigint", positions=[1, -2, -1]).collect()
    assert [tuple(r) for r in got] == [("13800", 10, 20), ("13900", 5, 6)]


def test_strict_parse_fails_on_missing_and_bad_fields(spark):
    short = spark.createDataFrame([("a\t1",)], "line string")
    with pytest.raises(Exception, match="missing field c"):
        parse_delimited(short, "\t", "a string, b int, c int").collect()
    bad = spark.createDataFrame([("a\t1\tx",)], "line string")
    with pytest.raises(Exception, match="bad c"):
        parse_delimited(bad, "\t", "a string, b int, c int").collect()
    lenient = parse_delimited(bad, "\t", "a string, b int, c int", strict=False).first()
    assert tuple(lenient) == ("a", 1, None)
    extra = parse_delimited(spark.createDataFrame([("a\t1\t2\tmore",)], "line string"), "\t", "a string, b int").first()
    assert tuple(extra) == ("a", 1)


def test_word_count_text_round_trip(spark, sf_small):
    out = scratch()
    words.write_word_count_tab(spark, sf_small, f"{out}/wc")
    back = {r.word: r.cnt for r in words.read_word_counts(spark, f"{out}/wc").collect()}
    assert back == {r.word: r.cnt for r in words.word_count_tab(spark, sf_small).collect()}
    words.write_sorted_word_counts(spark, f"{out}/wc", f"{out}/sorted")
    assert spark.read.option("lineSep", "\n").text(f"{out}/sorted").count() == len(back)


def test_bad_count_fails_the_read(spark):
    folder = scratch()
    write_text(folder, "part-0", "a\t1\nb\tx\n")
    with pytest.raises(Exception, match="bad cnt"):
        words.read_word_counts(spark, folder).collect()


def test_flow_totals_text_round_trip(spark, sf_small):
    out = scratch()
    flows.write_flow_totals(spark, sf_small, f"{out}/totals")
    back = sorted(tuple(r) for r in flows.read_flow_totals(spark, f"{out}/totals").collect())
    assert back == sorted(tuple(r) for r in flows.phone_flow_totals(spark, sf_small).collect())
    flows.write_sorted_flow_totals(spark, f"{out}/totals", f"{out}/sorted")
    first = spark.read.text(f"{out}/sorted").collect()
    assert len(first) == len(back)


def test_merge_folder_reads_files_whole(spark):
    src, out = scratch(), scratch()
    write_text(src, "a/1.txt", "b")
    write_text(src, "a/2.txt", "a\nc")
    write_text(src, "b/3.txt", "b")
    write_text(src, "b/4.bin", b"\xff\x00", mode="wb")
    files.merge_folder(spark, src, f"{out}/merged")
    part = [p for p in os.listdir(f"{out}/merged") if p.startswith("part-")]
    with open(os.path.join(out, "merged", part[0]), "rb") as fh:
        assert fh.read() == b"a\nc\nb\n\xff\x00\n"


def test_rows_to_cells(spark):
    rows = spark.createDataFrame([("row2", "no002", None, 2)], "row_key string, name string, no string, age int")
    got = sorted((r.qualifier, bytes(r.value)) for r in K.rows_to_cells(rows, "cf1").collect())
    assert got == [("age", b"\x00\x00\x00\x02"), ("name", b"no002")]


def test_delimited_reader_on_files(spark):
    src = scratch()
    write_text(src, "x.txt", "math,ann,90\nart,bo,7\n")
    got = sorted(tuple(r) for r in read_delimited(spark, src, ",", "course string, name string, score int").collect())
    assert got == [("art", "bo", 7), ("math", "ann", 90)]
