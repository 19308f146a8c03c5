"""The cell table operators on the 19-row example table, byte-order rules and change merging."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodestone.functions.binary import bytes_to_int, int_to_bytes, int_to_bytes_literal
from lodestone.operators import cells as K
from lodestone.sources.tables import read_table
from tests.conftest import rows_of


def enc(n):
    return int_to_bytes_literal(n)


@pytest.fixture(scope="module")
def table(spark):
    rows = [("row1", "cf1", "name", b"no001"), ("row1", "cf1", "no", b"tom"), ("row1", "cf1", "age", enc(12))]
    for i in range(2, 20):
        rows += [(f"row{i}", "cf1", "name", f"no00{i}".encode()), (f"row{i}", "cf1", "no", f"tom{i}".encode()),
                 (f"row{i}", "cf1", "age", enc(i))]
    return spark.createDataFrame([(a, b, c, bytearray(d)) for a, b, c, d in rows], K.CELL_SCHEMA)


def keys(df):
    return sorted({r.row_key for r in df.collect()}, key=lambda s: s.encode())


def test_int_codec_round_trip(spark):
    values = [0, 1, -1, 12, -5, 2**31 - 1, -(2**31), 255, 256]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = df.select("v", int_to_bytes("v").alias("b")).select("v", "b", bytes_to_int("b").alias("back")).collect()
    for r in got:
        assert bytes(r.b) == enc(r.v) and r.back == r.v
    assert spark.createDataFrame([(bytearray(b"abc"),)], "b binary").select(bytes_to_int("b")).first()[0] is None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=20))
def test_int_codec_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    assert [r[0] for r in df.select(bytes_to_int(int_to_bytes("v"))).collect()] == values


def test_get_and_typed_rows(table):
    row10 = K.to_rows(K.get_row(table, "row10", "cf1")).first()
    assert (row10.name, row10.age, row10.no) == ("no0010", 10, "tom10")


def test_range_scan_in_byte_order(table):
    assert keys(K.range_scan(table, "row10", "row20")) == [f"row1{i}" for i in range(10)] + ["row2"]
    assert len(keys(K.range_scan(table, None, "row10"))) == 1
    assert len(keys(K.range_scan(table, "row9", None))) == 1


def test_range_with_value_filter(table):
    scanned = K.range_scan(table, "row3", "row7")
    got = K.filter_all(scanned, K.qualifier_predicate("=", "age"), K.value_predicate(">", enc(3)),
                       K.value_predicate("<", enc(10)))
    assert keys(got) == ["row4", "row5", "row6"]


def test_negative_values_rank_above_positive(spark):
    df = spark.createDataFrame([("a", "f", "q", bytearray(enc(-5))), ("b", "f", "q", bytearray(enc(5)))], K.CELL_SCHEMA)
    assert keys(K.filter_all(df, K.value_predicate("<", enc(10)))) == ["b"]


def test_family_qualifier_and_any(table):
    assert K.filter_all(table, K.family_predicate("=", "cf1"), K.qualifier_predicate("=", "name")).count() == 19
    assert K.filter_any(table, K.qualifier_predicate("=", "age"), K.qualifier_predicate("=", "no")).count() == 38


def test_row_filters(table):
    got = K.rows_where_column(table, "cf1", "name", "=", b"no007")
    assert keys(got) == ["row7"] and got.count() == 3
    missing = K.delete_cell(table, "row3", "cf1", "name")
    kept = K.rows_where_column_or_missing(missing, "cf1", "name", "=", b"no007")
    assert keys(kept) == ["row3", "row7"]


def test_prefix_scan_limit_counts_rows(table):
    got = K.prefix_scan_limit(table, "row12", "row", "na", 3)
    assert keys(got) == ["row12", "row13", "row14"] and {r.qualifier for r in got.collect()} == {"name"}


def test_limits_and_pages(table):
    assert keys(K.limit_rows(table, 2)) == ["row1", "row10"]
    assert K.limit_rows(table, 2).count() == 6
    assert keys(K.page_by_number(table, 3, 5)) == ["row19", "row2", "row3", "row4", "row5"]
    assert keys(K.page_by_number(table, 0, 5)) == keys(K.page_by_number(table, 1, 5))
    assert keys(K.page_by_number(table, 9, 5)) == []
    assert keys(K.page_from(table, "row1", 1, inclusive=False)) == ["row10"]


def test_pages_concatenate_to_the_full_scan(table):
    seen, start = [], None
    while True:
        page = keys(K.page_from(table, start, 4, inclusive=start is None))
        if not page:
            break
        seen += page
        start = page[-1]
    assert seen == keys(table)


def test_delete_keeps_other_cells(table):
    after = K.delete_cell(table, "row19", "cf1", "age")
    assert after.count() == 56 and len(keys(after)) == 19


def test_regions(spark):
    df = spark.createDataFrame([(k, "f", "q", bytearray(b"v")) for k in ["099", "100", "1000", "599", "600", "7"]],
                               K.CELL_SCHEMA)
    got = {r.row_key: r.region for r in K.with_region(df, ["100", "600"]).collect()}
    assert got == {"099": 0, "100": 1, "1000": 1, "599": 1, "600": 2, "7": 2}
    sizes = {r.region: (r.n_rows, r.n_cells, r.value_bytes) for r in K.region_sizes(df, ["100", "600"]).collect()}
    assert sizes == {0: (1, 1, 1), 1: (3, 3, 3), 2: (2, 2, 2)}


def test_uniform_boundaries():
    assert K.uniform_boundaries(b"100", b"600", 3) == [b"100", b"600"]
    five = K.uniform_boundaries(b"\x00", b"\x40", 6)
    assert five == [b"\x00", b"\x10", b"\x20", b"\x30", b"\x40"]
    assert five == sorted(five)
    with pytest.raises(ValueError):
        K.uniform_boundaries(b"a", b"b", 2)


def rows(df):
    return sorted((r.row_key, r.family, r.qualifier, bytes(r.value)) for r in df.collect())


def test_puts_are_idempotent(spark, table):
    puts = K.puts_frame(spark, "row1", [("cf1", "no", b"tomos"), ("cf2", "city", b"X")])
    once = K.put_cells(table, puts)
    twice = K.put_cells(once, puts)
    assert rows(once) == rows(twice)
    assert ("row1", "cf1", "no", b"tomos") in rows(once) and len(rows(once)) == 58


def test_change_log_highest_seq_wins(spark, table):
    changes = spark.createDataFrame(
        [("row1", "cf1", "no", "put", bytearray(b"a"), 1), ("row1", "cf1", "no", "put", bytearray(b"b"), 3),
         ("row1", "cf1", "no", "delete", None, 2), ("row2", "cf1", "age", "delete", None, 5),
         ("row2", "cf1", "age", "put", bytearray(b"z"), 4), ("new", "cf2", "x", "put", bytearray(b"n"), 6),
         ("ghost", "cf1", "x", "delete", None, 7), ("new", "cf2", "x", "put", bytearray(b"n"), 6)],
        K.CHANGE_SCHEMA,
    )
    merged = {(r.row_key, r.qualifier): bytes(r.value) for r in K.apply_changes(table, changes).collect()}
    assert merged[("row1", "no")] == b"b"
    assert ("row2", "age") not in merged
    assert merged[("new", "x")] == b"n" and ("ghost", "x") not in merged
    assert len(merged) == 57


def test_undeclared_family_fails(spark, table):
    bad = table.unionByName(spark.createDataFrame([("r", "cf9", "q", bytearray(b"v"))], K.CELL_SCHEMA))
    with pytest.raises(Exception, match="undeclared column family"):
        K.check_families(bad, ["cf1", "cf2"]).collect()


def test_counts_as_cells(spark):
    counts = spark.createDataFrame([("w", 3), ("", 9)], "word string, cnt bigint")
    got = [(r.row_key, bytes(r.value)) for r in K.counts_as_cells(counts).collect()]
    assert got == [("w", enc(3))]
    with pytest.raises(Exception, match="exceeds 32 bits"):
        K.counts_as_cells(spark.createDataFrame([("w", 2**31)], "word string, cnt bigint")).collect()


def test_decoded_listing(spark):
    df = spark.createDataFrame([("r", "cf2", "bal", bytearray(enc(-42))), ("r", "cf1", "name", bytearray("Zoë".encode()))],
                               K.CELL_SCHEMA)
    got = {r.qualifier: r.value_text for r in K.list_decoded(df).collect()}
    assert got == {"bal": "-42", "name": "Zoë"}


def test_deep_pages_use_positions(table, monkeypatch):
    near = keys(K.page_by_number(table, 3, 5))
    monkeypatch.setattr(K, "DEEP_PAGE_ROWS", 3)
    assert keys(K.page_by_number(table, 3, 5)) == near == ["row19", "row2", "row3", "row4", "row5"]
    assert keys(K.page_by_number(table, 9, 5)) == []


def test_history_is_the_same_for_every_stretch(spark, sf_small):
    cells, log = read_table(spark, sf_small, "kv_cells"), read_table(spark, sf_small, "kv_mutations")
    assert rows_of(K.history(cells, log, stretch=50)) == rows_of(K.history(cells, log))
