"""Cell tables laid out for lookups: how few rows a lookup and a deep page read, and that nothing is lost."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lodestone.operators import cells as K
from lodestone.operators import keyed
from tests.conftest import rows_of

ROWS = 40_000


@pytest.fixture(scope="module")
def cells(spark):
    """Rows in no order, each with a cell in two families."""
    ids = spark.range(ROWS).selectExpr(f"id * 7919 % {ROWS} AS n")
    return ids.selectExpr(
        "concat('row', n) AS row_key", "explode(array('cf1', 'cf2')) AS family", "'name' AS qualifier",
        "cast(concat('value ', n) AS binary) AS value",
    )


@pytest.fixture(scope="module")
def root(cells):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "table")
    keyed.write_keyed_table(cells, path, step=1000)
    return path


def rows_read(df) -> int:
    """Rows that the scans of ``df`` hand on, after leaving out files, row groups and pages."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = [leaves.apply(i) for i in range(leaves.size())]
        return sum(s.metrics().apply("numOutputRows").value() for s in scans)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_nothing_is_lost_and_files_hold_key_ranges(spark, cells, root):
    table = keyed.read_keyed_table(spark, root)
    assert rows_of(table) == rows_of(cells)
    files = spark.read.parquet(f"{root}/cells").groupBy("family", "_metadata.file_path").agg(F.min("row_key"), F.max("row_key"))
    found = sorted((r[0], r[2], r[3]) for r in files.collect())
    assert all(a[2] <= b[1] for a, b in zip(found, found[1:]) if a[0] == b[0])


def test_lookup_reads_a_small_part_of_the_table(spark, root):
    table = keyed.read_keyed_table(spark, root)
    hit = K.get_row(table, "row1234", "cf1")
    assert [bytes(r.value) for r in hit.collect()] == [b"value 1234"]
    assert rows_read(hit) <= ROWS / 20
    # No such key, though it lies within the range of a file: the Bloom filter leaves that out as well.
    assert rows_read(K.get_row(table, "row1234x", "cf1")) == 0


@pytest.mark.parametrize("page,size", [(0, 20), (1, 7), (51, 20), (1999, 20), (2000, 20), (2001, 20), (3, 1500)])
def test_pages_by_index_equal_sorted_pages(spark, cells, root, page, size):
    keys = sorted(f"row{i}" for i in range(ROWS))
    start = (max(page, 1) - 1) * size
    got = keyed.read_page(spark, root, page, size)
    assert sorted(r.row_key for r in got.where("family = 'cf2'").collect()) == keys[start : start + size]
    assert got.count() == 2 * len(keys[start : start + size])


def test_empty_table(spark, cells, tmp_path):
    keyed.write_keyed_table(cells.limit(0), str(tmp_path / "t"))
    assert keyed.read_page(spark, str(tmp_path / "t"), 1, 5).count() == 0
