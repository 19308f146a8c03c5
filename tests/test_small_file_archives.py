"""Small files packed into archives of one block at most."""

from __future__ import annotations

import math
import random

import pytest

from lodestone.operators import inventory as INV
from lodestone.plans import files as P

LISTING = "path string, is_dir boolean, length long"


def check(rows, small, block):
    rows = sorted(map(tuple, rows), key=lambda r: r[0].encode())
    assert [(r[0], r[3]) for r in rows] == sorted(small, key=lambda f: f[0].encode())
    archive, used = 0, 0
    for _, number, start, length in rows:
        if number != archive:
            assert number == archive + 1
            archive, used = number, 0
        assert start == used
        used += length
        assert used <= block
    total = sum(length for _, length in small)
    assert archive <= max(min(1, len(small)), 2 * math.ceil(total / block))


@pytest.mark.parametrize("lengths", [
    [], [0], [0, 0, 0], [100, 5, 250], [99, 99, 99], [50, 50, 0, 50, 50, 0], [1, 99, 1, 99, 1], [60] * 9, [0, 10, 0, 95, 0],
])
def test_odd_sizes(spark, lengths):
    files = [(f"/d/{i}", n) for i, n in enumerate(lengths)]
    entries = spark.createDataFrame([("/d", True, 0)] + [(p, False, n) for p, n in files], LISTING)
    check(INV.pack_small_files(entries, 100).collect(), [f for f in files if f[1] < 100], 100)


def test_many_random_sizes(spark):
    rnd = random.Random(3)
    files = [(f"/d/{rnd.choice('_.aZé')}{i}", rnd.choice([0, 1, 20, 70, 99])) for i in range(400)]
    entries = spark.createDataFrame([(p, False, n) for p, n in files], LISTING)
    check(INV.pack_small_files(entries, 100).collect(), files, 100)


def test_whole_listing(spark, sf_mid):
    entries = spark.read.parquet(f"{sf_mid}/fs_entries.parquet").where("not is_dir").select("path", "length")
    small = [tuple(r) for r in entries.collect() if r.length < INV.BLOCK_BYTES]
    check(P.small_file_archives(spark, sf_mid).collect(), small, INV.BLOCK_BYTES)
