"""Files as ordered parts: nothing is lost at any size, and small files share tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lodestone.sources.ranges import Part, pack, parts_of, read_file_parts


def test_files_of_all_sizes_arrive_in_order(spark, tmp_path):
    rng = random.Random(3)
    sizes = {"a.bin": 10_500, "b/empty": 0, "b/exact": 2000, "b/_hidden": 1, "b/.dot": 999, "ü c/long": 30_001}
    written = {}
    for name, size in sizes.items():
        file = tmp_path / name
        file.parent.mkdir(exist_ok=True)
        file.write_bytes(rng.randbytes(size))
        written[str(file)] = file.read_bytes()
    parts = read_file_parts(spark, str(tmp_path), part_bytes=1000).collect()
    assert max(len(p.content) for p in parts) == 1000 and len(parts) == 11 + 1 + 2 + 1 + 1 + 31
    got = {}
    for p in sorted(parts, key=lambda p: (p.path, p.part)):
        assert p.start == len(got.get(p.path, b""))
        got[p.path] = got.get(p.path, b"") + bytes(p.content)
    assert got == written


def test_small_files_share_a_task_and_large_files_are_split(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"{i:03}").write_text("tiny")
    (tmp_path / "large").write_bytes(bytes(9 << 20))
    parts = read_file_parts(spark, str(tmp_path), part_bytes=3 << 20, task_bytes=100 << 20)
    per_task = parts.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) == 4 and sum(r["count"] for r in per_task) == 303


def test_planning():
    assert parts_of("f", 5_000_000_000, 2_000_000_000)[2] == Part("f", 2, 4_000_000_000, 1_000_000_000)
    whole = [p for i in range(5) for p in parts_of(f"f{i}", 40, 100)]
    assert [len(t.parts) for t in pack(whole, 100, open_cost=0)] == [2, 2, 1]
    assert [len(t.parts) for t in pack(whole, 10, open_cost=0)] == [1] * 5
    assert pack([], 100) == []


def test_empty_folder(spark, tmp_path):
    assert read_file_parts(spark, str(tmp_path)).count() == 0
