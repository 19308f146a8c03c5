"""A storage tree read by Spark against a plain walk of it."""

from __future__ import annotations

import os

import pytest

from lodestone.operators import inventory as INV


def test_listing_equals_a_plain_walk(spark, tmp_path):
    for name, size in [("a.txt", 3), ("_hidden", 1), (".dot/x", 0), ("b/c/d/deep.txt", 70), ("b/ü é.log", 5), ("b/c/2", 2)]:
        file = tmp_path / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(bytes(size))
    (tmp_path / "b" / "nothing").mkdir()
    for i in range(30):
        (tmp_path / f"wide{i}").mkdir()
    want = []
    for folder, folders, files in os.walk(tmp_path):
        want += [(os.path.join(folder, f), True, 0) for f in folders]
        want += [(os.path.join(folder, f), False, os.path.getsize(os.path.join(folder, f))) for f in files]
    listing = INV.read_storage_listing(spark, str(tmp_path))
    assert sorted(map(tuple, listing.collect())) == sorted(want)
    deep = INV.files_by_suffix(listing, str(tmp_path / "b"), "txt")
    assert [r.path for r in deep.collect()] == [str(tmp_path / "b/c/d/deep.txt")]


def test_empty_and_missing_folders(spark, tmp_path):
    assert INV.read_storage_listing(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="none"):
        INV.read_storage_listing(spark, str(tmp_path / "none"))
