"""Jobs that write outputs: folders, layouts, formats and the catalog table."""

from __future__ import annotations

import os
import tempfile

import pytest

from lodestone.plans import cells, files, friends, scores, words
from lodestone.sources.tables import read_table


def out_dir():
    return os.path.join(tempfile.mkdtemp(prefix="lodestone-out-"), "out")


def text_lines(spark, path):
    return [r.value for r in spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).collect()]


def test_create_cell_table_and_namespace_rules(spark, sf_small):
    table = cells.create_cell_table(spark, sf_small)
    assert table.count() == read_table(spark, sf_small, "kv_cells").count()
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES ns1.t1").collect()}
    assert props["column_families"] == "cf1,cf2"
    with pytest.raises(Exception):
        spark.sql("DROP NAMESPACE ns1")
    again = cells.create_cell_table(spark, sf_small)
    assert again.count() == table.count()


def test_pass_fail_outputs(spark, sf_small):
    out = out_dir()
    scores.write_pass_fail(spark, sf_small, out)
    outcomes = sorted(d for d in os.listdir(out) if d.startswith("outcome="))
    routed = scores.pooled_mean_pass_fail(spark, sf_small)
    want = sorted(f"outcome={r.outcome}" for r in routed.select("outcome").distinct().collect())
    assert outcomes == want
    total = sum(len(text_lines(spark, os.path.join(out, d))) for d in outcomes)
    assert total == routed.count()
    assert all(len(line.split("\t")) == 3 for line in text_lines(spark, os.path.join(out, outcomes[0])))


def test_bucketed_outputs_sorted_by_word(spark, sf_small):
    out = out_dir()
    words.write_bucketed_word_count(spark, sf_small, out)
    for d in sorted(x for x in os.listdir(out) if x.startswith("bucket=")):
        parts = sorted(p for p in os.listdir(os.path.join(out, d)) if p.startswith("part-"))
        lines = []
        for p in parts:
            with open(os.path.join(out, d, p), "rb") as fh:
                lines += fh.read().split(b"\n")[:-1]
        keys = [line.rsplit(b"\t", 1)[0] for line in lines]
        assert keys == sorted(keys)


def test_region_layout(spark, sf_small):
    out = out_dir()
    cells.write_split_layout(spark, sf_small, out)
    regions = sorted(d for d in os.listdir(out) if d.startswith("region="))
    assert regions and set(regions) <= {"region=0", "region=1", "region=2", "region=3"}
    back = spark.read.parquet(out)
    assert back.count() == read_table(spark, sf_small, "kv_cells").count()


def test_list_outputs_are_comma_joined(spark, sf_small):
    out = out_dir()
    friends.write_common_friends(spark, sf_small, out)
    sample = text_lines(spark, out)[0].split("\t")
    assert len(sample) == 3 and sample[0] < sample[1]
    out = out_dir()
    friends.write_inverted_index(spark, sf_small, out)
    friend, users = text_lines(spark, out)[0].split("\t")
    assert users.split(",") == sorted(users.split(","), key=lambda u: u.encode())


def test_value_counts_export_and_merged_file(spark, sf_small):
    out = out_dir()
    cells.write_value_counts(spark, sf_small, out)
    assert len(text_lines(spark, out)) == cells.cells_value_count_export(spark, sf_small).count()
    out = out_dir()
    files.write_merged_small_files(spark, sf_small, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1


def test_table_versions_are_never_overwritten(spark, sf_small):
    root = out_dir()
    df = read_table(spark, sf_small, "kv_cells").limit(3)
    first = cells.save_version(df, root)
    second = cells.save_version(df, root)
    assert first != second and os.path.isdir(first.replace("file:", "")) and os.path.isdir(second)


def test_namespace_drops_after_its_table(spark, sf_small):
    cells.load_cell_table(spark, read_table(spark, sf_small, "kv_cells"), "ns_tmp", "t_tmp", ("cf1", "cf2"))
    with pytest.raises(Exception):
        cells.drop_namespace(spark, "ns_tmp")
    cells.drop_cell_table(spark, "ns_tmp", "t_tmp")
    cells.drop_namespace(spark, "ns_tmp")
    assert "ns_tmp" not in [r[0] for r in spark.sql("SHOW NAMESPACES").collect()]
