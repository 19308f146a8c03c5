"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from lodestone.__main__ import jobs, main


def test_list_names_every_job(capsys):
    main(["list"])
    names = [line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()]
    assert names == sorted(jobs()) and "word_count_tab" in names and "stream_cell_mutations" in names


def test_run_writes_tsv(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="lodestone-cli-"), "top")
    main(["run", "top_phones_by_total", "--tables", sf_small, "--out", out, "--format", "tsv"])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == 10 and all(len(line.split("\t")) == 5 for line in lines)


def _folder(**files):
    path = tempfile.mkdtemp(prefix="lodestone-cli-")
    for name, text in files.items():
        with open(os.path.join(path, name), "w") as f:
            f.write(text)
    return path


def test_count_words_of_a_folder(spark):
    source = _folder(a="x\ty\nx\n", b="y z\tx\n")
    out = os.path.join(_folder(), "out")
    main(["count-words", "--in", source, "--out", out])
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["x\t3", "y\t1", "y z\t1"]


def test_join_orders_of_a_mixed_folder(spark):
    source = _folder(t_order="1\t20260101\tp1\t2\n2\t20260101\tp9\t1\n", t_product="p1\tpen\tdesk\t1.50\n")
    out = os.path.join(_folder(), "out")
    main(["join-orders", "--in", source, "--out", out])
    assert [r.value for r in spark.read.text(out).collect()] == ["1\t20260101\tp1\t2\tpen\tdesk\t1.50"]
