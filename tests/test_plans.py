"""Physical plan checks: broadcast lookups, pushed filters, pruned columns, no Python evaluation."""

from __future__ import annotations

import importlib
import os

import pytest

from lodestone.operators import cells as K
from lodestone.plans import cells, flows, words
from lodestone.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_pushes_key_filters(spark, sf_small):
    text = plan(cells.cell_range_scan(spark, sf_small))
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,row10), LessThan(row_key,row20)]" in text


def test_scans_read_only_needed_columns(spark, sf_small):
    text = plan(K.get_row(read_table(spark, sf_small, "kv_cells"), "row10", "cf1"))
    assert "ReadSchema: struct<row_key:string,family:string,qualifier:string,value:binary>" in text
    text = plan(flows.phone_flow_totals(spark, sf_small))
    assert "ReadSchema: struct<file_path:string,line_no:bigint,line:string>" in text


def test_word_count_filters_paths_at_the_scan(spark, sf_small):
    text = plan(words.word_count_tab(spark, sf_small))
    assert "StringContains(file_path,/tabbed/)" in text
    assert text.count("HashAggregate") >= 2


MODULES = ["words", "flows", "scores", "catalog", "friends", "cells", "files"]


@pytest.mark.parametrize("module", MODULES)
def test_no_python_evaluation(spark, sf_small, module):
    mod = importlib.import_module(f"lodestone.plans.{module}")
    for name, fn in vars(mod).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
            continue
        code = getattr(fn, "__code__", None)
        if code is None or code.co_varnames[:2] != ("spark", "tables_dir") or code.co_argcount != 2:
            continue
        if fn.__annotations__.get("return") != "DataFrame" or name.startswith("stream_"):
            continue
        text = plan(fn(spark, sf_small))
        assert not any(node in text for node in PYTHON_NODES), name
    assert os.path.isdir(sf_small)
