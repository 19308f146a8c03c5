"""Each job with reference SQL must return exactly the rows of that SQL (run in DuckDB)."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import assert_matches_sql

MODULES = ["words", "flows", "scores", "catalog", "friends", "cells", "files", "streams"]


def _cases():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"lodestone.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)) and job in mod.__dict__ and getattr(mod, job).__module__ == mod.__name__:
                    out.append((name, job))
    return out


CASES = _cases()


def test_every_module_has_cases():
    assert {m for m, _ in CASES} == set(MODULES)


@pytest.mark.parametrize("module,job", CASES, ids=[f"{m}.{j}" for m, j in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, module, job, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    mod = importlib.import_module(f"lodestone.plans.{module}")
    df = getattr(mod, job)(spark, tables)
    assert_matches_sql(df, getattr(mod, job.upper() + "_SQL"), tables)
