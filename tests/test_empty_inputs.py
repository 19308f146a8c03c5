"""Every job runs on empty input tables and returns an empty (or all-zero) result."""

from __future__ import annotations

import os
import tempfile

import pytest

from lodestone.__main__ import jobs
from lodestone.sources.tables import SCHEMAS

ONE_ROW_RESULTS = {"line_field_counters", "approx_distinct_words", "friend_hops_from_user"}
PUT_CELLS = {"cell_put": 3, "cell_update": 1, "cell_batch_put": 54}


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="lodestone-empty-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", sorted(jobs()))
def test_job_on_empty_tables(spark, empty_tables, job):
    rows = jobs()[job](spark, empty_tables).collect()
    if job in ONE_ROW_RESULTS:
        assert len(rows) == 1
    elif job in PUT_CELLS:
        assert len(rows) == PUT_CELLS[job]
    else:
        assert rows == []
