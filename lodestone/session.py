"""Session helpers: a configured SparkSession for command-line runs, and the shared scratch folder.

Jobs that must cut lineage or keep state (iterative graph jobs, global positions, streams, table
versions) write under the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; only a ``local[...]`` session without it gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "lodestone") -> SparkSession:
    """A session with adaptive execution and UTC time; other settings come from the cluster.

    Streaming state (exact de-duplication keys, running counts) lives in RocksDB on local disk, with
    snapshots in the checkpoint, so it can outgrow executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registering it with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "iterative and streaming jobs keep their state there"
            )
        configured = tempfile.mkdtemp(prefix="lodestone-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path beneath the shared checkpoint folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
