"""Intermediate tables in the shared scratch folder, so a lost executor never costs a recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodestone.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared folder and read back from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
