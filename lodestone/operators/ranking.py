"""Generic ordering helpers: the best row per group and ordered positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.operators.positions import with_position


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group of ``keys`` in ``order`` (which should break all ties).

    ``row_number() <= n`` is planned with a partial group limit before the shuffle, so each task
    forwards at most ``n`` rows per group, however large the group.
    """
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    kept = ranked.where(F.col("_rank") <= n)
    if rank_col:
        return kept.withColumnRenamed("_rank", rank_col)
    return kept.drop("_rank")


def secondary_sort(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col``: each row's position in the total order ``order`` (e.g. key asc, value desc)."""
    return with_position(df, order, pos_col)
