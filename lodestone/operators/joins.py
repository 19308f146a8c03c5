"""Lookup joins with a size-checked broadcast.

A side is broadcast only after measuring it: the check sums the byte length of its columns (one pass
over the small side). Beyond the limit the join falls back to a shuffle (sort-merge) join, so the plan
never depends on a side staying small as the data grows.

A shuffle join sends all rows of one key to one task. ``spread_join`` finds the keys with too many rows for that
by a sketch, and deals only those over several tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.session import work_dir

DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size of ``df``: the sum of its values' byte lengths plus row overhead."""
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    row = F.lit(16 + 8 * len(df.columns))
    for s in sizes:
        row = row + s
    total = df.agg(F.sum(row)).first()[0]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``df`` for a join, with a broadcast hint when its measured size is within ``limit_bytes``.

    The rows are checkpointed first, so measuring and joining them computes them once. In a shuffle join the
    checkpointed side has no aggregation of its own, which lets adaptive execution split hot keys.
    """
    work_dir(df.sparkSession)
    df = df.checkpoint()
    if measured_bytes(df) <= limit_bytes:
        return F.broadcast(df)
    return df


@dataclass(frozen=True)
class HotKey:
    """A key that many rows share, and the number of tasks to deal them over."""

    key: object
    parts: int


def hot_keys(df: DataFrame, key: str, tasks: int | None = None) -> list[HotKey]:
    """Keys of ``df`` with more than a task's fair share of rows, from one pass with a frequent-items sketch.

    ``tasks`` defaults to the session's shuffle partitions. At most so many keys can exceed a fair share, which
    bounds the answer. The sketch's counts are estimates; they decide how rows are spread, never the result.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tracked = min(1_000_000, max(1024, 8 * tasks))
    keyed = df.where(F.col(key).isNotNull())
    sketch = keyed.agg(F.expr(f"approx_top_k({key}, {min(tasks, tracked)}, {tracked})").alias("top"), F.count("*").alias("n"))
    found = sketch.first()
    share = found["n"] / tasks
    return [HotKey(item["item"], math.ceil(item["count"] / share)) for item in found["top"] or [] if item["count"] > share]


def deal_hot_keys(
    facts: DataFrame, lookup: DataFrame, key: str, hot: list[HotKey], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``_part``: rows of a hot key are dealt over its parts, its lookup rows copied to each."""
    schema = f"{key} {facts.schema[key].dataType.simpleString()}, _parts int"
    parts = F.broadcast(facts.sparkSession.createDataFrame([(h.key, h.parts) for h in hot], schema))
    n = F.coalesce("_parts", F.lit(1))
    dealt = facts.join(parts, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), n).cast("int"))
    copied = lookup.join(parts, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.drop("_parts"), copied.drop("_parts")


def spread_join(facts: DataFrame, lookup: DataFrame, key: str, hot: list[HotKey], spread_by: str) -> DataFrame:
    """Inner shuffle join of ``facts`` with ``lookup``, which has one row per ``key``.

    Facts of the ``hot`` keys are dealt over several tasks by the hash of their column ``spread_by``; all other
    rows of both sides move once, as in any shuffle join.
    """
    if not hot:
        return facts.join(lookup.hint("merge"), key)
    dealt, copied = deal_hot_keys(facts, lookup, key, hot, spread_by)
    return dealt.join(copied.hint("merge"), [key, "_part"]).drop("_part")
