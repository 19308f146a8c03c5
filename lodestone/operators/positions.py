"""Global 1-based positions in a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the rows are
range-partitioned on the order (sampled bounds, so partitions are balanced), sorted within each
partition and numbered locally; a table with one row per partition (a bound that does not grow with
the data) gives each partition the number of rows before it. The numbered rows are checkpointed once
so both passes see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.operators.joins import broadcast_if_small
from lodestone.session import work_dir


def with_position(
    df: DataFrame, order: Sequence[Column], name: str = "pos", place: Sequence[Column] | None = None
) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order``, which must be a total order.

    Spark samples the values that rows are placed by to its driver. Where ``order`` is long, ``place`` gives
    shorter columns that never contradict it; rows equal in them share a partition.
    """
    work_dir(df.sparkSession)
    numbered = (
        df.repartitionByRange(*(place or order))
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + F.col("_row") - F.col("_first") + 1)
        .drop("_part", "_row", "_first", "_before")
    )


def with_total_before(
    placed: DataFrame, value: str, name: str = "before", pos: str = "pos", block: int = 100_000
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows with a smaller ``pos``, the result of ``with_position``.

    Running totals are taken within blocks of positions; a table with one row per block adds what lies before it.
    """
    blocks = placed.withColumn("_block", F.floor((F.col(pos) - 1) / block))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    sums = blocks.groupBy("_block").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_block", F.coalesce(F.sum("_sum").over(earlier), zero).alias("_offset"))
    inside = Window.partitionBy("_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.join(broadcast_if_small(offsets), "_block")
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), zero))
        .drop("_block", "_offset")
    )
