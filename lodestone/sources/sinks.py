"""Writers for delimited text, routed outputs and merged files.

Text output is unescaped, like classic MapReduce text output: fields are joined with the separator
and NULL is written as the empty string (``concat_ws`` would skip it and shift the fields).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(columns: Sequence[str | Column], sep: str = "\t") -> Column:
    """One text line from the columns, NULL written as the empty string."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str | Column] | None = None,
    sep: str = "\t",
    mode: str = "errorifexists",
) -> None:
    """Write one text line per row, fields joined by ``sep``; refuses an existing folder by default."""
    cols = columns if columns is not None else df.columns
    df.select(delimited_line(cols, sep).alias("value")).write.mode(mode).text(path)


def write_partitioned_delimited(
    df: DataFrame,
    path: str,
    partition_col: str,
    columns: Sequence[str | Column],
    sep: str = "\t",
    sort_within: Sequence[str | Column] | None = None,
    mode: str = "errorifexists",
) -> None:
    """One output folder per value of ``partition_col`` (written in one pass), optionally sorted.

    Rows are range-partitioned on ``(partition_col, *sort_within)`` so a large or hot output value is
    spread over several tasks; each task writes its slice sorted, so the files of a folder are in
    order by file name. A value without rows gets no folder.
    """
    out = df.select(F.col(partition_col), delimited_line(columns, sep).alias("value"), *(sort_within or []))
    if sort_within:
        keys = [partition_col, *sort_within]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    out.select(partition_col, "value").write.mode(mode).partitionBy(partition_col).text(path)


def write_merged_file(
    df: DataFrame,
    path: str,
    content_col: str,
    order_col: str,
    mode: str = "errorifexists",
) -> None:
    """Write one file: every row's bytes followed by one newline byte, in ``order_col`` order.

    One file is written by one task. That task sorts its rows itself, spilling to disk as needed, so the
    order does not depend on the order in which partitions arrive. Bytes are written unchanged
    (a binary-to-string cast in Spark keeps the raw bytes, even when they are not valid UTF-8).
    """
    (
        df.select(F.col(content_col).cast("string").alias("value"), F.col(order_col))
        .repartition(1)
        .sortWithinPartitions(order_col)
        .select("value")
        .write.mode(mode)
        .option("lineSep", "\n")
        .text(path)
    )
