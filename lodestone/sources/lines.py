"""Line tables: one row per line of a text file, ``(file_path, line_no, line)``.

A line can be ingested more than once; such repeats are exact copies (same path, number and text),
so ``distinct_lines`` keeps one row per ``(file_path, line_no)`` with a whole-row ``distinct``. Spark
plans that as a hash aggregation on the row (copies removed inside each task, then one shuffle that
spreads evenly whatever the content); de-duplicating on the key alone would need ``first(line)``,
which Spark can only run as a sort-based aggregation. Parsers apply the same whole-row ``distinct``
to their parsed columns, which copies also share.

``read_text_lines`` builds the same table from real text files without ever reading a file in one
task: each split numbers its own lines, and a small per-split table of counts (one row per split)
gives each split its offset within its file; that table is written once (it is small) and broadcast
when measured small, so the text itself is never shuffled. The scan runs twice (counts, then lines); a file scan is
deterministic (same splits, same row order, hence the same row ids), so no copy of the text is
written, provided the files do not change while the job runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.operators.joins import broadcast_if_small


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)``; repeated ingestions of a line are copies."""
    return lines.distinct()


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None,
                    recursive: bool = True) -> DataFrame:
    """Read text files under ``path`` as ``(file_path, line_no, line)`` with 1-based line numbers.

    With ``recursive`` every file at any depth is read and folder names are not taken as partition
    columns (a mixed folder may hold ``dt=...`` sub-folders next to plain files).
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = (
        reader.text(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id")
    )
    in_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.withColumn("before", F.coalesce(F.sum("n").over(in_file), F.lit(0)))
    return raw.join(broadcast_if_small(offsets), ["file_path", "block_start"]).select(
        "file_path",
        (F.col("before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )


def reason_code(reasons: Sequence[str], reason: str = "reason") -> Column:
    """0 for a valid line (NULL reason), else the 1-based index of its reason in ``reasons``."""
    return F.coalesce(F.array_position(F.array(*[F.lit(r) for r in reasons]), F.col(reason)), F.lit(0)).cast("int")


def valid_once(classified: DataFrame, columns: Sequence[str], reasons: Sequence[str]) -> DataFrame:
    """``columns`` of the valid lines, one row per line.

    Copies are removed by grouping on the parsed columns; the validity code travels as an integer
    ``max`` (a fixed-width buffer, so still a hash aggregation). Filtering on that aggregate result
    cannot be pushed below the aggregation into the parse, so each line is split and parsed once.
    """
    return (
        classified.select(*columns, reason_code(reasons).alias("_code"))
        .groupBy(*columns)
        .agg(F.max("_code").alias("_code"))
        .where(F.col("_code") == 0)
        .drop("_code")
    )


def failed_lines(classified: DataFrame) -> DataFrame:
    """``(file_path, line_no, line, reason)`` of the lines with a reason; copies stay.

    Each line is parsed once and gives zero or one row; a filter on the reason would be pushed below the parse
    and repeat it.
    """
    failed = F.when(
        F.col("reason").isNotNull(), F.array(F.struct("file_path", "line_no", "line", "reason"))
    )
    return classified.select(F.explode(failed).alias("_l")).select("_l.*")


def quarantine(classified: DataFrame) -> DataFrame:
    """``(file_path, line_no, line, reason)`` of the lines with a reason, one row per line.

    Valid lines never reach the shuffle.
    """
    return failed_lines(classified).distinct()
