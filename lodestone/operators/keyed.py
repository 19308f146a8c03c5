"""A cell table laid out for lookups: sorted by row key, with Bloom filters and a sparse index of positions.

The cells lie in files that each hold one range of keys, in key order. Their footers name the first and last
key of each part, and Bloom filters say which keys a part cannot hold, so a point lookup reads almost nothing
of a large table. Beside them stands an index with every n-th row key and its position, which leads to a page of
rows by its number without sorting the keys again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import cells as K
from lodestone.operators.positions import with_position

CELLS = "row_key string, qualifier string, value binary, family string"

#: Rows between two entries of the index.
INDEX_STEP = 10_000

#: Bloom filters sized by the keys that a part really holds, and parts and pages small enough to skip most of a file.
LOOKUP_OPTIONS = {
    "parquet.bloom.filter.enabled#row_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.row.count.limit": "2000",
}


def in_key_order(cells: DataFrame) -> DataFrame:
    """The cells spread over tasks by family and range of row keys, and sorted there.

    Ranges are sampled by cells, so a row with very many cells may still span several files.
    """
    order = ["family", "row_key", "qualifier"]
    return cells.repartitionByRange(*order).sortWithinPartitions(*order)


def write_keyed_table(cells: DataFrame, root: str, step: int = INDEX_STEP) -> None:
    """Writes the cells and their index beneath the new folder ``root``."""
    rows = K.cells_only(cells)
    in_key_order(rows).write.options(**LOOKUP_OPTIONS).partitionBy("family").parquet(f"{root}/cells")
    keys = with_position(rows.select("row_key").distinct(), [F.col("row_key").asc()])
    keys.where(F.col("pos") % step == 1 % step).select("row_key", "pos").write.parquet(f"{root}/index")


def read_keyed_table(spark: SparkSession, root: str) -> DataFrame:
    """The cells of a table written by ``write_keyed_table``."""
    return K.cells_only(spark.read.schema(CELLS).parquet(f"{root}/cells"))


def read_page(spark: SparkSession, root: str, page: int, size: int) -> DataFrame:
    """All cells of the rows at positions ``(page - 1) * size + 1`` to ``page * size``; page 1 or less is the first.

    Reads the keys between the two index entries that enclose the page, and no others.
    """
    first = (max(page, 1) - 1) * size + 1
    index = spark.read.schema("row_key string, pos long").parquet(f"{root}/index")
    before = F.max_by("row_key", F.when(F.col("pos") <= first, F.col("pos")))
    start, position, stop = index.agg(
        before, F.max(F.when(F.col("pos") <= first, F.col("pos"))), F.min(F.when(F.col("pos") >= first + size, F.col("row_key")))
    ).first()
    inside = K.range_scan(read_keyed_table(spark, root), start, stop)
    return K.keep_rows(inside, K.first_row_keys(inside, size, first - (position or first)))
