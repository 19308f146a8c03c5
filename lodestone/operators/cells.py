"""A sparse wide-column table as a cell DataFrame ``(row_key, family, qualifier, value)``.

Keys, families and qualifiers are strings and values bytes; Spark orders both by unsigned bytes, so
``row10`` sorts before ``row2`` exactly as in a byte-ordered key-value store. Reads are filters on
stored columns (pushed into the Parquet scan); row-level filters and row limits first find the row
keys and then keep those rows with a semi-join, broadcasting the key set only when it is small by
construction (a limit) or by measurement. Writes return a new cell DataFrame for the caller to save
as a new table version; nothing is updated in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.binary import bytes_to_int
from lodestone.operators.joins import broadcast_if_small
from lodestone.session import work_dir

CELL_COLUMNS = ("row_key", "family", "qualifier", "value")
CELL_KEY = ("row_key", "family", "qualifier")
CELL_SCHEMA = "row_key string, family string, qualifier string, value binary"
CHANGE_SCHEMA = "row_key string, family string, qualifier string, op string, value binary, seq bigint"
INT_QUALIFIERS = ("age", "bal")

# The typed row layout of the table: (family, qualifier, kind) with kind 'int' or 'string'.
ROW_LAYOUT = (
    ("cf1", "name", "string"),
    ("cf1", "no", "string"),
    ("cf1", "age", "int"),
    ("cf1", "nick", "string"),
    ("cf2", "bal", "int"),
    ("cf2", "city", "string"),
    ("cf2", "bio", "string"),
)


def cells_only(cells: DataFrame) -> DataFrame:
    """The four cell columns, in order."""
    return cells.select(*CELL_COLUMNS)


# Decoding ----------------------------------------------------------------------------------------


def decoded_text(qualifier: Column | str = "qualifier", value: Column | str = "value",
                 int_qualifiers: Sequence[str] = INT_QUALIFIERS) -> Column:
    """The value as text: 4-byte ints of the int qualifiers in decimal, everything else as UTF-8."""
    q = F.col(qualifier) if isinstance(qualifier, str) else qualifier
    v = F.col(value) if isinstance(value, str) else value
    return F.when(q.isin(*int_qualifiers), bytes_to_int(v).cast("string")).otherwise(v.cast("string"))


def list_decoded(cells: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, value_text)``, one row per cell."""
    return cells.select("row_key", "family", "qualifier", decoded_text().alias("value_text"))


def to_rows(cells: DataFrame, layout: Sequence[tuple[str, str, str]] = ROW_LAYOUT) -> DataFrame:
    """One typed row per row key; a missing cell is NULL, an int cell of the wrong length NULL."""
    aggs = []
    for family, qualifier, _ in layout:
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(qualifier))
    wide = cells.groupBy("row_key").agg(*aggs)
    out = [F.col("row_key")]
    for _, qualifier, kind in layout:
        c = F.col(qualifier)
        out.append((bytes_to_int(c) if kind == "int" else c.cast("string")).alias(qualifier))
    return wide.select(*out)


# Reads -------------------------------------------------------------------------------------------


def get_row(cells: DataFrame, row_key: str, family: str | None = None) -> DataFrame:
    """Point lookup of one row, optionally restricted to one family."""
    cond = F.col("row_key") == row_key
    if family is not None:
        cond = cond & (F.col("family") == family)
    return cells_only(cells.where(cond))


def range_scan(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Cells of rows with ``start <= row_key < stop`` by bytes; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return cells_only(cells.where(cond))


def project(cells: DataFrame, families: Iterable[str] = (), columns: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Keep whole families and single ``(family, qualifier)`` columns."""
    cond = F.col("family").isin(*families) if families else F.lit(False)
    for family, qualifier in columns:
        cond = cond | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return cells_only(cells.where(cond))


_OPS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def compare(col: Column | str, op: str, operand) -> Column:
    """``col <op> operand``; bytes compare unsigned, strings by UTF-8 bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return _OPS[op](c, F.lit(operand))


def value_predicate(op: str, operand: bytes) -> Column:
    """Cell predicate on the raw value, compared as unsigned bytes."""
    return compare("value", op, bytearray(operand))


def family_predicate(op: str, name: str) -> Column:
    """Cell predicate on the column family."""
    return compare("family", op, name)


def qualifier_predicate(op: str, name: str) -> Column:
    """Cell predicate on the qualifier."""
    return compare("qualifier", op, name)


def filter_all(cells: DataFrame, *predicates: Column) -> DataFrame:
    """Cells satisfying every predicate (a conjunction)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return cells_only(cells.where(cond))


def filter_any(cells: DataFrame, *predicates: Column) -> DataFrame:
    """Cells satisfying at least one predicate (a disjunction)."""
    cond = F.lit(False)
    for p in predicates:
        cond = cond | p
    return cells_only(cells.where(cond))


def _column_cells(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    return cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))


def rows_where_column(cells: DataFrame, family: str, qualifier: str, op: str, operand: bytes) -> DataFrame:
    """Whole rows whose column matches; rows lacking the column are dropped."""
    keys = _column_cells(cells, family, qualifier).where(value_predicate(op, operand)).select("row_key").distinct()
    return cells_only(cells.join(broadcast_if_small(keys), "row_key", "left_semi"))


def rows_where_column_or_missing(cells: DataFrame, family: str, qualifier: str, op: str, operand: bytes) -> DataFrame:
    """Whole rows whose column matches or that lack the column."""
    failing = (
        _column_cells(cells, family, qualifier).where(~value_predicate(op, operand)).select("row_key").distinct()
    )
    return cells_only(cells.join(broadcast_if_small(failing), "row_key", "left_anti"))


def row_prefix(prefix: str) -> Column:
    """Row predicate: the row key starts with ``prefix``."""
    return F.col("row_key").startswith(prefix)


def column_prefix(prefix: str) -> Column:
    """Cell predicate: the qualifier starts with ``prefix``."""
    return F.col("qualifier").startswith(prefix)


def keep_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Cells of a limited key set (a limit or a page): a semi-join, broadcast when measured small."""
    return cells_only(cells.join(broadcast_if_small(keys), "row_key", "left_semi"))


def first_row_keys(cells: DataFrame, n: int, offset: int = 0) -> DataFrame:
    """The row keys at positions ``offset+1 .. offset+n`` in key order (a distributed top-k)."""
    keys = cells.select("row_key").distinct().orderBy("row_key")
    if offset > 0:
        keys = keys.offset(offset)
    return keys.limit(n)


def limit_rows(cells: DataFrame, n: int) -> DataFrame:
    """All cells of the first ``n`` rows in key order; the limit counts rows, not cells."""
    return keep_rows(cells, first_row_keys(cells, n))


def page_from(cells: DataFrame, start: str | None, size: int, inclusive: bool = True) -> DataFrame:
    """Keyset paging: the next ``size`` rows from ``start`` (a blank start is the beginning).

    The following page starts strictly after this page's last key.
    """
    scoped = cells
    if start:
        scoped = cells.where(F.col("row_key") >= start if inclusive else F.col("row_key") > start)
    return keep_rows(cells, first_row_keys(scoped, size))


DEEP_PAGE_ROWS = 100_000


def page_by_number(cells: DataFrame, page: int, size: int) -> DataFrame:
    """Rows at positions ``(page-1)*size+1 .. page*size``; a page of 1 or less is the first.

    Near pages use a distributed top-k (each task keeps offset + size keys); deep pages number the
    distinct keys with range-partitioned global positions instead, so no task holds the offset.
    """
    index = max(page, 1)
    offset = (index - 1) * size
    if offset + size <= DEEP_PAGE_ROWS:
        return keep_rows(cells, first_row_keys(cells, size, offset))
    from lodestone.operators.positions import with_position

    keys = with_position(cells.select("row_key").distinct(), [F.col("row_key").asc()], "_pos")
    page_keys = keys.where((F.col("_pos") > offset) & (F.col("_pos") <= offset + size)).select("row_key")
    return keep_rows(cells, page_keys)


def prefix_scan_limit(cells: DataFrame, start: str, key_prefix: str, qualifier_prefix: str, n: int) -> DataFrame:
    """Qualifying cells (key >= start, key prefix, qualifier prefix) of the first ``n`` such rows."""
    qualifying = cells.where(
        (F.col("row_key") >= start) & row_prefix(key_prefix) & column_prefix(qualifier_prefix)
    )
    return keep_rows(qualifying, first_row_keys(qualifying, n))


# Regions -----------------------------------------------------------------------------------------


def uniform_boundaries(first: bytes, last: bytes, n_regions: int) -> list[bytes]:
    """``n_regions - 1`` split keys from ``first`` to ``last`` inclusive, evenly spaced.

    Keys are right-padded with zero bytes to a common length and interpolated as unsigned big-endian
    integers; with 3 regions the boundaries are exactly ``first`` and ``last``.
    """
    if n_regions < 3:
        raise ValueError("uniform splitting needs at least 3 regions")
    if first >= last:
        raise ValueError("first must sort before last")
    if n_regions == 3:
        return [first, last]
    width = max(len(first), len(last))
    lo = int.from_bytes(first.ljust(width, b"\0"), "big")
    hi = int.from_bytes(last.ljust(width, b"\0"), "big")
    parts = n_regions - 2
    while (hi - lo) < parts:
        width += 1
        lo <<= 8
        hi <<= 8
    inner = [(lo + (hi - lo) * i // parts).to_bytes(width, "big") for i in range(1, parts)]
    return [first, *inner, last]


def region_of(boundaries: Sequence[bytes | str]) -> Column:
    """Number of boundaries ``<=`` the row key by bytes; a key equal to a boundary goes up."""
    key = F.col("row_key").cast("binary")
    region = F.lit(0)
    for b in boundaries:
        raw = b.encode("utf-8") if isinstance(b, str) else b
        region = region + F.when(key >= F.lit(bytearray(raw)), 1).otherwise(0)
    return region.cast("int")


def with_region(cells: DataFrame, boundaries: Sequence[bytes | str]) -> DataFrame:
    """Add ``region``: the key-range region of each cell for the given boundaries."""
    return cells.withColumn("region", region_of(boundaries))


def region_sizes(cells: DataFrame, boundaries: Sequence[bytes | str]) -> DataFrame:
    """``(region, n_rows, n_cells, value_bytes)`` per region holding cells.

    Rows are first reduced to one line per row key, so a hot region is summed partially everywhere.
    """
    per_row = with_region(cells, boundaries).groupBy("region", "row_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length("value")).alias("b")
    )
    return per_row.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n").cast("bigint").alias("n_cells"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def write_region_layout(cells_with_region: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write cells partitioned by region, sorted by key within each region folder.

    Rows are range-partitioned on the key (sampled bounds), so a hot region is written by several
    tasks, each file sorted and the files of a region ordered by key.
    """
    (
        cells_with_region.repartitionByRange("row_key")
        .sortWithinPartitions("region", "row_key", "family", "qualifier")
        .write.mode(mode)
        .partitionBy("region")
        .parquet(path)
    )


# Writes ------------------------------------------------------------------------------------------


def puts_frame(spark: SparkSession, row_key: str, values: Sequence[tuple[str, str, bytes]]) -> DataFrame:
    """Cells of one put: ``(family, qualifier, value bytes)`` under ``row_key``."""
    return spark.createDataFrame([(row_key, f, q, bytearray(v)) for f, q, v in values], CELL_SCHEMA)


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Create or replace each given cell; other cells stay. Repeating a put changes nothing.

    The put keys are broadcast when measured small (as parameter puts are), so the table is only
    scanned; large change sets are better merged with ``apply_changes``.
    """
    puts = puts.select(*CELL_COLUMNS).dropDuplicates(list(CELL_KEY))
    kept = cells_only(cells).join(broadcast_if_small(puts.select(*CELL_KEY)), list(CELL_KEY), "left_anti")
    return kept.unionByName(puts)


def rows_to_cells(rows: DataFrame, family: str, int_columns: Sequence[str] = INT_QUALIFIERS,
                  key: str = "row_key") -> DataFrame:
    """Typed rows to cells, one per non-null column: strings as UTF-8, ints as 4 big-endian bytes."""
    from lodestone.functions.binary import int_to_bytes

    columns = [c for c in rows.columns if c != key]
    encoded = rows.select(
        F.col(key).alias("row_key"),
        *[(int_to_bytes(c) if c in int_columns else F.encode(F.col(c).cast("string"), "UTF-8")).alias(c) for c in columns],
    )
    return (
        encoded.unpivot("row_key", columns, "qualifier", "value")
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value")
    )


def delete_cell(cells: DataFrame, row_key: str, family: str, qualifier: str) -> DataFrame:
    """Remove one column of one row; the row keeps its other cells."""
    target = (F.col("row_key") == row_key) & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return cells_only(cells.where(~target))


def latest_changes(changes: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, op, value)``: the change with the highest seq per cell."""
    return changes.groupBy(*CELL_KEY).agg(F.max_by(F.struct("op", "value"), "seq").alias("_w")).select(
        *CELL_KEY, F.col("_w.op").alias("op"), F.col("_w.value").alias("value")
    )


def apply_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change log ``(row_key, family, qualifier, op, value, seq)`` into the cells.

    Per cell the change with the highest seq decides ('put' keeps its value, 'delete' removes the
    cell); existing cells rank below every change. Only the log is aggregated (partially, per task);
    the table is scanned once and loses the changed cells through an anti-join, broadcast when the
    set of changed cells is measured small, so a large table is never shuffled for a small log.
    """
    work_dir(changes.sparkSession)
    latest = latest_changes(changes).checkpoint()
    touched = broadcast_if_small(latest.select(*CELL_KEY))
    kept = cells_only(cells).join(touched, list(CELL_KEY), "left_anti")
    return kept.unionByName(latest.where(F.col("op") == "put").select(*CELL_COLUMNS))


def check_families(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """The cells unchanged, failing the job on a cell whose family was not declared."""
    bad = F.raise_error(F.concat(F.lit("undeclared column family: "), F.col("family")))
    return cells.select(
        "row_key",
        F.when(F.col("family").isin(*families), F.col("family")).otherwise(bad).alias("family"),
        "qualifier",
        "value",
    )


def value_counts(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``(value, cnt)``: rows per whole UTF-8 value of one column; rows lacking it are skipped."""
    return (
        _column_cells(cells, family, qualifier)
        .groupBy(F.col("value").cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def counts_as_cells(counts: DataFrame, family: str = "cf1", qualifier: str = "count") -> DataFrame:
    """Word counts as cells: row key = the word, value = 4-byte count; the empty word is skipped.

    A count above the 32-bit range fails the job instead of wrapping.
    """
    too_big = F.raise_error(F.concat(F.lit("count exceeds 32 bits for word: "), F.col("word")))
    checked = F.when(F.col("cnt") <= F.lit(2147483647), F.col("cnt")).otherwise(too_big.cast("bigint"))
    from lodestone.functions.binary import int_to_bytes

    return counts.where(F.col("word") != "").select(
        F.col("word").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        int_to_bytes(checked).alias("value"),
    )


def upsert_cells(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace or create every cell of ``updates`` (any size, one row per cell)."""
    changes = updates.select(*CELL_KEY, F.lit("put").alias("op"), "value", F.lit(1).cast("bigint").alias("seq"))
    return apply_changes(cells, changes)


def sync_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, op, old_value, new_value)``: the puts and deletes that make ``target`` equal ``source``.

    Both hold one row per cell. Cells that are equal byte for byte give no row.
    """
    old = target.select(*CELL_KEY, F.struct("value").alias("old"))
    new = source.select(*CELL_KEY, F.struct("value").alias("new"))
    return old.join(new, list(CELL_KEY), "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *CELL_KEY,
        F.when(F.col("new").isNull(), "delete").otherwise("put").alias("op"),
        F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, value, ts)``: the version with the greatest ``ts`` of every cell.

    Versions are reduced inside each task first, so a cell with very many versions is no hot key.
    """
    newest = F.max(F.struct("ts", "value")).alias("_v")
    return versions.groupBy("row_key", "family", "qualifier").agg(newest).select(
        "row_key", "family", "qualifier", "_v.value", "_v.ts"
    )


#: Width of the stretches of ``seq`` in which a cell's changes are put in order.
HISTORY_STRETCH = 1_000_000


def history(cells: DataFrame, changes: DataFrame, stretch: int = HISTORY_STRETCH) -> DataFrame:
    """Every value each cell was given, with the change that gave it and the change that ended it.

    ``from_seq`` is null for the value of ``cells``; ``to_seq`` and ``valid_to`` are null for current values.
    A cell's changes are ordered within stretches of ``seq``, so a cell that changes all the time fills no
    task; the last change of a stretch finds its successor in a table with one row per cell and stretch.
    """
    start = cells.select(
        *CELL_KEY, F.lit(None).cast("long").alias("seq"), F.lit("put").alias("op"), "value", "ts"
    )
    log = start.unionByName(changes.select(*CELL_KEY, "seq", "op", "value", "ts").distinct())
    log = log.withColumn("stretch", F.floor(F.col("seq") / stretch))
    mark = F.struct("seq", "ts")
    inside = Window.partitionBy(*CELL_KEY, "stretch").orderBy("seq")
    along = Window.partitionBy(*CELL_KEY).orderBy(F.col("stretch").asc_nulls_first())
    later = (
        log.groupBy(*CELL_KEY, "stretch")
        .agg(F.min(mark).alias("first"))
        .select(*CELL_KEY, F.col("stretch").alias("of"), F.lead("first").over(along).alias("after"))
    )
    log = log.withColumn("next", F.lead(mark).over(inside)).alias("log")
    same = [F.col(f"log.{c}") == F.col(f"later.{c}") for c in CELL_KEY]
    ended = F.coalesce("next", "after")
    return (
        log.join(later.alias("later"), [*same, F.col("stretch").eqNullSafe(F.col("of"))])
        .where("op = 'put'")
        .select(
            *[f"log.{c}" for c in CELL_KEY], F.col("seq").alias("from_seq"), ended["seq"].alias("to_seq"),
            "value", F.col("ts").alias("valid_from"), ended["ts"].alias("valid_to"),
        )
    )
