"""Jobs on the wide-column cell table ``kv_cells`` and its change log ``kv_mutations``.

Each job states its parameters as module constants; the operator functions take them as arguments.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from lodestone.functions.binary import int_to_bytes_literal
from lodestone.operators import cells as K
from lodestone.operators import keyed
from lodestone.operators.words import lines_in, word_count
from lodestone.plans.words import TABBED, WORD_COUNT_TAB_SQL
from lodestone.session import scratch_path
from lodestone.sources.sinks import write_delimited
from lodestone.sources.tables import read_table


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kv_cells")


# Table creation ----------------------------------------------------------------------------------

NAMESPACE = "ns1"
TABLE = "t1"
FAMILIES = ("cf1", "cf2")


def load_cell_table(spark: SparkSession, cells: DataFrame, namespace: str, table: str,
                    families: tuple[str, ...], replace: bool = False) -> DataFrame:
    """Create ``namespace`` and ``namespace.table`` with declared families and load the cells.

    The table is a catalog table partitioned by family and sorted by row key for lookups, stored under the shared
    checkpoint folder; a cell of an undeclared family fails the load, and so does an existing table unless
    ``replace`` is set.
    The namespace cannot be dropped while it holds the
    table (``DROP NAMESPACE`` defaults to RESTRICT).
    """
    name = f"{namespace}.{table}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{scratch_path(spark, namespace + '.db')}'")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    (
        keyed.in_key_order(K.check_families(K.cells_only(cells), families))
        .write.options(**keyed.LOOKUP_OPTIONS)
        .partitionBy("family")
        .option("path", scratch_path(spark, name))
        .saveAsTable(name)
    )
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('column_families' = '{','.join(families)}')")
    return spark.table(name).select(*K.CELL_COLUMNS)


def cell_versions_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every cell of an export that holds several versions per cell."""
    return K.newest_versions(read_table(spark, tables_dir, "kv_cell_versions"))


CELL_VERSIONS_LATEST_SQL = """
select row_key, family, qualifier, arg_max(value, ts) as value, max(ts) as ts
from kv_cell_versions group by row_key, family, qualifier
"""


def cell_sync_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The puts and deletes that make the cell table equal the newest versions of another table's export."""
    return K.sync_changes(_cells(spark, tables_dir), cell_versions_latest(spark, tables_dir))


CELL_SYNC_CHANGES_SQL = f"""
with s as ({CELL_VERSIONS_LATEST_SQL}), k as (select row_key, family, qualifier, value, true as held from kv_cells)
select row_key, family, qualifier, case when s.ts is null then 'delete' else 'put' end as op,
       k.value as old_value, s.value as new_value
from k full join s using (row_key, family, qualifier)
where k.held is null or s.ts is null or k.value is distinct from s.value
"""


def cell_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value each cell held from when to when, from the table and its change log."""
    return K.history(_cells(spark, tables_dir), read_table(spark, tables_dir, "kv_mutations"))


CELL_HISTORY_SQL = """
with log as (
  select row_key, family, qualifier, null::bigint as seq, 'put' as op, value, ts from kv_cells
  union all
  select distinct row_key, family, qualifier, seq, op, value, ts from kv_mutations
), steps as (
  select *, lead(seq) over w as to_seq, lead(ts) over w as valid_to from log
  window w as (partition by row_key, family, qualifier order by seq nulls first)
)
select row_key, family, qualifier, seq as from_seq, to_seq, value, ts as valid_from, valid_to from steps where op = 'put'
"""


def drop_cell_table(spark: SparkSession, namespace: str, table: str) -> None:
    """Drop a loaded cell table (its files stay where the load wrote them)."""
    spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table}")


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop an empty namespace; fails while it still holds a table."""
    spark.sql(f"DROP NAMESPACE {namespace} RESTRICT")


def create_cell_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported cells loaded into catalog table ns1.t1 with families cf1 and cf2."""
    return load_cell_table(spark, _cells(spark, tables_dir), NAMESPACE, TABLE, FAMILIES, replace=True)


# Writes ------------------------------------------------------------------------------------------

PUT_ROW = "row1"
PUT_VALUES = (("cf1", "name", b"no001"), ("cf1", "no", b"tom"), ("cf1", "age", int_to_bytes_literal(12)))
UPDATE_ROW = "row1"
UPDATE_VALUES = (("cf1", "no", b"tomos"),)
BATCH_ROWS = range(2, 20)
DELETE_TARGET = ("row19", "cf1", "age")


def cell_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after putting name, no and age cells under row1."""
    return K.put_cells(_cells(spark, tables_dir), K.puts_frame(spark, PUT_ROW, PUT_VALUES))


def cell_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after overwriting cf1:no of row1."""
    return K.put_cells(_cells(spark, tables_dir), K.puts_frame(spark, UPDATE_ROW, UPDATE_VALUES))


def batch_rows(spark: SparkSession) -> DataFrame:
    """The typed rows of the batch load: ``(row_key, name, no, age)`` for i in 2..19."""
    return spark.createDataFrame(
        [(f"row{i}", f"no00{i}", f"tom{i}", i) for i in BATCH_ROWS], "row_key string, name string, no string, age int"
    )


def cell_batch_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after loading rows row2..row19 with name, no and age cells."""
    return K.put_cells(_cells(spark, tables_dir), K.rows_to_cells(batch_rows(spark), "cf1"))


def cell_delete_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after deleting cf1:age of row19."""
    return K.delete_cell(_cells(spark, tables_dir), *DELETE_TARGET)


def apply_cell_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after merging the change log; the highest seq per cell wins."""
    return K.apply_changes(_cells(spark, tables_dir), read_table(spark, tables_dir, "kv_mutations"))


def load_word_counts_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after upserting each tab-separated word's count as cell ``word / cf1:count``."""
    counts = word_count(lines_in(read_table(spark, tables_dir, "text_lines"), TABBED), "\t")
    return K.upsert_cells(_cells(spark, tables_dir), K.counts_as_cells(counts))


def save_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version folder under ``table_root`` and return its path.

    A version is never overwritten, so a job can read one version while writing the next.
    """
    path = f"{table_root.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


# Reads -------------------------------------------------------------------------------------------

GET_ROW = ("row10", "cf1")
RANGE = ("row10", "row20")
PROJECT_FAMILIES = ("cf2",)
PROJECT_COLUMNS = (("cf1", "name"),)
VALUE_BELOW = int_to_bytes_literal(10)
FAMILY_QUALIFIER = ("cf1", "name")
SCAN_RANGE = ("row3", "row7")
SCAN_COLUMN = ("cf1", "age")
SCAN_BETWEEN = (int_to_bytes_literal(3), int_to_bytes_literal(10))
ANY_QUALIFIERS = ("age", "city")
MATCH_COLUMN = ("cf2", "city")
MATCH_VALUE = "Quessa".encode("utf-8")
PREFIX_SCAN = ("row12", "row", "na", 3)
LIMIT_ROWS = 100
PAGE_FROM = ("row5", 20)
PAGE_NUMBER = (3, 5)
DEEP_PAGE = (40, 20)
UNIFORM_SPLIT = (b"row3", b"row6", 3)
EXPLICIT_BOUNDARIES = ("row2", "row5", "row8")
EXPORT_COLUMN = ("cf1", "name")


def cell_get_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of row10 in family cf1."""
    return K.get_row(_cells(spark, tables_dir), *GET_ROW)


def cell_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of rows with key in [row10, row20) by bytes."""
    return K.range_scan(_cells(spark, tables_dir), *RANGE)


def cell_project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family cf2 in full plus column cf1:name."""
    return K.project(_cells(spark, tables_dir), PROJECT_FAMILIES, PROJECT_COLUMNS)


def cell_rows_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per row key."""
    return K.to_rows(_cells(spark, tables_dir))


def cell_list_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell with its value decoded to text."""
    return K.list_decoded(_cells(spark, tables_dir))


def cell_value_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose raw value is below int(10) by unsigned bytes."""
    return K.filter_all(_cells(spark, tables_dir), K.value_predicate("<", VALUE_BELOW))


def cell_family_qualifier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of family cf1 and qualifier name."""
    family, qualifier = FAMILY_QUALIFIER
    return K.filter_all(_cells(spark, tables_dir), K.family_predicate("=", family), K.qualifier_predicate("=", qualifier))


def cell_scan_range_value_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cf1:age cells of rows in [row3, row7) with raw value strictly between int(3) and int(10)."""
    scanned = K.range_scan(_cells(spark, tables_dir), *SCAN_RANGE)
    family, qualifier = SCAN_COLUMN
    low, high = SCAN_BETWEEN
    return K.filter_all(
        scanned,
        K.family_predicate("=", family),
        K.qualifier_predicate("=", qualifier),
        K.value_predicate(">", low),
        K.value_predicate("<", high),
    )


def cell_filter_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose qualifier is age or city."""
    return K.filter_any(_cells(spark, tables_dir), *[K.qualifier_predicate("=", q) for q in ANY_QUALIFIERS])


def cell_rows_where_column_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows whose cf2:city is 'Quessa'."""
    return K.rows_where_column(_cells(spark, tables_dir), *MATCH_COLUMN, "=", MATCH_VALUE)


def cell_rows_where_column_or_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows whose cf2:city is 'Quessa' or that have no cf2:city."""
    return K.rows_where_column_or_missing(_cells(spark, tables_dir), *MATCH_COLUMN, "=", MATCH_VALUE)


def cell_prefix_scan_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From row12, keys starting 'row', qualifiers starting 'na', first 3 rows."""
    return K.prefix_scan_limit(_cells(spark, tables_dir), *PREFIX_SCAN)


def cell_limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cells of the first 100 rows in key order."""
    return K.limit_rows(_cells(spark, tables_dir), LIMIT_ROWS)


def cell_page_from_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A page of 20 rows starting at row5."""
    start, size = PAGE_FROM
    return K.page_from(_cells(spark, tables_dir), start, size)


def cell_page_by_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 3 of 5 rows."""
    return K.page_by_number(_cells(spark, tables_dir), *PAGE_NUMBER)


def cell_indexed_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 40 of 20 rows, found by the index of a table laid out for lookups."""
    root = scratch_path(spark, "keyed-cells")
    keyed.write_keyed_table(_cells(spark, tables_dir), root)
    return keyed.read_page(spark, root, *DEEP_PAGE)


def cell_split_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's region from 3 evenly split regions between row3 and row6."""
    boundaries = K.uniform_boundaries(*UNIFORM_SPLIT)
    return K.with_region(_cells(spark, tables_dir), boundaries).select("row_key", "family", "qualifier", "region")


def cell_split_explicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's region from boundaries row2, row5, row8."""
    return K.with_region(_cells(spark, tables_dir), EXPLICIT_BOUNDARIES).select(
        "row_key", "family", "qualifier", "region"
    )


def cell_region_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, cells and value bytes per region of the explicit split."""
    return K.region_sizes(_cells(spark, tables_dir), EXPLICIT_BOUNDARIES)


def cells_value_count_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per whole cf1:name value."""
    return K.value_counts(_cells(spark, tables_dir), *EXPORT_COLUMN)


def write_value_counts(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """``value<TAB>cnt`` lines of the cf1:name value counts."""
    write_delimited(cells_value_count_export(spark, tables_dir), out_dir, ["value", "cnt"])


def write_split_layout(spark: SparkSession, tables_dir: str, out_dir: str, uniform: bool = False) -> None:
    """Cells laid out in one folder per region, sorted by key within each."""
    boundaries = K.uniform_boundaries(*UNIFORM_SPLIT) if uniform else EXPLICIT_BOUNDARIES
    K.write_region_layout(K.with_region(K.cells_only(_cells(spark, tables_dir)), boundaries), out_dir)


# Reference SQL -----------------------------------------------------------------------------------

_C = "select row_key, family, qualifier, value from kv_cells"
_INT = (
    "(case when octet_length({v}) = 4 then (('0x' || hex({v}))::bigint - "
    "case when ('0x' || hex({v}))::bigint >= 2147483648 then 4294967296 else 0 end)::integer end)"
)

CELL_GET_ROW_SQL = _C + " where row_key = 'row10' and family = 'cf1'"
CELL_RANGE_SCAN_SQL = _C + " where row_key >= 'row10' and row_key < 'row20'"
CELL_PROJECT_COLUMNS_SQL = _C + " where family = 'cf2' or (family = 'cf1' and qualifier = 'name')"
CELL_VALUE_FILTER_SQL = _C + " where value < '\\x00\\x00\\x00\\x0A'::blob"
CELL_FAMILY_QUALIFIER_FILTER_SQL = _C + " where family = 'cf1' and qualifier = 'name'"
CELL_SCAN_RANGE_VALUE_FILTER_SQL = _C + (
    " where row_key >= 'row3' and row_key < 'row7' and family = 'cf1' and qualifier = 'age'"
    " and value > '\\x00\\x00\\x00\\x03'::blob and value < '\\x00\\x00\\x00\\x0A'::blob"
)
CELL_FILTER_ANY_SQL = _C + " where qualifier in ('age', 'city')"
CELL_ROWS_WHERE_COLUMN_EQUALS_SQL = _C + (
    " where row_key in (select row_key from kv_cells where family = 'cf2' and qualifier = 'city'"
    " and value = encode('Quessa'))"
)
CELL_ROWS_WHERE_COLUMN_OR_MISSING_SQL = _C + (
    " where row_key not in (select row_key from kv_cells where family = 'cf2' and qualifier = 'city'"
    " and value <> encode('Quessa'))"
)
CELL_PREFIX_SCAN_LIMIT_SQL = """
with q as (select row_key, family, qualifier, value from kv_cells
           where row_key >= 'row12' and starts_with(row_key, 'row') and starts_with(qualifier, 'na')),
k as (select distinct row_key from q order by row_key limit 3)
select * from q where row_key in (select row_key from k)
"""
CELL_LIMIT_ROWS_SQL = _C + " where row_key in (select distinct row_key from kv_cells order by row_key limit 100)"
CELL_PAGE_FROM_KEY_SQL = _C + (
    " where row_key in (select distinct row_key from kv_cells where row_key >= 'row5' order by row_key limit 20)"
)
CELL_PAGE_BY_NUMBER_SQL = _C + (
    " where row_key in (select distinct row_key from kv_cells order by row_key limit 5 offset 10)"
)
CELL_INDEXED_PAGE_SQL = _C + (
    " where row_key in (select distinct row_key from kv_cells order by row_key limit 20 offset 780)"
)
CELL_SPLIT_UNIFORM_SQL = """
select row_key, family, qualifier,
       ((row_key >= 'row3')::int + (row_key >= 'row6')::int)::int as region from kv_cells
"""
CELL_SPLIT_EXPLICIT_SQL = """
select row_key, family, qualifier,
       ((row_key >= 'row2')::int + (row_key >= 'row5')::int + (row_key >= 'row8')::int)::int as region from kv_cells
"""
CELL_REGION_SIZES_SQL = (
    "with r as (select *, ((row_key >= 'row2')::int + (row_key >= 'row5')::int + (row_key >= 'row8')::int)::int"
    " as region from kv_cells) select region, count(distinct row_key)::bigint as n_rows, count(*)::bigint as n_cells,"
    " sum(octet_length(value))::bigint as value_bytes from r group by region"
)
CELLS_VALUE_COUNT_EXPORT_SQL = """
select decode(value) as value, count(*)::bigint as cnt from kv_cells
where family = 'cf1' and qualifier = 'name' group by 1
"""
CELL_LIST_DECODED_SQL = (
    "select row_key, family, qualifier, case when qualifier in ('age', 'bal') then "
    + _INT.format(v="value")
    + "::varchar else decode(value) end as value_text from kv_cells"
)
CELL_ROWS_TYPED_SQL = (
    "select row_key, "
    "max(case when family = 'cf1' and qualifier = 'name' then decode(value) end) as name, "
    "max(case when family = 'cf1' and qualifier = 'no' then decode(value) end) as no, "
    "max(case when family = 'cf1' and qualifier = 'age' then " + _INT.format(v="value") + " end) as age, "
    "max(case when family = 'cf1' and qualifier = 'nick' then decode(value) end) as nick, "
    "max(case when family = 'cf2' and qualifier = 'bal' then " + _INT.format(v="value") + " end) as bal, "
    "max(case when family = 'cf2' and qualifier = 'city' then decode(value) end) as city, "
    "max(case when family = 'cf2' and qualifier = 'bio' then decode(value) end) as bio "
    "from kv_cells group by row_key"
)
CREATE_CELL_TABLE_SQL = _C
CELL_DELETE_COLUMN_SQL = _C + " where not (row_key = 'row19' and family = 'cf1' and qualifier = 'age')"
CELL_PUT_SQL = (
    _C + " where not (row_key = 'row1' and family = 'cf1' and qualifier in ('name', 'no', 'age'))"
    " union all select 'row1', 'cf1', 'name', encode('no001')"
    " union all select 'row1', 'cf1', 'no', encode('tom')"
    " union all select 'row1', 'cf1', 'age', '\\x00\\x00\\x00\\x0C'::blob"
)
CELL_UPDATE_SQL = (
    _C + " where not (row_key = 'row1' and family = 'cf1' and qualifier = 'no')"
    " union all select 'row1', 'cf1', 'no', encode('tomos')"
)
CELL_BATCH_PUT_SQL = """
with b as (select 'row' || i as row_key, 'no00' || i as name, 'tom' || i as no, i from range(2, 20) t(i)),
n as (
  select row_key, 'cf1' as family, 'name' as qualifier, encode(name) as value from b
  union all select row_key, 'cf1', 'no', encode(no) from b
  union all select row_key, 'cf1', 'age', unhex(lpad(hex(i), 8, '0')) from b
)
select row_key, family, qualifier, value from kv_cells c
where not exists (select 1 from n where n.row_key = c.row_key and n.family = c.family and n.qualifier = c.qualifier)
union all select * from n
"""
APPLY_CELL_MUTATIONS_SQL = """
with m as (select distinct seq, row_key, family, qualifier, op, value from kv_mutations),
last as (select * from (select *, row_number() over (partition by row_key, family, qualifier order by seq desc) r
                        from m) where r = 1)
select row_key, family, qualifier, value from kv_cells c
where not exists (select 1 from last l where l.row_key = c.row_key and l.family = c.family and l.qualifier = c.qualifier)
union all select row_key, family, qualifier, value from last where op = 'put'
"""

LOAD_WORD_COUNTS_TO_CELLS_SQL = (
    "with wc as (" + WORD_COUNT_TAB_SQL + "), "
    "n as (select word as row_key, 'cf1' as family, 'count' as qualifier, unhex(lpad(hex(cnt), 8, '0')) as value "
    "from wc where word <> '') "
    "select row_key, family, qualifier, value from kv_cells c where not exists (select 1 from n where "
    "n.row_key = c.row_key and n.family = c.family and n.qualifier = c.qualifier) union all select * from n"
)
