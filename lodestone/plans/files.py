"""Jobs over whole small files (``small_files``) and the storage listing (``fs_entries``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators import files as FI
from lodestone.operators import inventory as INV
from lodestone.sources.sinks import write_merged_file
from lodestone.sources.tables import read_table

LANDING = "/data/landing"
DATA_ROOT = "/data"
SUFFIX = "txt"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "small_files")


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fs_entries")


def merge_small_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct file content once with its position in byte order."""
    return FI.merged_contents(_files(spark, tables_dir))


def write_merged_small_files(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One merged file: each distinct content followed by a newline, in byte order."""
    write_merged_file(merge_small_files(spark, tables_dir), out_dir, "content", "pos")


def merge_folder(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Merge the files beneath ``folder`` (read whole, never split) into one ordered file."""
    from lodestone.sources.files import read_whole_files

    merged = FI.merged_contents(read_whole_files(spark, folder).select("path", "content"))
    write_merged_file(merged, out_dir, "content", "pos")


def distinct_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct content with its number of files and smallest path."""
    return FI.distinct_contents(_files(spark, tables_dir))


def duplicate_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths whose content another path also holds, with their group."""
    return FI.duplicate_groups(_files(spark, tables_dir))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file beneath /data/landing with its size."""
    return INV.files_under(_entries(spark, tables_dir), LANDING)


def list_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The immediate entries of /data/landing."""
    return INV.list_directory(_entries(spark, tables_dir), LANDING)


def files_by_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files beneath /data whose name ends in 'txt' (no dot)."""
    return INV.files_by_suffix(_entries(spark, tables_dir), DATA_ROOT, SUFFIX)


def empty_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty files and directories without data beneath /data (the root included)."""
    return INV.empty_paths(_entries(spark, tables_dir), DATA_ROOT)


def directory_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes beneath /data and each directory under it."""
    return INV.directory_sizes(_entries(spark, tables_dir), DATA_ROOT)


def small_file_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How all files below one storage block are packed into few archives, with each file's place."""
    return INV.pack_small_files(_entries(spark, tables_dir))


MERGE_SMALL_FILES_SQL = "select content, row_number() over (order by content) as pos from (select distinct content from small_files)"

DISTINCT_FILE_CONTENTS_SQL = (
    "select content, count(*)::bigint as n_files, min(path) as first_path from small_files group by content"
)

DUPLICATE_FILE_GROUPS_SQL = """
with g as (select content, count(*)::bigint as n, min(path) as gp from small_files group by content having count(*) > 1)
select f.path, g.gp as group_path, g.n as group_size from small_files f join g on f.content = g.content
"""

FILE_INVENTORY_SQL = "select path, length from fs_entries where not is_dir and starts_with(path, '/data/landing/')"

LIST_DIRECTORY_SQL = """
select path, is_dir, length from fs_entries
where starts_with(path, '/data/landing/') and strpos(substr(path, length('/data/landing/') + 1), '/') = 0
"""

FILES_BY_SUFFIX_SQL = (
    "select path from fs_entries where not is_dir and starts_with(path, '/data/') and ends_with(path, 'txt')"
)

_SCOPED = "(select * from fs_entries where path = '/data' or starts_with(path, '/data/'))"

EMPTY_PATHS_SQL = f"""
with s as {_SCOPED}
select path, is_dir from s where not is_dir and length = 0
union all
select d.path, d.is_dir from s d where d.is_dir and not exists (
  select 1 from s f where not f.is_dir and f.length > 0 and starts_with(f.path, d.path || '/'))
"""

DIRECTORY_SIZES_SQL = f"""
with s as {_SCOPED}
select d.path, count(f.path)::bigint as n_files, coalesce(sum(f.length), 0)::bigint as total_bytes
from s d left join s f on not f.is_dir and starts_with(f.path, d.path || '/')
where d.is_dir group by d.path
"""
