"""Readers and writers."""

from lodestone.sources.files import read_whole_files
from lodestone.sources.lines import distinct_lines, read_text_lines
from lodestone.sources.sinks import (
    write_delimited,
    write_merged_file,
    write_partitioned_delimited,
)
from lodestone.sources.tables import LINE_SCHEMA, read_table

__all__ = [
    "LINE_SCHEMA",
    "distinct_lines",
    "read_table",
    "read_text_lines",
    "read_whole_files",
    "write_delimited",
    "write_merged_file",
    "write_partitioned_delimited",
]
