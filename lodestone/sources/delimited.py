"""Typed positional parsing of delimited text lines (no header, quoting or escaping).

Fields are taken by position after a Java-style split; a negative position counts from the end, so
ragged lines with a variable middle can still name their last fields. Extra fields are ignored. In
``strict`` mode a missing field or a value that does not parse fails the job, naming the line;
otherwise it becomes NULL. Numbers use the strict parsers of ``functions.parse``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.functions.parse import strict_decimal, strict_int, strict_long
from lodestone.functions.split import split_tokens
from lodestone.sources.lines import read_text_lines


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return strict_int(raw).cast(dtype)
    if isinstance(dtype, T.LongType):
        return strict_long(raw)
    if isinstance(dtype, T.DecimalType):
        return strict_decimal(raw, dtype.precision, dtype.scale)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        t = F.trim(raw)
        return F.when(t.rlike("^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"), t.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.try_to_date(raw, "yyyy-MM-dd")
    raise TypeError(f"unsupported field type {dtype.simpleString()}")


def parse_delimited(
    lines: DataFrame,
    sep: str,
    schema: T.StructType | str,
    positions: Sequence[int] | None = None,
    strict: bool = True,
    line_col: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed columns of ``schema`` from the fields of each line.

    ``positions`` are 1-based field positions per schema field (default 1, 2, 3, ...); negative
    positions count from the end (-1 is the last field).
    """
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    spots = list(positions) if positions is not None else list(range(1, len(struct.fields) + 1))
    if len(spots) != len(struct.fields):
        raise ValueError("one position per schema field")
    with_fields = lines.withColumn("_f", split_tokens(line_col, sep))
    out = []
    for field, pos in zip(struct.fields, spots):
        raw = F.try_element_at("_f", F.lit(pos))
        typed = _typed(raw, field.dataType)
        if strict:
            missing = F.raise_error(F.concat(F.lit(f"missing field {field.name} in line: "), F.col(line_col)))
            bad = F.raise_error(F.concat(F.lit(f"bad {field.name} in line: "), F.col(line_col)))
            typed = F.when(raw.isNull(), missing.cast(field.dataType)).when(
                typed.isNull(), bad.cast(field.dataType)
            ).otherwise(typed)
        out.append(typed.alias(field.name))
    return with_fields.select(*keep, *out)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    schema: T.StructType | str,
    positions: Sequence[int] | None = None,
    strict: bool = True,
    line_sep: str | None = None,
) -> DataFrame:
    """Read text files under ``path`` into typed positional columns (see ``parse_delimited``).

    ``line_sep`` fixes the line terminator (for example "\\n" for output whose fields may hold a
    carriage return); by default ``\\r``, ``\\n`` and ``\\r\\n`` all end a line.
    """
    return parse_delimited(read_lines(spark, path, line_sep), sep, schema, positions, strict)


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """``(line)`` of the text files under ``path``."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).withColumnRenamed("value", "line")


def read_source_tagged(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, file_name, line_no, line)`` of a mixed folder, each line tagged by its file."""
    lines = read_text_lines(spark, path)
    return lines.select(
        "file_path", F.element_at(F.split("file_path", "/", -1), -1).alias("file_name"), "line_no", "line"
    )
