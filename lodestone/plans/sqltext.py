"""Fragments for the reference SQL (DuckDB dialect) kept beside each job.

The reference SQL states each job's result independently of Spark, and tests compare the two.
"""

from __future__ import annotations


def split_sql(col: str, sep: str) -> str:
    """DuckDB list of tokens with the Java split rules (see ``functions.split``)."""
    return (
        f"(case when {col} = '' then [''] when rtrim({col}, {sep}) = '' then []::varchar[] "
        f"else string_split(rtrim({col}, {sep}), {sep}) end)"
    )


def int_sql(expr: str, sql_type: str = "bigint") -> str:
    """Strict integer: optional sign then digits after trimming spaces, in range; else NULL."""
    t = f"trim({expr}, ' ')"
    return f"(case when regexp_full_match({t}, '[+-]?[0-9]+') then try_cast({t} as {sql_type}) end)"


TAB = "chr(9)"
