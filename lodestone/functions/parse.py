"""Strict parsing of numeric and date fields from raw text.

Spark's casts are lenient (they trim all whitespace, accept ``1.5`` for some types, and so on), so each
parser first checks the exact text form with a regular expression and only then casts. Every parser
returns NULL for text that is not a valid value, which lets callers route such lines to quarantine.
Only the space character is trimmed (Spark's ``trim``); tabs or carriage returns make a field invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = "^[+-]?[0-9]+\\z"
_DECIMAL_2 = "^[0-9]+(\\.[0-9]{1,2})?\\z"
_EIGHT_DIGITS = "^[0-9]{8}\\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_long(col: Column | str) -> Column:
    """Optional sign then ASCII digits, after trimming spaces, within 64 bits; else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def strict_int(col: Column | str) -> Column:
    """Optional sign then ASCII digits, after trimming spaces, within 32 bits; else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def strict_decimal(col: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Digits with an optional point and one or two decimals, after trimming spaces; else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_DECIMAL_2), t.try_cast(f"decimal({precision},{scale})"))


def strict_yyyymmdd(col: Column | str) -> Column:
    """Exactly eight digits forming a real calendar date ``yyyyMMdd``; else NULL."""
    c = _c(col)
    return F.when(c.rlike(_EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))
