"""4-byte big-endian two's-complement integer encoding of cell values, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_to_bytes(col: Column | str) -> Column:
    """Encode an integer column as 4 big-endian bytes.

    The value is cast to ``int`` first, so with ANSI mode an out-of-range value fails the job instead
    of wrapping. ``hex`` of a bigint is the 64-bit two's complement, whose low 8 hex digits are the
    32-bit encoding.
    """
    c = F.col(col) if isinstance(col, str) else col
    as_long = c.cast("int").cast("bigint")
    return F.unhex(F.substring(F.lpad(F.hex(as_long), 16, "0"), 9, 8))


def int_to_bytes_literal(n: int) -> bytes:
    """Python-side encoding of a parameter, for literals in filters."""
    return int(n).to_bytes(4, "big", signed=True)


def bytes_to_int(col: Column | str) -> Column:
    """Decode 4 big-endian bytes to an ``int``; NULL for a value of any other length."""
    c = F.col(col) if isinstance(col, str) else col
    unsigned = F.conv(F.hex(c), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.length(c) == 4, signed.cast("int"))
