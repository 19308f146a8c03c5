"""Column expressions shared by the operators."""

from lodestone.functions.binary import bytes_to_int, int_to_bytes, int_to_bytes_literal
from lodestone.functions.parse import (
    strict_decimal,
    strict_int,
    strict_long,
    strict_yyyymmdd,
)
from lodestone.functions.paths import ancestor_dirs, base_name, is_under
from lodestone.functions.split import split_tokens

__all__ = [
    "ancestor_dirs",
    "base_name",
    "bytes_to_int",
    "int_to_bytes",
    "int_to_bytes_literal",
    "is_under",
    "split_tokens",
    "strict_decimal",
    "strict_int",
    "strict_long",
    "strict_yyyymmdd",
]
