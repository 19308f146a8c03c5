"""Splitting a line into tokens the way the classic Java ``String.split(sep)`` does.

The rule, used by every text job in this library:

- an empty string gives one empty token;
- otherwise trailing separators are dropped, and if nothing is left there are no tokens;
- else the string is cut at every separator, keeping leading and inner empty tokens.

Spark's own ``split`` keeps trailing empty tokens, so the trailing run is stripped first. The pattern
is anchored with ``\\z`` (true end of input): Java's ``$`` would also match before a final ``\\r``
and wrongly strip separators that precede a carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(sep: str) -> str:
    if not sep or "\\E" in sep:
        raise ValueError(f"unsupported separator {sep!r}")
    return "\\Q" + sep + "\\E"


_REGEX_META = set(".$|()[]{}^?*+\\")


def split_tokens(col: Column | str, sep: str) -> Column:
    """Array of tokens of ``col`` split on the literal separator ``sep`` (Java split rules).

    A single-character separator strips the trailing run with ``rtrim`` and splits on the plain
    character (Java's split fast path); longer separators use an anchored regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
        pattern = "\\" + sep if sep in _REGEX_META else sep
    else:
        pattern = _quoted(sep)
        stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )
