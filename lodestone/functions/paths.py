"""Path expressions over slash-separated storage paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def base_name(col: Column | str) -> Column:
    """The last path component."""
    return F.element_at(F.split(_c(col), "/", -1), -1)


def is_under(col: Column | str, root: str) -> Column:
    """True when the path begins with ``root`` followed by '/' (strictly beneath it)."""
    return _c(col).startswith(root.rstrip("/") + "/")


def ancestor_dirs(col: Column | str) -> Column:
    """Array of every proper ancestor directory of an absolute path, shortest first.

    ``/data/a/b.txt`` gives ``['/data', '/data/a']``; the filesystem root ``/`` is not listed.
    """
    parts = F.split(_c(col), "/", -1)
    n = F.size(parts)
    return F.when(
        n >= 3,
        F.transform(
            F.sequence(F.lit(2), n - 1),
            lambda i: F.array_join(F.slice(parts, 1, i), "/"),
        ),
    ).otherwise(F.array().cast("array<string>"))
