"""Property tests of the shared expressions against plain-Python statements of their rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lodestone.functions.parse import strict_int, strict_long
from lodestone.functions.split import split_tokens


def java_split(s: str, sep: str) -> list[str]:
    """The split rules: '' -> [''], trailing separators dropped, nothing left -> [], else cut."""
    if s == "":
        return [""]
    stripped = s
    while stripped.endswith(sep):
        stripped = stripped[: -len(sep)]
    if stripped == "":
        return []
    return stripped.split(sep)


def python_int(s: str, bits: int):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


LINES = st.lists(st.sampled_from(["a", "B", "\t", " ", ",", "\r", "é", ":", "::"]), max_size=12).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=30), st.sampled_from(["\t", " ", ",", "::"]))
def test_split_matches_the_rules(spark, texts, sep):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(split_tokens("s", sep).alias("t")).collect()]
    assert got == [java_split(t, sep) for t in texts]


NUMBERS = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.text(alphabet=st.sampled_from(list("0123456789+- .\tk")), max_size=8),
    st.integers(min_value=-999, max_value=999).map(lambda n: f" {n} "),
    st.integers(min_value=0, max_value=999).map(lambda n: f"+{n:05d}"),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(NUMBERS, min_size=1, max_size=30))
def test_strict_integers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(strict_long("s").alias("l"), strict_int("s").alias("i")).collect()
    assert [r.l for r in rows] == [python_int(t, 64) for t in texts]
    assert [r.i for r in rows] == [python_int(t, 32) for t in texts]
