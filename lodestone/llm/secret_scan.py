"""Secret scan: patterns gated by a trigram inverted index, confirmed on whole texts.

Each rule is a regular expression. From its mandatory literals follows a Boolean query over trigrams: any of
several sets of trigrams, all of which a matching text must hold. The index has a posting for each document
and each trigram that some query names. Intersecting postings gives each rule its candidate documents, and
only those are searched with the expression. A rule without mandatory trigrams, such as a run of hexadecimal
digits, is searched in every document.

Everything runs as Spark expressions. Positions come from splitting a text at the matches: the lengths of
the pieces and of the matches add up to each match's place, in code points, end exclusive.

Defined results: null texts count as empty and have no spans; repeated rows are scanned each; rows without
``doc_id`` cannot be looked up in the index and are searched with every rule.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``group`` must hold at least ``least`` characters, else the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)

#: Further credentials with a recognisable form.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[0-9A-Za-z]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("bearer", r"(?i:authorization)[\"']?\x20*[:=]\x20*[\"']?(?i:bearer)\x20+[A-Za-z0-9._~+/=-]{16,}"),
)

RULES = BASE_RULES + MORE_RULES

#: Matches that one step of a long text's scan collects.
BLOCK = 256


def _literals(tree) -> list[list[str]]:
    """Alternatives of a parsed expression; each is the list of strings that a match must hold, in order."""
    found = [[""]]
    for op, arg in tree:
        name = str(op)
        if name == "LITERAL":
            found = [[*runs[:-1], runs[-1] + chr(arg)] for runs in found]
            continue
        if name == "SUBPATTERN":
            inner = _literals(arg[-1])
        elif name == "BRANCH":
            inner = [runs for branch in arg[1] for runs in _literals(branch)]
        else:
            inner = [["", ""]]
        found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in inner]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, at least one of which a matching text holds in full.

    Empty when some alternative has no mandatory trigram, so that the rule must be searched everywhere.
    """
    parsed = re._parser.parse(pattern)
    queries = [
        frozenset(run[i : i + 3].lower() for run in runs for i in range(len(run) - 2)) for runs in _literals(parsed)
    ]
    return sorted(set(queries), key=sorted) if all(queries) else []


def candidates(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, kinds)``: for each document, the rules whose trigram queries it satisfies."""
    queries = [
        (rule.kind, i, gram, len(grams))
        for rule in rules
        for i, grams in enumerate(trigram_query(rule.pattern))
        for gram in sorted(grams)
    ]
    named = sorted({q[2] for q in queries})
    low = texts.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in named)))
    postings = low.select("doc_id", F.explode(held).alias("gram"))
    asked = texts.sparkSession.createDataFrame(queries, "kind string, part int, gram string, needed long")
    return (
        postings.join(F.broadcast(asked), "gram")
        .groupBy("doc_id", "kind", "part", "needed")
        .agg(F.count_distinct("gram").alias("held"))
        .where("held = needed")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def in_blocks(items: Column, begin: Column, proceed: Callable[[Column, Column], Column], step: Callable) -> Column:
    """A running fold over a long array, as the array of its states after each block of ``BLOCK`` items.

    A fold that collects results copies all it has with every item, which long texts cannot afford. Here each
    block starts with an empty collection: ``proceed(state, block)`` makes its first state from the last one of
    the block before, and ``step`` folds its items into that.
    """

    def fold(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(
            F.transform(starts, lambda i: F.slice(whole, i, BLOCK)),
            F.array(begin),
            lambda done, block: F.concat(done, F.array(F.aggregate(block, proceed(F.element_at(done, -1), block), step))),
        )

    # As the single element of an array, the items are computed once and not for every block.
    return F.element_at(F.transform(F.array(items), fold), 1)


def match_spans(text: Column, rule: Rule, rank: int) -> Column:
    """All matches as an array of ``(start, rank, end, kind)``, from the left, not overlapping."""
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    lengths = F.transform(
        pairs,
        lambda pair: F.struct(
            F.char_length(pair["before"]).alias("before"),
            F.coalesce(F.char_length(pair["hit"]), F.lit(0)).alias("hit"),
            (F.char_length(pair["value"]) >= rule.least).alias("kept"),
        ),
    )
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")

    def state(at: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), spans.alias("spans"))

    def step(seen: Column, match: Column) -> Column:
        start = seen["at"] + match["before"]
        end = start + match["hit"]
        one = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return state(end, F.when(match["kept"], F.concat(seen["spans"], F.array(one))).otherwise(seen["spans"]))

    states = in_blocks(lengths, state(F.lit(0), none), lambda last, _: state(last["at"], none), step)
    return F.flatten(F.transform(states, lambda seen: seen["spans"]))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``secrets``: its spans ``(start, rank, end, kind)`` by start, then rule order."""
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    looked_up = documents.drop("secrets").join(
        candidates(documents.select("doc_id", "text"), rules).withColumnRenamed("kinds", "_kinds").hint("merge"),
        "doc_id",
        "left",
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    found = []
    for rank, rule in enumerate(rules):
        spans = match_spans(text, rule, rank)
        if trigram_query(rule.pattern):
            wanted = F.col("doc_id").isNull() | F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False))
        else:
            wanted = text.rlike(f"{rule.pattern[:-1]}{{{rule.least},}}" if rule.pattern.endswith("+") else rule.pattern)
        found.append(F.when(wanted, spans).otherwise(none))
    return looked_up.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_kinds")


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``; ``spans`` sorted by start."""

    def state(at: Column, base: Column, part: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), base.alias("base"), part.alias("part"), out.alias("out"))

    def proceed(last: Column, block: Column) -> Column:
        # Only the text up to the block's last span start is searched for places.
        part = F.substring(text, last["at"] + 1, F.greatest(F.element_at(block, -1)["start"] - last["at"], F.lit(0)))
        return state(last["at"], last["at"], part, F.lit(""))

    def step(seen: Column, span: Column) -> Column:
        between = F.substring(seen["part"], seen["at"] - seen["base"] + 1, span["start"] - seen["at"])
        more = F.when(span["start"] >= seen["at"], F.concat(seen["out"], between, F.lit(mark))).otherwise(seen["out"])
        return state(F.greatest(seen["at"], span["end"]), seen["base"], seen["part"], more)

    def whole(states: Column) -> Column:
        return F.array_join(F.transform(states, lambda seen: seen["out"]), "")

    states = in_blocks(spans, state(F.lit(0), F.lit(0), F.lit(""), F.lit("")), proceed, step)
    last_end = F.array_max(F.transform(spans, lambda span: span["end"]))
    rest = F.substring(text, last_end + 1, F.char_length(text))
    return F.when(F.size(spans) > 0, F.concat(whole(states), rest)).otherwise(text)
