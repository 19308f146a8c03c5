"""Token splitting, word counts, buckets, ordering and line/field totals on small built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodestone.functions.split import split_tokens
from lodestone.operators import words as W
from tests.conftest import rows_of

WORDS = ["hello\tjack\thello", "old\tInk\tink\t\t", "net\t\thello", "", "\t"]


def lines(spark, texts, path="/c/tabbed/a.txt"):
    return spark.createDataFrame(
        [(path, i + 1, t) for i, t in enumerate(texts)], "file_path string, line_no bigint, line string"
    )


def test_split_follows_java_rules(spark):
    cases = {
        "": [""],
        "\t": [],
        "\t\t\t": [],
        "a\t\tb\t\t": ["a", "", "b"],
        "\ta": ["", "a"],
        "a\tb\t\r": ["a", "b", "\r"],
        "x": ["x"],
        "a b": ["a b"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", split_tokens("s", "\t").alias("t"))
    got = {r.s: r.t for r in df.collect()}
    assert got == cases


def test_split_on_space_keeps_tabs(spark):
    df = spark.createDataFrame([("a\tb  c ",)], "s string").select(split_tokens("s", " ").alias("t"))
    assert df.first().t == ["a\tb", "", "c"]


def test_word_count_then_sort_by_count(spark):
    counts = W.word_count(lines(spark, WORDS), "\t")
    ranked = W.sort_by_count(counts).orderBy("pos").collect()
    assert [(r.word, r.cnt) for r in ranked] == [
        ("Ink", 1), ("ink", 1), ("jack", 1), ("net", 1), ("old", 1), ("", 2), ("hello", 3)
    ]
    assert [r.pos for r in ranked] == list(range(1, 8))


def test_repeated_lines_count_once(spark):
    df = lines(spark, ["a\tb", "a"]).unionByName(lines(spark, ["a\tb"]))
    counts = {r.word: r.cnt for r in W.word_count(W.lines_in(df, "/tabbed/"), "\t").collect()}
    assert counts == {"a": 2, "b": 1}


def test_line_and_field_totals(spark):
    row = W.line_field_totals(lines(spark, WORDS), "\t").first()
    assert (row.n_lines, row.n_fields) == (5, 10)


def test_buckets(spark):
    counts = W.word_count(lines(spark, WORDS), "\t")
    got = W.bucketed_word_count(counts).groupBy("bucket").agg(F.array_sort(F.collect_list("word")).alias("w"))
    assert {r.bucket: r.w for r in got.collect()} == {0: ["hello", "ink"], 1: ["jack", "net"], 2: ["", "Ink", "old"]}


def test_bucket_edges(spark):
    df = spark.createDataFrame([(w,) for w in ["a", "i", "j", "n", "o", "Zed", "9", "éa", ""]], "word string")
    got = {r.word: r.b for r in df.select("word", W.initial_bucket("word").alias("b")).collect()}
    assert got == {"a": 0, "i": 0, "j": 1, "n": 1, "o": 2, "Zed": 2, "9": 2, "éa": 2, "": 2}


def test_combined_partial_counts_equal_direct_count(spark):
    texts = ["a\tb\ta", "b\tc", "", "c\tc\tc", "\ta"]
    direct = rows_of(W.word_count(lines(spark, texts), "\t"))
    by_file = W.word_count_by_file(
        lines(spark, texts[:2], "/c/tabbed/1").unionByName(lines(spark, texts[2:], "/c/tabbed/2")), "\t"
    )
    assert rows_of(W.combine_counts(by_file.drop("file_path"))) == direct


def test_top_words_breaks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "word string, cnt bigint")
    assert [tuple(r) for r in W.top_words(counts, 3).collect()] == [("c", 9), ("a", 5), ("b", 5)]


def test_approx_distinct_is_close(spark):
    df = lines(spark, ["\t".join(f"w{i}" for i in range(j * 100, j * 100 + 100)) for j in range(30)])
    est = W.approx_distinct_words(df, "\t").first().distinct_words
    assert abs(est - 3000) / 3000 < 0.05


def test_line_and_field_counters_are_observed(spark, sf_small):
    from lodestone.plans import words as P

    counters = P.count_lines_and_fields(spark, sf_small)
    row = P.line_field_counters(spark, sf_small).first()
    assert counters == {"n_lines": row.n_lines, "n_fields": row.n_fields}
