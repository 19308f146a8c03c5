"""Traffic records, score sheets and order/catalog lines on small built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F
from lodestone.operators import flows as FL
from lodestone.operators import scores as S


def lines(spark, texts, path="/x/f"):
    return spark.createDataFrame(
        [(path, i + 1, t) for i, t in enumerate(texts)], "file_path string, line_no bigint, line string"
    )


def test_flow_totals_and_order(spark):
    df = lines(spark, ["001\ta.example\t10\t100", "001\t20\t200", "002\tb.example\tx\t300\t30", "003\t1\t2"])
    ranked = FL.sort_by_total(FL.flow_totals(FL.valid_flows(df))).orderBy("pos")
    assert [tuple(r)[:4] for r in ranked.collect()] == [
        ("001", 30, 300, 330), ("002", 300, 30, 330), ("003", 1, 2, 3)
    ]


def test_flow_validation_reasons(spark):
    texts = ["", "p\t1", "p\tx\t2", "p\t1\t2k", "p\t 5 \t-7", "p\t+3\t9223372036854775808", "p\t1\t2\t\t"]
    got = {r.line_no: r.reason for r in FL.classify_flow_lines(lines(spark, texts)).collect()}
    assert got == {1: "too_few_fields", 2: "too_few_fields", 3: "bad_up", 4: "bad_down", 5: None,
                   6: "bad_down", 7: None}
    valid = {r.line_no: (r.up_flow, r.down_flow) for r in FL.valid_flows(lines(spark, texts)).collect()}
    assert valid == {5: (5, -7), 7: (1, 2)}


def test_flow_numbers_reject_tabs_and_cr(spark):
    got = FL.classify_flow_lines(lines(spark, ["p\t1\t2\r", "p\t1.5\t2"])).select("reason").collect()
    assert [r.reason for r in got] == ["bad_down", "bad_up"]


def test_top_and_quantiles(spark):
    totals = spark.createDataFrame(
        [(f"p{i:03d}", i, 0, i) for i in range(1, 1001)], "phone string, up_flow bigint, down_flow bigint, total_flow bigint"
    )
    top = FL.top_by_total(totals, 10).orderBy("rank").collect()
    assert [r.phone for r in top] == [f"p{i:03d}" for i in range(1000, 990, -1)]
    assert [r.rank for r in top] == list(range(1, 11))
    qs = {r.q: r.value for r in FL.total_quantiles(totals).collect()}
    for q, v in qs.items():
        assert abs(v - q * 1000) <= 10


SCORES = ["math,ann,90,80", "math,bob,85", "math,ann,10", "art,cy,60,60", "art,di,59,60", "art,ed"]


def test_line_means_and_best_line(spark):
    means = S.line_means(S.valid_score_lines(lines(spark, SCORES)))
    assert [r.avg_score for r in means.orderBy("line_no").collect()] == [85.0, 85.0, 10.0, 60.0, 59.5, None]
    best = S.best_line_per_course(means).orderBy("course").collect()
    assert [tuple(r) for r in best] == [("art", "cy", 60.0), ("math", "ann", 85.0)]


def test_best_line_null_ranks_last(spark):
    means = S.line_means(S.valid_score_lines(lines(spark, ["x,b", "x,a", "y,z", "y,c,1"])))
    got = {r.course: (r.name, r.avg_score) for r in S.best_line_per_course(means).collect()}
    assert got == {"x": ("a", None), "y": ("c", 1.0)}


def test_pooled_means_and_routing(spark):
    pooled = S.pooled_means(S.valid_score_lines(lines(spark, SCORES)))
    got = sorted((r.course, r.name, r.avg_score, r.n_scores) for r in pooled.collect())
    assert got == [("art", "cy", 60.0, 2), ("art", "di", 59.5, 2), ("math", "ann", 60.0, 3), ("math", "bob", 85.0, 1)]
    fails = [r.name for r in S.with_outcome(pooled).where(F.col("outcome") == "fail").collect()]
    assert fails == ["di"]
    counts = {r.course: (r.n_pass, r.n_fail) for r in S.pass_counts(pooled).collect()}
    assert counts == {"art": (1, 1), "math": (2, 0)}


def test_score_validation(spark):
    texts = ["math", "", "math,ann,9o", "math,ann, 7 ,8", " Math,bo,1 2", "art,x,", "a,b,2147483648"]
    got = {r.line_no: r.reason for r in S.classify_score_lines(lines(spark, texts)).collect()}
    assert got == {1: "too_few_fields", 2: "too_few_fields", 3: "bad_score", 4: None, 5: "bad_score", 6: None,
                   7: "bad_score"}
    valid = {r.line_no: r.scores for r in S.valid_score_lines(lines(spark, texts)).collect()}
    assert valid == {4: [7, 8], 6: []}


def test_unpivot_and_ranking(spark):
    scores = S.valid_score_lines(lines(spark, SCORES))
    un = S.unpivot_scores(scores).where(F.col("line_no") == 1).orderBy("score_index").collect()
    assert [(r.score_index, r.score) for r in un] == [(1, 90), (2, 80)]
    ranked = S.rank_lines(S.line_means(scores)).orderBy("pos").collect()
    assert [(r.course, r.name) for r in ranked] == [
        ("art", "cy"), ("art", "di"), ("art", "ed"), ("math", "ann"), ("math", "bob"), ("math", "ann")
    ]


ORDERS = ["1\t20240101\tp1\t2", "2\t20240102\tp1\t3", "3\t20240102\tp2\t1", "4\t20240103\tp9\t1"]
PRODUCTS = ["p1\tpen\tc1\t5", "p2\tink\tc1\t7", "p2\tink2\tc2\t8", "p3\tpad\tc2\t9"]


def test_top_per_group_and_secondary_sort(spark):
    from lodestone.operators.ranking import secondary_sort, top_per_group

    df = spark.createDataFrame([("a", "x", 3.0), ("a", "y", 5.0), ("b", "z", 1.0), ("a", "w", 5.0)],
                               "course string, name string, avg double")
    best = top_per_group(df, ["course"], [F.col("avg").desc(), F.col("name")], 1)
    assert sorted(tuple(r) for r in best.collect()) == [("a", "w", 5.0), ("b", "z", 1.0)]
    two = top_per_group(df, ["course"], [F.col("avg").desc(), F.col("name")], 2, rank_col="rank")
    assert sorted((r.name, r.rank) for r in two.collect()) == [("w", 1), ("y", 2), ("z", 1)]
    ordered = secondary_sort(df, [F.col("course"), F.col("avg").desc(), F.col("name")]).orderBy("pos").collect()
    assert [r.name for r in ordered] == ["w", "y", "x", "z"]
