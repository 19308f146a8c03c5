"""Score sheets: ``course,name,score,score,...`` lines, per-line and pooled means, ranking, routing.

Per-course winners use ``min_by`` with a composite key instead of a window, so a course holding a
large share of all lines is reduced partially in every task instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions.parse import strict_int
from lodestone.functions.split import split_tokens
from lodestone.sources.lines import quarantine, valid_once
from lodestone.operators.positions import with_position

PASS_MARK = 60.0
REASONS = ("too_few_fields", "bad_score")


def classify_score_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``course``, ``name``, ``scores`` and ``reason`` (NULL when valid).

    Reasons: 'too_few_fields' (under 2 fields), 'bad_score' (a field from the third on is not a
    32-bit integer after trimming spaces).
    """
    fields = split_tokens("line", ",")
    with_fields = lines.withColumn("_f", fields).withColumn("_n", F.size("_f"))
    tail = F.when(F.col("_n") >= 2, F.slice("_f", 3, F.greatest(F.col("_n") - 2, F.lit(0))))
    parsed = with_fields.withColumn("_tail", tail).select(
        *lines.columns,
        "_n",
        F.try_element_at("_f", F.lit(1)).alias("course"),
        F.try_element_at("_f", F.lit(2)).alias("name"),
        F.transform("_tail", lambda x: strict_int(x)).alias("scores"),
    )
    reason = F.when(F.col("_n") < 2, F.lit("too_few_fields")).when(
        ~F.forall("scores", lambda s: s.isNotNull()), F.lit("bad_score")
    )
    return parsed.withColumn("reason", reason).drop("_n")


def valid_score_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, course, name, scores)``, one row per valid line."""
    return valid_once(classify_score_lines(lines), ["file_path", "line_no", "course", "name", "scores"], REASONS)


def invalid_score_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, line, reason)`` of the lines failing validation."""
    return quarantine(classify_score_lines(lines))


def _score_sum():
    return F.aggregate("scores", F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def line_means(scores: DataFrame) -> DataFrame:
    """Add ``avg_score``: the mean of the line's scores as a double, NULL without scores."""
    n = F.size("scores")
    return scores.withColumn("avg_score", F.when(n > 0, _score_sum() / n).cast("double"))


def best_line_per_course(means: DataFrame) -> DataFrame:
    """``(course, name, avg_score)`` of each course's line with the highest mean.

    NULL means rank below every number; ties go to the smallest name (byte order).
    """
    key = F.struct(
        F.col("avg_score").isNull().alias("no_mean"),
        (-F.col("avg_score")).alias("neg_mean"),
        F.col("name").alias("name"),
    )
    best = F.min_by(F.struct("name", "avg_score"), key)
    return means.groupBy("course").agg(best.alias("_b")).select(
        "course", F.col("_b.name").alias("name"), F.col("_b.avg_score").alias("avg_score")
    )


def rank_lines(means: DataFrame) -> DataFrame:
    """Add ``pos``: course ascending, mean descending (NULL last), name, file_path, line_no."""
    order = [
        F.col("course").asc(),
        F.col("avg_score").desc_nulls_last(),
        F.col("name").asc(),
        F.col("file_path").asc(),
        F.col("line_no").asc(),
    ]
    return with_position(means, order)


def unpivot_scores(scores: DataFrame) -> DataFrame:
    """One row per score: ``(file_path, line_no, score_index, course, name, score)``."""
    return scores.select(
        "file_path", "line_no", F.posexplode("scores").alias("_i", "score"), "course", "name"
    ).select(
        "file_path",
        "line_no",
        (F.col("_i") + 1).cast("int").alias("score_index"),
        "course",
        "name",
        "score",
    )


def pooled_means(scores: DataFrame) -> DataFrame:
    """``(course, name, avg_score, n_scores)`` over all scores of a pair; pairs without scores drop.

    Each line contributes its exact sum and count, so nothing is exploded before the shuffle.
    """
    return (
        scores.where(F.size("scores") > 0)
        .groupBy("course", "name")
        .agg(F.sum(_score_sum()).alias("_s"), F.sum(F.size("scores")).alias("n_scores"))
        .select(
            "course",
            "name",
            (F.col("_s") / F.col("n_scores")).cast("double").alias("avg_score"),
            F.col("n_scores").cast("bigint").alias("n_scores"),
        )
    )


def with_outcome(pooled: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Add ``outcome``: 'pass' when avg_score >= mark (exactly the mark passes), else 'fail'."""
    return pooled.withColumn(
        "outcome", F.when(F.col("avg_score") >= F.lit(mark), F.lit("pass")).otherwise(F.lit("fail"))
    )


def pass_counts(pooled: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """``(course, n_pass, n_fail)``: numbers of names passing and failing on their pooled mean."""
    passed = F.col("avg_score") >= F.lit(mark)
    return pooled.groupBy("course").agg(
        F.count(F.when(passed, F.lit(1))).alias("n_pass"),
        F.count(F.when(~passed, F.lit(1))).alias("n_fail"),
    )
