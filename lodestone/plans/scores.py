"""Score-sheet jobs over the ``score_lines`` line table (``course,name,score,...``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators import scores as S
from lodestone.plans.sqltext import int_sql, split_sql
from lodestone.sources.sinks import write_delimited, write_partitioned_delimited
from lodestone.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_lines")


def parse_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed score records: ``(file_path, line_no, course, name, scores)``."""
    return S.valid_score_lines(_lines(spark, tables_dir))


def score_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid score lines with the reason."""
    return S.invalid_score_lines(_lines(spark, tables_dir))


def score_line_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each valid line's scores (NULL without scores)."""
    return S.line_means(parse_score_lines(spark, tables_dir)).select(
        "file_path", "line_no", "course", "name", "avg_score"
    )


def best_line_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course, the line with the highest mean, as ``(course, name, avg_score)``."""
    return S.best_line_per_course(score_line_means(spark, tables_dir))


def course_mean_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines ordered by course, then mean descending, with their position."""
    return S.rank_lines(score_line_means(spark, tables_dir))


def unpivot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per individual score."""
    return S.unpivot_scores(parse_score_lines(spark, tables_dir))


def pooled_score_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of all scores per (course, name) pooled across lines."""
    return S.pooled_means(parse_score_lines(spark, tables_dir))


def pooled_mean_pass_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled means with outcome 'pass' (mean >= 60) or 'fail'."""
    return S.with_outcome(pooled_score_means(spark, tables_dir)).select("course", "name", "avg_score", "outcome")


def course_pass_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course, the numbers of names passing and failing."""
    return S.pass_counts(pooled_score_means(spark, tables_dir))


# Writers -----------------------------------------------------------------------------------------


def write_parsed_scores(spark: SparkSession, tables_dir: str, records_dir: str, quarantine_dir: str) -> None:
    """Typed score records as a Parquet table, invalid lines to quarantine."""
    parse_score_lines(spark, tables_dir).write.mode("errorifexists").parquet(records_dir)
    score_invalid_lines(spark, tables_dir).write.mode("errorifexists").parquet(quarantine_dir)


def write_best_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """``course<TAB>name<TAB>avg_score`` lines."""
    write_delimited(best_line_per_course(spark, tables_dir), out_dir, ["course", "name", "avg_score"])


def write_pass_fail(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One pass writing ``outcome=pass`` and ``outcome=fail`` folders of ``course<TAB>name<TAB>avg``."""
    write_partitioned_delimited(
        pooled_mean_pass_fail(spark, tables_dir), out_dir, "outcome", ["course", "name", "avg_score"]
    )


_SCORE_FIELDS = f"""
with lines as (select distinct file_path, line_no, line from score_lines),
s as (select *, {split_sql('line', "','")} as f from lines),
p as (
  select file_path, line_no, line, len(f) as n, f[1] as course, f[2] as name,
         case when len(f) >= 2 then list_transform(f[3:], lambda x: {int_sql('x', 'integer')}) end as scores
  from s
),
c as (
  select *, case when n < 2 then 'too_few_fields'
                 when list_count(scores) < len(scores) then 'bad_score' end as reason
  from p
),
v as (select file_path, line_no, course, name, scores from c where reason is null)
"""

PARSE_SCORE_LINES_SQL = _SCORE_FIELDS + "select * from v"

SCORE_INVALID_LINES_SQL = _SCORE_FIELDS + "select file_path, line_no, line, reason from c where reason is not null"

_MEANS = _SCORE_FIELDS + """,
m as (select file_path, line_no, course, name,
             case when len(scores) > 0 then list_sum(scores)::double / len(scores) end as avg_score
      from v)
"""

SCORE_LINE_MEANS_SQL = _MEANS + "select * from m"

BEST_LINE_PER_COURSE_SQL = _MEANS + """
select course, name, avg_score from (
  select *, row_number() over (partition by course order by avg_score desc nulls last, name) as r from m
) where r = 1
"""

COURSE_MEAN_RANKING_SQL = _MEANS + """
select *, row_number() over (order by course, avg_score desc nulls last, name, file_path, line_no) as pos
from m
"""

UNPIVOT_SCORES_SQL = _SCORE_FIELDS + """
select file_path, line_no, (generate_subscripts(scores, 1))::int as score_index, course, name,
       unnest(scores) as score
from v
"""

_POOLED = _SCORE_FIELDS + """,
pooled as (
  select course, name, sum(list_sum(scores))::double / sum(len(scores)) as avg_score,
         sum(len(scores))::bigint as n_scores
  from v where len(scores) > 0 group by course, name
)
"""

POOLED_SCORE_MEANS_SQL = _POOLED + "select * from pooled"

POOLED_MEAN_PASS_FAIL_SQL = _POOLED + """
select course, name, avg_score, case when avg_score >= 60 then 'pass' else 'fail' end as outcome from pooled
"""

COURSE_PASS_COUNTS_SQL = _POOLED + """
select course, count(*) filter (where avg_score >= 60) as n_pass, count(*) filter (where avg_score < 60) as n_fail
from pooled group by course
"""
