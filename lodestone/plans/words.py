"""Word-count jobs over the ``text_lines`` table.

Tab-separated text lives in files whose path contains '/tabbed/', space-separated text in files
whose path contains '/spaced/'. A line ingested twice (same file and line number) is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import words as W
from lodestone.sources.delimited import parse_delimited, read_lines
from lodestone.sources.lines import distinct_lines
from lodestone.sources.sinks import write_delimited, write_partitioned_delimited
from lodestone.sources.tables import read_table

TABBED = "/tabbed/"
SPACED = "/spaced/"


def _tabbed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.lines_in(read_table(spark, tables_dir, "text_lines"), TABBED)


def word_count_tab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each tab-separated token: ``(word, cnt)``."""
    return W.word_count(_tabbed_lines(spark, tables_dir), W.TAB)


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated token: ``(word, cnt)``; tabs stay inside tokens."""
    lines = W.lines_in(read_table(spark, tables_dir, "text_lines"), SPACED)
    return W.word_count(lines, W.SPACE)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file counts of tab-separated tokens: ``(file_path, word, cnt)``."""
    return W.word_count_by_file(_tabbed_lines(spark, tables_dir), W.TAB)


def word_count_with_combiner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab word count from partial counts per word: Spark sums them in each task before the only shuffle."""
    return word_count_tab(spark, tables_dir)


def bucketed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab word counts with an alphabetical bucket: ``(bucket, word, cnt)``."""
    return W.bucketed_word_count(word_count_tab(spark, tables_dir))


def sort_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab word counts with ``pos``, their position by count ascending then word."""
    return W.sort_by_count(word_count_tab(spark, tables_dir))


def line_field_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over every file: ``(n_lines, n_fields)`` with fields split on tab."""
    return W.line_field_totals(distinct_lines(read_table(spark, tables_dir, "text_lines")), W.TAB)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tab-separated tokens (within about 1% relative error)."""
    lines = read_table(spark, tables_dir, "text_lines").where(F.col("file_path").contains(TABBED))
    return W.approx_distinct_words(lines, W.TAB)


def word_weights_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word of each tabbed file with its count and its weight: how well it sets the file apart."""
    return W.word_weights(word_count_by_file(spark, tables_dir))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tab-separated tokens in sequence, with how much more often they meet than by chance."""
    return W.collocations(_tabbed_lines(spark, tables_dir), W.TAB)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tab-separated tokens with their counts."""
    return W.top_words(word_count_tab(spark, tables_dir), 100)


# Writers -----------------------------------------------------------------------------------------


def write_word_count_tab(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write ``word<TAB>cnt`` lines; fails if ``out_dir`` already exists."""
    write_delimited(word_count_tab(spark, tables_dir), out_dir, ["word", "cnt"])


def count_words_in_folder(spark: SparkSession, in_dir: str, out_dir: str, sep: str = W.TAB) -> None:
    """Count the words of the text files in ``in_dir`` and write ``word<TAB>cnt`` lines to ``out_dir``."""
    write_delimited(W.word_count(read_lines(spark, in_dir, "\n"), sep), out_dir)


def write_bucketed_word_count(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One output folder per non-empty bucket, each sorted by word, lines ``word<TAB>cnt``."""
    write_partitioned_delimited(
        bucketed_word_count(spark, tables_dir), out_dir, "bucket", ["word", "cnt"], sort_within=["word"]
    )


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>cnt`` text output; a line without a valid count fails the job.

    The count is the last field; the word is everything before the last tab.
    """
    lines = read_lines(spark, path, "\n")
    fields = F.split(F.col("line"), "\t", -1)
    word = F.array_join(F.slice(fields, 1, F.greatest(F.size(fields) - 1, F.lit(0))), "\t").alias("word")
    return parse_delimited(lines, "\t", "cnt bigint", positions=[-1], keep=[word])


def write_sorted_word_counts(spark: SparkSession, counts_dir: str, out_dir: str) -> None:
    """Read a word-count output and write it sorted by count ascending, then word."""
    ranked = W.sort_by_count(read_word_counts(spark, counts_dir))
    write_delimited(ranked.orderBy("pos"), out_dir, ["word", "cnt"])


def count_lines_and_fields(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    """Job counters: lines and tab-separated fields, observed while the lines are scanned once."""
    from pyspark.sql import Observation

    from lodestone.functions.split import split_tokens

    obs = Observation("line_field_counters")
    lines = distinct_lines(read_table(spark, tables_dir, "text_lines"))
    observed = lines.observe(
        obs,
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.size(split_tokens("line", "\t"))), F.lit(0)).alias("n_fields"),
    )
    observed.write.format("noop").mode("overwrite").save()
    return {k: int(v) for k, v in obs.get.items()}


WORD_COUNT_TAB_SQL = r"""
with lines as (
  select distinct file_path, line_no, line from text_lines where contains(file_path, '/tabbed/')
), toks as (
  select unnest(case when line = '' then ['']
                     when rtrim(line, chr(9)) = '' then []::varchar[]
                     else string_split(rtrim(line, chr(9)), chr(9)) end) as word
  from lines
)
select word, count(*)::bigint as cnt from toks group by word
"""

WORD_COUNT_SPACE_SQL = r"""
with lines as (
  select distinct file_path, line_no, line from text_lines where contains(file_path, '/spaced/')
), toks as (
  select unnest(case when line = '' then ['']
                     when rtrim(line, ' ') = '' then []::varchar[]
                     else string_split(rtrim(line, ' '), ' ') end) as word
  from lines
)
select word, count(*)::bigint as cnt from toks group by word
"""

WORD_WEIGHTS_BY_FILE_SQL = r"""
with counts as (
  {counts}
), files as (select count(distinct file_path) as f from counts)
select file_path, word, cnt, count(*) over (partition by word) as n_files,
       cnt * ln(f / count(*) over (partition by word)) as weight
from counts, files
"""

WORD_COUNT_BY_FILE_SQL = r"""
with lines as (
  select distinct file_path, line_no, line from text_lines where contains(file_path, '/tabbed/')
), toks as (
  select file_path, unnest(case when line = '' then ['']
                     when rtrim(line, chr(9)) = '' then []::varchar[]
                     else string_split(rtrim(line, chr(9)), chr(9)) end) as word
  from lines
)
select file_path, word, count(*)::bigint as cnt from toks group by file_path, word
"""

BUCKETED_WORD_COUNT_SQL = (
    "with wc as (" + WORD_COUNT_TAB_SQL + ") select (case when substr(word, 1, 1) between 'a' and 'i' "
    "then 0 when substr(word, 1, 1) between 'j' and 'n' then 1 else 2 end)::int as bucket, word, cnt "
    "from wc"
)

SORT_WORD_COUNTS_SQL = (
    "with wc as (" + WORD_COUNT_TAB_SQL + ") select word, cnt, "
    "row_number() over (order by cnt, word) as pos from wc"
)

LINE_FIELD_COUNTERS_SQL = r"""
with lines as (select distinct file_path, line_no, line from text_lines)
select count(*)::bigint as n_lines,
       coalesce(sum(case when line = '' then 1
                         when rtrim(line, chr(9)) = '' then 0
                         else len(string_split(rtrim(line, chr(9)), chr(9))) end), 0)::bigint as n_fields
from lines
"""

APPROX_TOP_WORDS_SQL = (
    "with wc as (" + WORD_COUNT_TAB_SQL + ") select word, cnt as est_cnt from wc order by cnt desc, word limit 100"
)

WORD_WEIGHTS_BY_FILE_SQL = WORD_WEIGHTS_BY_FILE_SQL.format(counts=WORD_COUNT_BY_FILE_SQL)

WORD_COLLOCATIONS_SQL = """
with lines as (select distinct file_path, line_no, line from text_lines where contains(file_path, '/tabbed/')),
t as (select case when line = '' then [''] when rtrim(line, chr(9)) = '' then []::varchar[]
                  else string_split(rtrim(line, chr(9)), chr(9)) end as w from lines),
p as (select unnest(list_zip(w[:-2], w[2:])) as p from t where len(w) > 1),
c as (select p[1] as first_word, p[2] as second_word, count(*)::bigint as cnt from p group by all)
select first_word, second_word, cnt, (sum(cnt) over (partition by first_word))::bigint as first_cnt,
       (sum(cnt) over (partition by second_word))::bigint as second_cnt,
       cnt * (sum(cnt) over ())::double / ((sum(cnt) over (partition by first_word))::double * sum(cnt) over (partition by second_word)) as lift
from c
"""
