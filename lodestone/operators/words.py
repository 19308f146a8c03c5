"""Word counting over line tables.

Counts are a ``groupBy(word).count()``: Spark aggregates partially inside each task before the
shuffle, so a very frequent word costs one partial row per task, not one shuffled row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.functions.split import split_tokens
from lodestone.operators.joins import broadcast_if_small
from lodestone.operators.positions import with_position
from lodestone.session import work_dir
from lodestone.sources.lines import distinct_lines

TAB = "\t"
SPACE = " "


def lines_in(lines: DataFrame, path_marker: str) -> DataFrame:
    """Distinct lines of the files whose path contains ``path_marker`` (for example '/tabbed/')."""
    return distinct_lines(lines.where(F.col("file_path").contains(path_marker)))


def tokens(lines: DataFrame, sep: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each line (Java split rules); case and punctuation are kept."""
    return lines.select(*keep, F.explode(split_tokens("line", sep)).alias("word"))


def word_count(lines: DataFrame, sep: str = TAB) -> DataFrame:
    """``(word, cnt)``: occurrences of each distinct token; the empty token is a word."""
    return tokens(lines, sep).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_by_file(lines: DataFrame, sep: str = TAB) -> DataFrame:
    """``(file_path, word, cnt)``: per-file counts; summing over files gives ``word_count``."""
    return (
        tokens(lines, sep, keep=("file_path",))
        .groupBy("file_path", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def word_weights(counts: DataFrame) -> DataFrame:
    """``(file_path, word, cnt, n_files, weight)`` from per-file counts: count times inverse file frequency.

    The counts are checkpointed once and read three times: for the number of files, for the files of each
    word, and for the result.
    """
    work_dir(counts.sparkSession)
    counts = counts.checkpoint()
    n_files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    total = counts.select(F.count_distinct("file_path")).first()[0]
    weight = F.col("cnt") * F.log(F.lit(float(total)) / F.col("n_files"))
    return counts.join(n_files, "word").select("file_path", "word", "cnt", "n_files", weight.alias("weight"))


def collocations(lines: DataFrame, sep: str = TAB) -> DataFrame:
    """``(first_word, second_word, cnt, first_cnt, second_cnt, lift)`` of every pair of words in sequence.

    ``lift`` is how many times more often the pair occurs than if its words were drawn independently. Pairs are
    counted within each task first; the counted pairs are checkpointed, and give the counts of their words.
    """
    work_dir(lines.sparkSession)
    words = lines.select(split_tokens("line", sep).alias("words"))
    after = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    both = F.arrays_zip(F.slice("words", F.lit(1), F.size(after)).alias("first_word"), after.alias("second_word"))
    pairs = words.select(F.inline(both)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    total = float(pairs.agg(F.sum("cnt")).first()[0] or 0)
    for side in ("first", "second"):
        counts = pairs.groupBy(f"{side}_word").agg(F.sum("cnt").alias(f"{side}_cnt"))
        pairs = pairs.join(broadcast_if_small(counts), f"{side}_word")
    lift = F.col("cnt") * total / (F.col("first_cnt").cast("double") * F.col("second_cnt"))
    return pairs.select("first_word", "second_word", "cnt", "first_cnt", "second_cnt", lift.alias("lift"))


def combine_counts(partials: DataFrame) -> DataFrame:
    """Sum partial ``(word, cnt)`` counts by word; any split of the input gives the same result."""
    return partials.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def initial_bucket(word: Column | str) -> Column:
    """0 for a first character 'a' to 'i', 1 for 'j' to 'n', else 2 (capitals, digits, empty...)."""
    w = F.col(word) if isinstance(word, str) else word
    first = F.substring(w, 1, 1)
    return (
        F.when((first >= F.lit("a")) & (first <= F.lit("i")), F.lit(0))
        .when((first >= F.lit("j")) & (first <= F.lit("n")), F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def bucketed_word_count(counts: DataFrame) -> DataFrame:
    """``(bucket, word, cnt)`` from word counts."""
    return counts.select(initial_bucket("word").alias("bucket"), "word", "cnt")


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Add ``pos``: position by count ascending, then word ascending (byte order)."""
    return with_position(counts, [F.col("cnt").asc(), F.col("word").asc()])


def line_field_totals(lines: DataFrame, sep: str = TAB) -> DataFrame:
    """One row: ``n_lines`` and ``n_fields`` (tokens of each line, Java split rules)."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.size(split_tokens("line", sep))), F.lit(0)).cast("bigint").alias("n_fields"),
    )


def approx_distinct_words(lines: DataFrame, sep: str = TAB, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens; insensitive to repetition."""
    return tokens(lines, sep).agg(
        F.approx_count_distinct("word", rsd=rsd).cast("double").alias("distinct_words")
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words as ``(word, est_cnt)``, ties broken by word.

    The counts are exact (partially aggregated per task), and the top-k is a distributed
    ``TakeOrderedAndProject``: each task keeps its own k best before the final merge.
    """
    return (
        counts.orderBy(F.col("cnt").desc(), F.col("word").asc())
        .limit(k)
        .select("word", F.col("cnt").alias("est_cnt"))
    )
