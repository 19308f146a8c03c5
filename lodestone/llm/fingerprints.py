"""Document fingerprints: short signatures whose agreement estimates how alike two texts are.

A text is its words with their numbers of occurrences. Consistent weighted sampling draws one word per sample,
heavier words more often, so that two texts draw the same with a probability equal to their generalised Jaccard
similarity: the sum of the smaller counts over the sum of the larger ones. For a word of weight w and a sample
with r and c from Gamma(2, 1) and b from the unit interval, all given by a hash of word and sample:

    t = floor(ln w / r + b),   ln a = ln c - r * (t - b + 1)

The word with the smallest a is drawn, and t with it. A fingerprint holds four hexadecimal digits of each draw.

Everything runs as Spark expressions. Words are counted within their row by sorting their hashes, and only
one short row per text and eight samples is ever shuffled, however long the text. The standard error of a
likeness s is sqrt(s * (1 - s) / samples), at most 0.09 with 32 samples.

Defined results: null, empty and wordless texts have the empty fingerprint. Rows that are equal in their keys
and text give one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32

#: Samples computed together, in one row.
STEP = 8

DIGITS = 4

_SEPARATORS = r"[\x20\x09-\x0D]+"


def _shares(hashed: str, first_bit: int) -> str:
    """21 bits of a hash as a number between 0 and 1, both excluded."""
    return f"((shiftrightunsigned({hashed}, {first_bit}) & 2097151) + 0.5D) / 2097152D"


def word_weights(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, _text, _word, _weight)``: hashes of the text and of each distinct word, and the log of its count.

    A text without words has one row without word.
    """
    words = F.filter(F.split("text", _SEPARATORS), lambda word: word != "")
    hashed = texts.select(
        *keys, F.xxhash64("text").alias("_text"), F.sort_array(F.transform(words, lambda w: F.xxhash64(w))).alias("_words")
    )
    n = F.size("_words")
    changes = F.filter(
        F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (F.get("_words", i) != F.get("_words", i - 1))
    )
    runs = hashed.withColumn("_starts", F.when(n > 0, changes))
    weights = F.transform(
        "_starts",
        lambda start, i: F.struct(
            F.get("_words", start).alias("_word"),
            F.log((F.coalesce(F.get("_starts", i + 1), n) - start).cast("double")).alias("_weight"),
        ),
    )
    return runs.select(*keys, "_text", F.inline_outer(weights))


def fingerprints(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``(*keys, fingerprint)`` of every row's ``text``; ``samples`` is a multiple of eight."""
    if samples < STEP or samples % STEP:
        raise ValueError(f"samples must be a multiple of {STEP}")
    own = [f"_key{i}" for i in range(len(keys))]
    named = texts.select(*(F.col(k).alias(o) for k, o in zip(keys, own)), "text")
    group, each = [*own, "_text", "_step"], range(STEP)
    steps = F.explode(F.sequence(F.lit(0), F.lit(samples // STEP - 1)))
    drawn = word_weights(named, own).withColumn("_step", steps)
    drawn = drawn.select(*group, "_weight", *(F.expr(f"xxhash64(_word, _step, {i})").alias(f"_h{i}") for i in range(2 * STEP)))
    drawn = drawn.select(
        *group,
        "_weight",
        *(F.expr(f"-ln({_shares(f'_h{i}', 0)} * {_shares(f'_h{i}', 21)})").alias(f"_r{i}") for i in each),
        *(F.expr(_shares(f"_h{i}", 42)).alias(f"_b{i}") for i in each),
        *(F.col(f"_h{STEP + i}").alias(f"_c{i}") for i in each),
    )
    drawn = drawn.select("*", *(F.expr(f"floor(_weight / _r{i} + _b{i})").alias(f"_t{i}") for i in each))

    def smallest(i: int) -> Column:
        """The draw of one sample: ln a as a fixed-point number, with digits of word and t in its last 16 bits."""
        ln_c = f"ln(-ln({_shares(f'_c{i}', 0)} * {_shares(f'_c{i}', 21)}))"
        ln_a = f"CAST(({ln_c} - _r{i} * (_t{i} - _b{i} + 1)) * 4294967296D AS BIGINT)"
        digits = f"((shiftrightunsigned(_c{i}, 42) + _t{i} * 40503) & 65535)"
        return F.min(F.expr(f"IF(_weight IS NULL, NULL, {ln_a} * 65536 + {digits})")).alias(f"_a{i}")

    draws = drawn.groupBy(*group).agg(*(smallest(i) for i in each))
    piece = F.concat(*(F.lpad(F.hex(F.col(f"_a{i}").bitwiseAND(65535)), DIGITS, "0") for i in each))
    pieces = F.array_sort(F.collect_list(F.struct("_step", F.coalesce(piece, F.lit("")).alias("piece"))))
    whole = draws.groupBy(*own, "_text").agg(F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("fingerprint"))
    return whole.select(*(F.col(o).alias(k) for k, o in zip(keys, own)), "fingerprint")


def likeness(one: Column, other: Column) -> Column:
    """Estimated similarity of two texts from their fingerprints, 0 to 1; two texts without words count as alike."""
    places = F.sequence(F.lit(1), F.char_length(one), F.lit(DIGITS))
    same = F.filter(places, lambda p: F.substring(one, p, DIGITS) == F.substring(other, p, DIGITS))
    return (
        F.when(one == other, 1.0)
        .when((one == "") | (other == ""), 0.0)
        .otherwise(F.size(same) * float(DIGITS) / F.char_length(one))
    )
