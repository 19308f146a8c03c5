"""Language identification of every word, and of the text as a whole.

Each word is scored for every language by the character trigrams it holds, with log-probabilities learned
from labelled texts. Scripts narrow the candidates: a language that hardly ever uses a word's script cannot
be its language. A Viterbi pass over the words then labels them, with a penalty for switching language from
one word to the next, so mixed texts fall into spans and single odd words do not. The text's language is
that of most of its words.

Defined results: texts that are null or have no letter are ``und`` with score 0. Digits, symbols
and punctuation of any script are ignored. Ties go to the language that sorts first. Without training texts every result is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.wordhash import slices, text_bytes

BUCKETS = 1 << 16
SWITCH_PENALTY = 6.0
UNKNOWN = "und"

#: Texts of about this many bytes are decoded together: a step of the decoder then serves many texts.
DECODE_BYTES = 1 << 24

#: First code point of each script range; a letter belongs to the last range that begins at or before it.
SCRIPTS = (0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0E00, 0x1100, 0x1E00, 0x3040, 0x3400, 0xAC00)

#: A language is a candidate for a script that makes up at least this share of its training words.
SCRIPT_SHARE = 0.001


@cache
def _kinds() -> np.ndarray:
    """For every code point: 1 for letters, 0 for others, -1 for marks and format characters.

    The last belong to the character before them.
    """
    kinds = {"L": 1, "M": -1}
    return np.array([-1 if c == "Cf" else kinds.get(c[0], 0) for c in map(category, map(chr, range(0x110000)))], np.int8)


def letters(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which bytes of the texts belong to letters; ``edges`` are the places where texts begin and end."""
    low = data | 32
    kind = ((low >= 97) & (low <= 122) & (data < 0x80)).astype(np.int8)
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return kind > 0
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    point = data[lead].astype(np.int32) & (0x7F >> size)
    for i in (1, 2, 3):
        more = size > i
        point[more] = point[more] << 6 | data[lead[more] + i] & 0x3F
    wide = np.flatnonzero(data >= 0x80)
    kind[wide] = np.repeat(_kinds()[point], size)
    if (kind < 0).any():
        first = edges[:-1][np.diff(edges) > 0]
        kind[first] = np.maximum(kind[first], 0)
        kind = kind[np.maximum.accumulate(np.where(kind < 0, 0, np.arange(len(kind))))]
    return kind > 0


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(trigrams, word of each trigram, script of each word, text of each word)``.

    A word is a run of letters; ASCII letters are lower-cased. Trigrams run over its UTF-8 bytes with one
    byte of margin on each side, so endings and beginnings count.
    """
    data, edges = text_bytes(texts)
    low = data | np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    letter = letters(data, edges)
    cut = np.ones(len(data) + 1, dtype=bool)
    cut[1:-1] = letter[1:] != letter[:-1]
    cut[edges] = True
    starts = np.flatnonzero(letter & cut[:-1])
    word_at = np.cumsum(letter & cut[:-1]) - 1
    inner = np.flatnonzero(letter)
    padded = np.zeros(len(low) + 2, dtype=np.uint32)
    padded[1:-1] = np.where(letter, low, 0)
    before = np.where(cut[:-1][inner], 0, padded[inner])
    after = np.where(cut[1:][inner], 0, padded[inner + 2])
    mixed = (before << np.uint32(16)) | (padded[inner + 1] << np.uint32(8)) | after
    trigrams = (mixed * np.uint32(2654435761)) >> np.uint32(16)
    lead = data[starts].astype(np.int32)
    follow = [np.where(starts + i < len(data), data[np.minimum(starts + i, len(data) - 1)], 0) & 0x3F for i in (1, 2)]
    point = np.where(lead < 0x80, lead, np.where(lead < 0xE0, (lead & 0x1F) << 6 | follow[0],
                     (lead & 0x0F) << 12 | follow[0] << 6 | follow[1]))
    script = np.searchsorted(SCRIPTS, np.where(lead >= 0xF0, 0x20000, point), "right") - 1
    return trigrams, word_at[inner], script, np.searchsorted(edges, starts, "right") - 1


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of each language, summed over the partition before they leave it."""
    counts: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        langs = batch.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            grams, _, script, _ = words_of(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
            total = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), dtype=np.int64))
            total[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
            total[BUCKETS:] += np.bincount(script, minlength=len(SCRIPTS))
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
            names=["lang", "feature", "n"],
        )


@dataclass
class LanguageModel:
    """``scores[language, trigram]`` and ``admits[language, script]``."""

    languages: list[str]
    scores: np.ndarray
    admits: np.ndarray


def train(labelled: DataFrame) -> LanguageModel:
    """A model from all rows of ``labelled(text, lang)``; its size depends on the languages, not on the rows."""
    counts = (
        labelled.select("text", F.col("lang").cast("string").alias("lang"))
        .where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(_count_batches, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique().tolist())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    index = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.int64)
    table[counts["feature"].to_numpy(dtype=np.int64), index] = counts["n"].to_numpy()
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    scores = np.log(grams / grams.sum(axis=0)).astype(np.float32)
    admits = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
    return LanguageModel(languages, np.ascontiguousarray(scores.T), np.ascontiguousarray(admits.T))


def word_scores(batch: pa.RecordBatch, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """``(scores, text of each word)``: each word's score for every language, for all texts of the batch."""
    scores, owners, rows = [], [], 0
    for part in slices(iter([batch])) if model.languages else ():
        grams, word, script, text = words_of(part.column("text"))
        if len(text):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            own = np.stack([np.add.reduceat(one[grams], first) for one in model.scores])
            admits = model.admits[:, script]
            own[~admits & admits.any(axis=0)] -= 1000
            scores.append(own)
            owners.append(text + rows)
        rows += part.num_rows
    if not owners:
        return np.zeros((0, 0), dtype=np.float32), np.zeros(0, dtype=np.int64)
    return np.concatenate(scores, axis=1), np.concatenate(owners)


def decode(scores: np.ndarray, text: np.ndarray, n_texts: int, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word: Viterbi over every text at once, one step for each word position."""
    sizes = np.bincount(text, minlength=n_texts)
    offsets = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    best = scores.copy()
    for step, n in enumerate(active.tolist()):
        if step:
            at = offsets[order[:n]] + step
            before = best[:, at - 1]
            best[:, at] += np.maximum(before, before.max(axis=0) - penalty)
    top = best.argmax(axis=0)
    reach = best.max(axis=0) - penalty
    out = top.copy()
    for step in range(len(active) - 2, -1, -1):
        at = offsets[order[: active[step + 1]]] + step
        following = out[at + 1]
        out[at] = np.where(best[following, at] >= reach[at], following, top[at])
    return out


def identify(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``(doc_id, lang_pred, score, spans)`` for every row of ``documents(doc_id, text)``.

    ``score`` is the share of words in the text's language; ``spans`` lists the stretches of words of one
    language in order, as their language and number of words.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, DECODE_BYTES):
            n = batch.num_rows
            found, share, spans = [UNKNOWN] * n, np.zeros(n), [[] for _ in range(n)]
            scores, text = word_scores(batch, model)
            if len(text):
                path = decode(scores, text, n, penalty)
                k = len(model.languages)
                votes = np.bincount(text * k + path, minlength=n * k).reshape(n, k)
                total = votes.sum(axis=1)
                for i in np.flatnonzero(total).tolist():
                    found[i] = model.languages[votes[i].argmax()]
                share = votes.max(axis=1) / np.maximum(1, total)
                cut = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
                for a, size in zip(cut.tolist(), np.diff(np.append(cut, len(path))).tolist()):
                    spans[text[a]].append({"lang": model.languages[path[a]], "n_words": size})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found), pa.array(share),
                 pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("n_words", pa.int64())])))],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, n_words: long>>"
    )
