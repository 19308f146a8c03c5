"""Mixes sources of text to target weights, in fixed-length blocks drawn for each output shard.

The words of a source are laid end to end and cut into blocks of fixed length. A source's target gives the
number of its blocks in the mix. For each output shard, the counts of the sources are drawn from a
multinomial over what every source still has to give, so shards vary as random draws do while the totals
meet the targets. The shard's slots of a source are numbered on from the previous shard's, and a pseudorandom
permutation of the source's block numbers maps each slot to a block: within one pass over the numbers no
block comes twice. Slots and blocks are joined by source and block number, which spreads any source evenly.

Targets: sources are ordered by code point, null last, and weigh 5, 2, 1 in turn. They share 150% of all
words; a source stops at twice its own size, and what it cannot take goes to the others by weight.

Defined results: null and empty texts have size 0 and give nothing; each row is laid out by itself, so
repeated rows are repeated text; the same input gives the same mix on every run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.llm.store import stored

BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 17
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2.0

#: Documents whose running word count one task adds up.
CHUNK_DOCS = 10_000

SPACE = r"[\x20\x09-\x0D]+"


def source_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS) -> list[float]:
    """Words to take from each source, in order: shares by weight, none above ``MOST_REPEATS`` times its size."""
    caps = [MOST_REPEATS * n for n in sizes]
    targets = [0.0] * len(sizes)
    left, open_sources = SHARE * sum(sizes), set(range(len(sizes)))
    while open_sources:
        unit = left / sum(weights[i % len(weights)] for i in open_sources)
        full = {i for i in open_sources if weights[i % len(weights)] * unit > caps[i]}
        for i in full or open_sources:
            targets[i] = caps[i] if full else weights[i % len(weights)] * unit
        left -= sum(caps[i] for i in full)
        open_sources = open_sources - full if full else set()
    return targets


def draw_shards(quotas: list[int], seed: int = 7) -> list[tuple[int, list[int], list[int]]]:
    """``(shard, first slots, counts)`` of every source: multinomial draws that end at the quotas exactly."""
    rng = np.random.default_rng(seed)
    left, done, shards = np.array(quotas, dtype=np.int64), np.zeros(len(quotas), dtype=np.int64), []
    while left.sum():
        size = min(SHARD_BLOCKS, int(left.sum()))
        counts = np.minimum(rng.multinomial(size, left / left.sum()), left)
        while short := size - int(counts.sum()):
            room = left - counts
            counts += np.minimum(rng.multinomial(short, room / room.sum()), room)
        shards.append((len(shards), done.tolist(), counts.tolist()))
        left, done = left - counts, done + counts
    return shards


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(n)`` sends ``numbers``; nothing of size n is kept.

    Four Feistel rounds permute the next even power of two; numbers that land outside go round again.
    """
    half = max(1, (max(2, n) - 1).bit_length() + 1 >> 1)
    low = np.uint64((1 << half) - 1)
    x, todo = numbers.astype(np.uint64), np.ones(len(numbers), dtype=bool)
    while todo.any():
        a, b = x[todo] >> np.uint64(half), x[todo] & low
        with np.errstate(over="ignore"):
            for i in range(4):
                f = (b + np.uint64(seed * 4 + i + 1)) * np.uint64(0x9E3779B97F4A7C15)
                a, b = b, a ^ ((f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)) & low
        x[todo] = a << np.uint64(half) | b
        todo = x >= n
    return x.astype(np.int64)


def lay_out(documents: DataFrame) -> DataFrame:
    """``documents`` with ``size`` and ``start``: its words, and those before it in its source's layout."""
    pieces = F.split("text", SPACE, -1)
    ends = (pieces[0] == "").cast("long") + (F.element_at(pieces, -1) == "").cast("long")
    size = F.coalesce(F.greatest(F.size(pieces) - ends, F.lit(0).cast("long")), F.lit(0).cast("long"))
    sized = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    chunks = max(1, math.ceil(sized.count() / CHUNK_DOCS))
    sized = sized.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit("layout")), F.lit(chunks)))
    totals = sized.groupBy("source", "chunk").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "chunk").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    local = sized.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = local["source"].eqNullSafe(totals["source"]) & (local["chunk"] == totals["chunk"])
    return local.join(totals, same).select(
        "doc_id", local["source"], "size", (F.col("base") + F.col("start")).alias("start")
    )


def _slots(blocks: list[int]):
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for s, (first, count) in enumerate(zip(row["firsts"], row["counts"])):
                    slot = np.arange(first, first + count)
                    block = np.zeros(count, dtype=np.int64)
                    for epoch in np.unique(slot // max(1, blocks[s])).tolist():
                        own = slot // blocks[s] == epoch
                        block[own] = permuted(slot[own] % blocks[s], blocks[s], s * 1000 + epoch)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(count, v)) for v in (row["shard"], s)] + [pa.array(slot), pa.array(block)],
                        names=["shard", "source_no", "slot", "block"],
                    )

    return slots


def mix_sources(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(placed, pieces, slots)`` of the mix of ``documents(doc_id, source, text)``.

    ``placed``: each document with its ``source_no``, ``size``, ``start``, ``source_size`` and ``target``.
    ``pieces``: the part ``words`` of each document (by its ``source_no`` and ``start``) in each ``block``.
    ``slots``: for each ``shard`` and ``slot`` of the output, the ``source_no`` and ``block`` that fill it.
    """
    spark = documents.sparkSession
    placed = stored(lay_out(documents), "layout")
    sources = sorted(
        ((r.source, int(r.n)) for r in placed.groupBy("source").agg(F.sum("size").alias("n")).collect()),
        key=lambda s: (s[0] is None, s[0] or ""),
    )
    targets = source_targets([n for _, n in sources])
    blocks = [math.ceil(n / BLOCK_WORDS) for _, n in sources]
    quotas = [min(2 * b, round(t * b / n)) if n else 0 for (_, n), t, b in zip(sources, targets, blocks)]
    table = spark.createDataFrame(
        [(i, s, n, t) for i, ((s, n), t) in enumerate(zip(sources, targets))],
        "source_no int, name string, source_size long, target double",
    )
    placed = placed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    first = F.floor(F.col("start") / BLOCK_WORDS)
    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    pieces = (
        placed.where("size > 0")
        .select("source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
        .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
                    - F.greatest("start", F.col("block") * BLOCK_WORDS))
        .drop("size")
    )
    shards = draw_shards(quotas)
    plan = spark.createDataFrame(shards, "shard long, firsts array<long>, counts array<long>")
    slots = plan.repartition(max(1, len(shards)), "shard").mapInArrow(
        _slots(blocks), "shard long, source_no long, slot long, block long"
    )
    return placed, pieces, slots


def words_taken(documents: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many of each document's words the mix takes."""
    placed, pieces, slots = mix_sources(documents)
    uses = slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))
    taken = (
        pieces.join(uses.hint("merge"), ["source_no", "block"])
        .groupBy("source_no", "start")
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
        .withColumn("filled", F.lit(True))
    )
    return (
        placed.withColumn("filled", F.col("size") > 0)
        .join(taken.hint("merge"), ["source_no", "start", "filled"], "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_text(documents: DataFrame) -> DataFrame:
    """``(shard, slot, source_no, text)``: the blocks of the mix with their words, for writing shard by shard.

    ``documents`` must have one row per ``doc_id``.
    """
    placed, pieces, slots = mix_sources(documents)
    words = F.filter(F.split("text", SPACE), lambda w: w != "")
    offset = F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("start")).cast("int")
    parts = (
        documents.select("doc_id", "text")
        .join(placed.where("size > 0").select("doc_id", "source_no", "start"), "doc_id")
        .join(pieces, ["source_no", "start"])
        .select("source_no", "block", "start", F.slice(words, offset + 1, F.col("words").cast("int")).alias("words"))
        .groupBy("source_no", "block")
        .agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("parts"))
    )
    text = F.array_join(F.flatten("parts.words"), " ")
    return slots.join(parts, ["source_no", "block"]).select("shard", "slot", "source_no", text.alias("text"))
