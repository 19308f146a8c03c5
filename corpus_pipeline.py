"""Corpus preparation: from raw documents to the mix of sources that a language model is trained on.

Each stage takes ``(spark, documents, tables_dir)`` and returns the documents it keeps, with the columns of
``documents``; the last returns how much of each document the mix takes. ``run`` writes every stage's result
as Parquet in the session's shared folder and hands it to the next, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.decontamination import find_contamination
from lodestone.llm.mixture import words_taken
from lodestone.llm.near_duplicates import near_duplicate_components
from lodestone.llm.quality import score_quality
from lodestone.llm.queries import GOOD, quality_weights
from lodestone.llm.secret_scan import find_secrets, redact
from lodestone.llm.store import stored
from lodestone.sources.tables import read_table


def packed(documents: DataFrame) -> DataFrame:
    """``(doc_id, text, _row)``: other columns wait in a struct, so that none is taken for an operator's result."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_row"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``packed`` took, in their order."""
    return rows.select(*(F.col(c if c in ("doc_id", "text") else f"_row.`{c}`").alias(c) for c in columns))


def keep_good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    scored = score_quality(packed(documents), quality_weights(spark, tables_dir))
    return unpacked(scored.where(F.col("score") >= GOOD), documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id.

    Documents without an id are not compared and all stay. Of rows with one id, those with the same text count once.
    """
    kept = near_duplicate_components(documents).where("kept").select("doc_id").distinct()
    named = documents.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(documents.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items, also those without an id: rows are told apart by id and text."""
    key = F.xxhash64("doc_id", "text")
    keyed = documents.select(key.alias("doc_id"), "text")
    leaks = find_contamination(keyed, read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("_key"))
    return documents.withColumn("_key", key).join(leaks.distinct().hint("merge"), "_key", "left_anti").drop("_key")


def redact_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces every secret by a mark; all documents stay."""
    clean = find_secrets(packed(documents)).withColumn("text", redact(F.col("text"), F.col("secrets")))
    n_chars = {"n_chars": F.char_length("text").cast("long")} if "n_chars" in documents.columns else {}
    return unpacked(clean, documents.columns).withColumns(n_chars)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return words_taken(documents)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, over the ``documents`` of ``tables_dir``."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
