"""Named jobs over a table folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm import language, quality
from lodestone.llm.decontamination import find_contamination
from lodestone.llm.importance import resample
from lodestone.llm.license_scan import scan_licenses
from lodestone.llm.mixture import words_taken
from lodestone.llm.near_duplicates import near_duplicate_components
from lodestone.llm.neighbours import nearest_neighbours
from lodestone.llm.ranked_search import rank_documents
from lodestone.llm.repeated_passages import remove_repeated_passages
from lodestone.llm.secret_scan import BASE_RULES, describe, find_secrets
from lodestone.llm.web_archive import archive_round_trip
from lodestone.sources.tables import read_table

#: Share of the quality score from which a document counts as good.
GOOD = 0.3


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count, near-duplicate component, and whether it is the one to keep."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words that earlier documents repeat, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with counts, places and a digest of the secrets in it."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(rule.kind) for rule in BASE_RULES),
        F.sha2(describe(base), 256).alias("base_sha256"),
        describe(F.col("secrets")).alias("spans"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its predicted language; a third of the documents is held out of the training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = quality.fold(F.col("doc_id"), 3) == 1
    model = language.train(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector id."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licenses it names."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score; a fifth of the documents is held out of the training."""
    documents = read_table(spark, tables_dir, "documents")
    scored = quality.score_quality(documents.select("doc_id", "text"), quality_weights(spark, tables_dir))
    return scored.select(
        "doc_id",
        (quality.fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def quality_weights(spark: SparkSession, tables_dir: str):
    """Weights of the quality classifier, fitted on the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(quality.fold(F.col("doc_id"), 5) != 0)
    return quality.train(
        read_table(spark, tables_dir, "documents"),
        labels.select("doc_id", F.col("quality").cast("double").alias("label")),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as its archive record, written to packages and read back."""
    return archive_round_trip(read_table(spark, tables_dir, "pages")).drop("payload", "url")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return words_taken(read_table(spark, tables_dir, "documents"))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark's words, and its rank in a draw that favours likeness."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
