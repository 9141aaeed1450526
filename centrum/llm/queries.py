"""The corpus operators applied to the stored tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centrum.llm import codes, decontamination, language, lines, minhash, nearest, packing, quality, repeats, sharding, simhash


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good enough to train on."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding."""
    return nearest.top_k(table(spark, folder, "embeddings"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is passages found elsewhere, and what is left without them."""
    return repeats.passage_report(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language.document_languages(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of nearly equal bytes."""
    return sharding.even_shards(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batch of every token sequence of the corpus."""
    return packing.pack(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document repeat earlier runs of lines, and what is left without them."""
    return lines.line_report(table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all embeddings and how far they are off."""
    return codes.compression_report(table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of documents with nearly the same word shingles."""
    return minhash.near_duplicate_sets(table(spark, folder, "documents"))
