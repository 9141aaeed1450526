"""From raw documents to training batches in five stages.

Documents in no known language go; repeated runs of lines are cut down to
their first copy; one document of each near-duplicate group stays; documents that hold
benchmark items go; the rest is packed into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm import decontamination, language, lines, packing, simhash
from centrum.llm.storage import stored
from centrum.session import work_path


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones are in, each with its language."""
    return language.in_known_languages(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with later copies of line runs removed; those of which nothing is left go."""
    cut = lines.drop_repeated_lines(docs, min_words=5).where(F.expr("n_removed = 0") | F.col("text").rlike(r"\S"))
    return cut.selectExpr(*["cast(char_length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id from every near-duplicate group."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaked = decontamination.leaked_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(stored(leaked, "leaked"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The batch and place of every token sequence of the documents."""
    return packing.pack(docs)


STAGES = [
    ("language", with_language),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "pipeline", name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
