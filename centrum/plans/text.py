"""Text jobs over the posts table (and the shared documents table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators import words as W
from centrum.operators.keywords import keywords
from centrum.session import work_path
from centrum.sources.sinks import replace_and_read
from centrum.sources.tables import read_named


def posts_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "posts")


def documents_as_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The shared documents table in the posts layout (doc_id as post_id, text as body)."""
    docs = read_named(spark, folder, "documents")
    return docs.select(F.col("doc_id").alias("post_id"), F.col("text").alias("body"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence: post_id, line_no, position, word."""
    return W.tokens(posts_table(spark, folder), "post_id")


def document_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (post, word): occurrences within the post."""
    return W.term_counts(posts_table(spark, folder), "post_id")


def word_count_job(spark: SparkSession, folder: str, partitions: int | None = None, output: str | None = None) -> DataFrame:
    """Word counts of all posts, written as a table (replacing any earlier one)."""
    counts = W.word_count(posts_table(spark, folder), num_partitions=partitions)
    return replace_and_read(spark, counts, output or work_path(spark, "word_count"))


def word_count_salted(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Word counts summed per (salt, word) first, then per word."""
    return W.word_count(posts_table(spark, folder), strategy="salted", buckets=buckets, id_col="post_id")


def word_count_random_buckets(spark: SparkSession, folder: str, buckets: int = 16, seed: int = 42) -> DataFrame:
    """Word counts summed per (random bucket, word) first, then per word."""
    return W.word_count(posts_table(spark, folder), strategy="random_buckets", buckets=buckets, seed=seed)


def word_count_partition_local(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Word counts summed per (input partition, word) first, then per word."""
    return W.word_count(posts_table(spark, folder), strategy="partition_local", num_partitions=partitions)


def document_count(spark: SparkSession, folder: str) -> DataFrame:
    return W.document_count(posts_table(spark, folder))


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    return W.vocabulary_size(posts_table(spark, folder))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    return W.approx_vocabulary_size(posts_table(spark, folder))


def average_word_length(spark: SparkSession, folder: str) -> DataFrame:
    return W.average_word_length(posts_table(spark, folder))


def top_words(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return W.top_words(posts_table(spark, folder), n)


def corpus_summary_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The one-row corpus summary of the posts, written as a table."""
    summary = W.corpus_summary(posts_table(spark, folder))
    return replace_and_read(spark, summary, output or work_path(spark, "corpus_summary"))


def corpus_summary_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus summary of the shared documents table."""
    return W.corpus_summary(documents_as_posts(spark, folder))


def word_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the shared documents table."""
    return W.word_count(documents_as_posts(spark, folder))


def post_keywords_job(spark: SparkSession, folder: str, n: int = 5, min_posts: int = 2, output: str | None = None) -> DataFrame:
    """The words that set each post apart from the others, written as a table."""
    found = keywords(posts_table(spark, folder), n, min_posts)
    return replace_and_read(spark, found, output or work_path(spark, "post_keywords"))
