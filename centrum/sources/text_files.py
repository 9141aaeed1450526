"""Readers for headerless, unquoted text inputs, one record per line.

Lines end in LF, CR LF or a lone CR; compressed files (such as gzip) are
decompressed by the text source.  A field that is not a number fails the job,
whether or not the session casts in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.numbers import required_integer, required_number


def read_lines(spark: SparkSession, path: str, num_partitions: int | None = None) -> DataFrame:
    """One row per line of the text files under ``path``: text.

    ``num_partitions`` spreads the lines evenly over that many partitions.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "text")
    )
    if num_partitions is not None:
        if num_partitions < 1:
            raise ValueError(f"num_partitions must be positive, got {num_partitions}")
        lines = lines.repartition(num_partitions)
    return lines


def read_labeled_points(spark: SparkSession, path: str, sep: str = ",", num_partitions: int | None = None) -> DataFrame:
    """Lines ``x1<sep>...<sep>xd<sep>label`` as features ARRAY<DOUBLE>, cluster INT.

    Every field but the last is a coordinate and the last is the label; no
    extra trailing value is kept.  A line with fewer than two fields, or a
    field that is not a number, fails the job.
    """
    fields = F.split(F.col("text"), _literal_regex(sep), -1)
    n = F.size(fields)
    checked = F.when(
        n < 2, F.raise_error(F.concat(F.lit("malformed point line: "), F.col("text")))
    ).otherwise(fields)
    rows = read_lines(spark, path, num_partitions).select(checked.alias("_f"))
    return rows.select(
        F.transform(F.slice("_f", 1, F.size("_f") - 1), required_number).alias("features"),
        required_integer(F.element_at("_f", -1)).alias("cluster"),
    )


def read_points(
    spark: SparkSession, path: str, sep: str = " ", drop_last: bool = False, num_partitions: int | None = None
) -> DataFrame:
    """Lines of ``sep``-separated numbers as features ARRAY<DOUBLE>.

    Trailing separators are removed first.  With ``drop_last`` the last token
    of every line is discarded.
    """
    tokens = _tokens(sep)
    if drop_last:
        tokens = F.slice(tokens, 1, F.size(tokens) - 1)
    return read_lines(spark, path, num_partitions).select(F.transform(tokens, required_number).alias("features"))


def read_points_with_id(spark: SparkSession, path: str, sep: str = " ", num_partitions: int | None = None) -> DataFrame:
    """Lines of ``sep``-separated numbers whose last token is the point's id: id BIGINT, features ARRAY<DOUBLE>."""
    tokens = _tokens(sep)
    return read_lines(spark, path, num_partitions).select(
        required_integer(F.element_at(tokens, -1), "bigint").alias("id"),
        F.transform(F.slice(tokens, 1, F.size(tokens) - 1), required_number).alias("features"),
    )


def _tokens(sep: str) -> Column:
    """The fields of a line without its trailing separators."""
    return F.split(F.regexp_replace(F.col("text"), _literal_regex(sep) + r"+\z", ""), _literal_regex(sep), -1)


def _literal_regex(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    return "\\" + sep if not sep.isalnum() else sep
