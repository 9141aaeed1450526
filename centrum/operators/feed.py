"""Parsing of raw rating feed lines ``product,user,rating[,more...]``.

A line is cut at every comma, empty fields included.  It is valid when it has
at least three fields and its third field, stripped of leading and trailing
characters at or below U+0020, is a finite decimal number.  The first two
fields are kept verbatim; fields after the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.numbers import finite_decimal

FEED_KEYS = ("line_id", "file_name", "line_no")


def classify_feed_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Every line with product_id, user_id, rating and reason (null when valid)."""
    fields = F.split(F.col(line), ",", -1)
    n_fields = F.size(fields)
    rating = finite_decimal(F.try_element_at(fields, F.lit(3)))
    reason = F.when(n_fields < 3, F.lit("too_few_fields")).when(rating.isNull(), F.lit("bad_rating"))
    return df.select(
        "*",
        F.try_element_at(fields, F.lit(1)).alias("product_id"),
        F.try_element_at(fields, F.lit(2)).alias("user_id"),
        rating.alias("rating"),
        reason.alias("reason"),
    )


def valid_feed_ratings(df: DataFrame, line: str = "line") -> DataFrame:
    """Typed rows of the valid lines: line_id, file_name, line_no, product_id, user_id, rating."""
    return (
        classify_feed_lines(df, line)
        .where(F.col("reason").isNull())
        .select(*FEED_KEYS, "product_id", "user_id", "rating")
    )


def rejected_feed_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Invalid lines: line_id, file_name, line_no, line verbatim, reason."""
    return (
        classify_feed_lines(df, line)
        .where(F.col("reason").isNotNull())
        .select(*FEED_KEYS, line, "reason")
    )


def split_feed(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, rejected lines) from one classification."""
    return valid_feed_ratings(df, line), rejected_feed_lines(df, line)
