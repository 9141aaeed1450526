"""Rating feed jobs: load raw feed lines, quarantine bad ones, rank products."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.operators import feed as FD
from centrum.operators import ratings as R
from centrum.session import work_path
from centrum.sources.sinks import LedgeredAppends, replace_and_read
from centrum.sources.tables import read_named
from centrum.sources.text_files import read_lines

FEED_RATINGS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])

FEED_REJECTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


CLASSIFIED = T.StructType(
    [f for f in FEED_REJECTS.fields if f.name != "reason"]
    + [f for f in FEED_RATINGS.fields if f.name in ("product_id", "user_id", "rating")]
    + [T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())]
)


class FeedStore(LedgeredAppends):
    """Loaded feed lines, valid and rejected, in one table partitioned by status."""

    def ratings(self) -> DataFrame:
        """The typed ratings of the valid lines."""
        rows = self.read("lines", CLASSIFIED).where(F.col("status") == "valid")
        return rows.select(*[f.name for f in FEED_RATINGS.fields])

    def rejects(self) -> DataFrame:
        """The quarantine: invalid lines with the reason."""
        rows = self.read("lines", CLASSIFIED).where(F.col("status") == "rejected")
        return rows.select(*[f.name for f in FEED_REJECTS.fields])


def load_feed(spark: SparkSession, lines: DataFrame, target: str) -> FeedStore:
    """Load the lines of files not loaded before into ``<target>/lines``.

    Every line is classified once and written with status 'valid' (typed
    rating columns) or 'rejected' (with the reason), partitioned by status so
    readers of either side scan only their part.  The loaded files are
    recorded after the lines are written, so a rerun or a restart loads no
    line twice.
    """
    store = FeedStore(spark, target)
    pending = store.pending(lines)
    classified = FD.classify_feed_lines(pending).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    )
    store.append("r" + uuid.uuid4().hex, {"lines": classified}, pending, partition_by=("status",))
    return store


def rating_feed_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed ratings of the valid feed lines, as loaded into the target table."""
    store = load_feed(spark, read_named(spark, folder, "rating_lines"), target or work_path(spark, "rating_feed"))
    return store.ratings()


def rating_feed_rejects(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The quarantine of invalid feed lines with the reason."""
    store = load_feed(spark, read_named(spark, folder, "rating_lines"), target or work_path(spark, "rating_feed"))
    return store.rejects()


def top_products_from_feed(
    spark: SparkSession, folder: str, n: int = 10, target: str | None = None
) -> DataFrame:
    """Top ``n`` products over the valid feed lines; invalid lines are quarantined."""
    if n < 1:
        raise ValueError(f"n must be positive, got {n}")
    target = target or work_path(spark, "feed_top_products")
    store = load_feed(spark, read_named(spark, folder, "rating_lines"), target)
    top = R.top_products(store.ratings(), n)
    return replace_and_read(spark, top, f"{target}/top_products")


def top_products_from_files(
    spark: SparkSession, path: str, n: int = 10, partitions: int | None = None, target: str | None = None
) -> DataFrame:
    """Top ``n`` products over the rating lines of the text files under ``path``.

    A byte-order mark before a line is ignored.  Invalid lines go to
    ``<target>/rejects`` with a reason, the result to ``<target>/top_products``.
    ``partitions``, if given, spreads the ratings over that many partitions.
    """
    if n < 1 or (partitions is not None and partitions < 1):
        raise ValueError(f"n and partitions must be positive, got {n} and {partitions}")
    target = target or work_path(spark, "file_top_products")
    lines = read_lines(spark, path).select(F.regexp_replace("text", "^\uFEFF", "").alias("line"))
    classified = FD.classify_feed_lines(lines)
    classified.where("reason is not null").select("line", "reason").write.parquet(f"{target}/rejects")
    ratings = classified.where("reason is null").select("product_id", "user_id", "rating")
    return replace_and_read(spark, R.top_products(ratings, n, partitions=partitions, derived=True), f"{target}/top_products")
