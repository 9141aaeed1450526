"""Incremental jobs: merge daily batches of new rows into stored tables.

A batch is the rows of one UTC calendar date (of ``posted_at`` for posts, of
``loaded_at`` for ratings).  Word counts, per-user sums and per-pair highest ratings
are ``BatchTotals``: each day adds a table of its own partial aggregates, so a merge
writes as much as the day holds and not as much as all days before it; days that wait
together are summed in one job.  Merging a day
a second time changes nothing, and a stopped run is simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.operators import ratings as R
from centrum.operators import words as W
from centrum.operators.daily_top import BEST, best_after_each
from centrum.session import work_path
from centrum.sources.sinks import SnapshotTable, replace_and_read
from centrum.sources.sums import BatchTotals
from centrum.sources.tables import read_named

WORD_COUNTS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
])

USER_SUMS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("sum_rating", T.DoubleType()),
])

PAIR_MAX = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("max_rating", T.DoubleType()),
])

TOP_PRODUCTS = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("max_norm_rating", T.DoubleType()),
])


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


def batch_dates(df: DataFrame, ts: str) -> list[str]:
    """The UTC dates present in timestamp column ``ts`` (one row per day reaches the driver)."""
    rows = df.select(utc_date(ts).cast("string").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def rows_of_days(df: DataFrame, ts: str, days: Sequence[str]) -> DataFrame:
    """Rows whose ``ts`` falls on one of the UTC ``days``, with the day as ``batch``.

    The range from the first day to the last is a filter that the scan can push down.
    """
    first, last = (dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc) for day in (min(days), max(days)))
    between = (F.col(ts) >= F.lit(first)) & (F.col(ts) < F.lit(last + dt.timedelta(days=1)))
    return df.where(between).withColumn("batch", utc_date(ts).cast("string")).where(F.col("batch").isin(list(days)))


def chunks(days: Sequence[str], size: int) -> list[list[str]]:
    return [list(days[i:i + size]) for i in range(0, len(days), size)]


# Word counts ---------------------------------------------------------------


#: The rows of the given batches, with the column ``batch``.
RowsFor = Callable[[list[str]], DataFrame]


def days_of(df: DataFrame, ts: str) -> RowsFor:
    """The rows of a list of days."""
    return lambda pending: rows_of_days(df, ts, pending)


def add_batches(store: BatchTotals, keys: Sequence[str], rows_for: RowsFor, summarise: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Add the summaries of the batches not in ``store`` yet, all in one job; returns their keys."""
    return store.commit_each(keys, lambda new: summarise(rows_for(new)))


def word_totals(spark: SparkSession, root: str) -> BatchTotals:
    return BatchTotals(spark, root, WORD_COUNTS, ["word"], {"n": "sum"})


def merge_word_counts(store: BatchTotals, keys: Sequence[str], rows_for: RowsFor) -> list[str]:
    """Merge the word counts of the batches' posts into the stored word counts."""
    return add_batches(store, keys, rows_for, lambda posts: W.words(posts, keep=("batch",)).withColumn("n", F.lit(1)))


def incremental_word_count_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge every day of posts into a stored word count table; return the final table."""
    posts = read_named(spark, folder, "posts")
    store = word_totals(spark, target or work_path(spark, "word_counts"))
    merge_word_counts(store, batch_dates(posts, "posted_at"), days_of(posts, "posted_at"))
    return store.totals()


# Per-user means ------------------------------------------------------------


def user_amounts(rows: DataFrame) -> DataFrame:
    """What each usable rating adds to its user's count and sum."""
    return R.usable_ratings(rows).select("batch", "user_id", F.lit(1).alias("n_ratings"), F.col("rating").alias("sum_rating"))


def user_totals(spark: SparkSession, root: str) -> BatchTotals:
    return BatchTotals(spark, root, USER_SUMS, ["user_id"], {"n_ratings": "sum", "sum_rating": "sum"})


def merge_user_sums(store: BatchTotals, keys: Sequence[str], rows_for: RowsFor) -> list[str]:
    """Upsert per-user counts and rating sums of the batches' ratings."""
    return add_batches(store, keys, rows_for, user_amounts)


def user_means_view(sums: DataFrame) -> DataFrame:
    return sums.select("user_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"))


def incremental_user_means_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert every day of ratings into a stored per-user table; return user_id, n_ratings, mean_rating."""
    ratings = read_named(spark, folder, "ratings")
    store = user_totals(spark, target or work_path(spark, "user_means"))
    merge_user_sums(store, batch_dates(ratings, "loaded_at"), days_of(ratings, "loaded_at"))
    return user_means_view(store.totals())


# Top products --------------------------------------------------------------


def pair_maxima(spark: SparkSession, root: str) -> BatchTotals:
    return BatchTotals(spark, root, PAIR_MAX, ["user_id", "product_id"], {"max_rating": "max"})


def merge_pair_max(store: BatchTotals, keys: Sequence[str], rows_for: RowsFor) -> list[str]:
    """Merge the highest rating per (user, product) of the batches' ratings."""
    return add_batches(store, keys, rows_for, lambda rows: R.usable_ratings(rows).withColumnRenamed("rating", "max_rating"))


def top_after_each(pairs: BatchTotals, users: BatchTotals, keys: Sequence[str], n: int) -> DataFrame:
    """The top ``n`` products after each of the new batches ``keys``, numbered by ``step`` from 1.

    A product's score, the maximum over its rows of rating minus the user's mean,
    equals the maximum over its (user, product) pairs of the pair's highest rating
    minus the user's mean.  A user's mean changes only with batches that hold
    ratings of theirs, so each has a short list of means; every task keeps the best products per
    step, and only those are compared between tasks.  The means are written first, so
    that the join can split a user with very many pairs.
    """
    so_far = Window.partitionBy("user_id").orderBy("step")
    mean = F.sum("sum_rating").over(so_far) / F.sum("n_ratings").over(so_far)
    means = (
        users.partials(keys).repartition("user_id")
        .groupBy("user_id", "step").agg(F.sum("sum_rating").alias("sum_rating"), F.sum("n_ratings").alias("n_ratings"))
        .select("user_id", F.struct("step", mean.alias("mean")).alias("mean"))
        .groupBy("user_id").agg(F.sort_array(F.collect_list("mean")).alias("means"))
    )
    means = replace_and_read(users.spark, means, work_path(users.spark, "user_means"))
    scored = pairs.partials(keys).join(means, "user_id").select("product_id", "max_rating", "step", "means")
    best = scored.mapInArrow(best_after_each(len(keys), n), BEST).groupBy("step", "product_id").agg(F.max("max_norm_rating").alias("max_norm_rating"))
    rank = F.row_number().over(Window.partitionBy("step").orderBy(F.desc("max_norm_rating"), "product_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= n)


def refresh_top_products(
    pairs: BatchTotals, users: BatchTotals, top: SnapshotTable, keys: Sequence[str], rows_for: RowsFor, n: int
) -> None:
    """Merge the pending batches into the state tables and replace the stored top-n table after each."""
    merge_pair_max(pairs, keys, rows_for)
    merge_user_sums(users, keys, rows_for)
    top.replace_each(keys, lambda new: top_after_each(pairs, users, new, n))


def incremental_top_products(
    spark: SparkSession, folder: str, n: int = 10, target: str | None = None, days_per_job: int = 100
) -> DataFrame:
    """Merge every day of ratings and replace the stored top-n products after each; return the final table.

    Days that wait together are merged by the same jobs, at most ``days_per_job`` at a
    time; each still gets its own version of the top-n table.
    """
    if n < 1:
        raise ValueError(f"n must be positive, got {n}")
    target = target or work_path(spark, "top_products_state")
    ratings = read_named(spark, folder, "ratings")
    pairs, users = pair_maxima(spark, f"{target}/pairs"), user_totals(spark, f"{target}/users")
    top = SnapshotTable(spark, f"{target}/top", TOP_PRODUCTS)
    for run in chunks(batch_dates(ratings, "loaded_at"), days_per_job):
        refresh_top_products(pairs, users, top, run, days_of(ratings, "loaded_at"), n)
    return top.read()
