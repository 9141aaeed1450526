"""User-mean centring of ratings and the top products by centred rating.

A rating row is usable when both its user and its rating are present.  Every
usable row counts, exact repeats and re-ratings of a (user, product) pair
included, and ids are compared as exact strings.

Plan shape: the per-user mean is a grouped aggregate (partial aggregation on
the map side, so one user holding a large share of the rows never sits in a
single task).  The means are written to a work table and joined back on the user
key: adaptive execution can split the partition of a user with very many rows
only if both sides of the join come straight from an exchange, and a small table
is broadcast instead.  The product maximum is again a partial aggregate, and the top T is a ``TakeOrderedAndProject`` with no global
sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.session import work_path
from centrum.sources.sinks import replace_and_read


def usable_ratings(df: DataFrame, user: str = "user_id", rating: str = "rating") -> DataFrame:
    """Rows whose user and rating are both non-null."""
    return df.where(F.col(user).isNotNull() & F.col(rating).isNotNull())


def invalid_ratings(df: DataFrame, user: str = "user_id", rating: str = "rating") -> DataFrame:
    """Rows that cannot be used, with the reason 'null_user' or 'null_rating'."""
    reason = F.when(F.col(user).isNull(), F.lit("null_user")).otherwise(F.lit("null_rating"))
    return df.where(F.col(user).isNull() | F.col(rating).isNull()).withColumn("reason", reason)


def current_ratings(df: DataFrame) -> DataFrame:
    """Each user's current rating of each product: product_id, user_id, rating, rated_at, loaded_at.

    Of a pair's usable rows the latest rated one counts, then the latest loaded, then
    the highest rating.  Repeated rows and row order change nothing, and neither does
    applying it again.
    """
    latest = F.max(F.struct("rated_at", "loaded_at", "rating")).alias("_row")
    return usable_ratings(df).groupBy("product_id", "user_id").agg(latest).select(
        "product_id", "user_id", "_row.rating", "_row.rated_at", "_row.loaded_at"
    )


def user_rating_means(
    df: DataFrame, user: str = "user_id", product: str = "product_id", rating: str = "rating"
) -> DataFrame:
    """Per user: n_ratings, mean_rating and n_products over usable rows."""
    return (
        usable_ratings(df, user, rating)
        .groupBy(user)
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg(rating).alias("mean_rating"),
            F.count_distinct(product).alias("n_products"),
        )
    )


def normalized_ratings(
    df: DataFrame,
    user: str = "user_id",
    rating: str = "rating",
    keep: tuple[str, ...] = ("product_id", "user_id", "rated_at"),
    partitions: int | None = None,
    derived: bool = False,
) -> DataFrame:
    """One row per usable row: the ``keep`` columns and ``norm_rating``.

    ``norm_rating`` is the rating minus the mean of all usable ratings of the
    same user, so a user's only rating becomes 0 and each user's values sum
    to 0.  ``partitions`` spreads the rows round-robin over that many
    partitions before the join; the means read the scan directly.  Rows are read
    twice, so those that take more than a scan should be marked as ``derived``: they
    are then written once and read from there.
    """
    rows = usable_ratings(df, user, rating)
    if derived:
        rows = replace_and_read(df.sparkSession, rows.select(*dict.fromkeys([*keep, user, rating])), work_path(df.sparkSession, "ratings"))
    path = work_path(df.sparkSession, "user_means")
    means = replace_and_read(df.sparkSession, rows.groupBy(user).agg(F.avg(rating).alias("_user_mean")), path)
    if partitions is not None:
        if partitions < 1:
            raise ValueError(f"partitions must be positive, got {partitions}")
        rows = rows.repartition(partitions)
    joined = rows.join(means, on=user, how="inner")
    norm = (F.col(rating) - F.col("_user_mean")).alias("norm_rating")
    return joined.select(*[F.col(c) for c in keep], norm)


def max_normalized_rating(
    df: DataFrame,
    product: str = "product_id",
    user: str = "user_id",
    rating: str = "rating",
    partitions: int | None = None,
    derived: bool = False,
) -> DataFrame:
    """Per product with a usable row: max_norm_rating and n_ratings."""
    norm = normalized_ratings(df, user=user, rating=rating, keep=(product,), partitions=partitions, derived=derived)
    return norm.groupBy(product).agg(
        F.max("norm_rating").alias("max_norm_rating"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def rank_top(df: DataFrame, n: int, order: list, columns: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column.

    The limit runs as ``TakeOrderedAndProject`` (a per-partition top n and one
    merge of n rows per partition); the rank window then sees n rows only.
    """
    if n < 1:
        raise ValueError(f"the number of rows to keep must be positive, got {n}")
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    return top.select(rank, *columns)


def top_products(
    df: DataFrame,
    n: int = 10,
    product: str = "product_id",
    user: str = "user_id",
    rating: str = "rating",
    partitions: int | None = None,
    derived: bool = False,
) -> DataFrame:
    """The ``n`` products with the highest max_norm_rating, ties by product id.

    Columns: rank, product, max_norm_rating.
    """
    scores = max_normalized_rating(df, product=product, user=user, rating=rating, partitions=partitions, derived=derived)
    order = [F.col("max_norm_rating").desc(), F.col(product).asc()]
    return rank_top(scores, n, order, [product, "max_norm_rating"])


def order_line_ratings(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines as ratings: product = part, user = customer, rating = quantity.

    Lines without a matching order are dropped by the inner join; the orders
    side is keyed by its unique order key.
    """
    lines = lineitem.select("l_orderkey", "l_partkey", "l_quantity")
    owners = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    return lines.join(owners, on="l_orderkey", how="inner").select(
        F.col("l_partkey").alias("product_id"),
        F.col("o_custkey").alias("user_id"),
        F.col("l_quantity").alias("rating"),
    ).where(F.col("product_id").isNotNull())
