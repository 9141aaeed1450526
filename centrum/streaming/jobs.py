"""Streaming jobs: word counts, corpus summary, ratings, feed ingest, clusters.

Every job takes a streaming DataFrame (see ``read_table_stream``), a target
folder for its tables and a checkpoint folder, and returns the started
query.  ``trigger_once`` processes what is available and stops; otherwise
the query keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from centrum.operators import feed as FD
from centrum.operators import kmeans as KM
from centrum.operators import points as P
from centrum.operators import ratings as R
from centrum.operators import sampling as S
from centrum.operators import silhouette as SH
from centrum.operators import words as W
from centrum.plans import incremental as INC
from centrum.sources.sinks import SnapshotTable, write_table
from centrum.sources.sums import BatchTotals

COMPACT_EVERY = 50

WORD_MARKS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("_lines", T.LongType()),
    T.StructField("_docs", T.LongType()),
])

USER_PRODUCT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("sum_rating", T.DoubleType()),
])

CENTERS = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("weight", T.DoubleType()),
])


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger_once: bool) -> StreamingQuery:
    def handle_once_read(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle_once_read).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def compact_now_and_then(batch_id: int, *stores: BatchTotals) -> None:
    """Fold the batches' partial tables into one after every ``COMPACT_EVERY`` batches."""
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        for store in stores:
            store.compact()


def batch_key(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


# Text ----------------------------------------------------------------------


def word_count_stream(stream: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep ``target`` (word, n) equal to the word counts of all posts seen so far."""
    spark = stream.sparkSession
    store = INC.word_totals(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        INC.merge_word_counts(store, [key], lambda _keys: batch.withColumn("batch", F.lit(key)))
        compact_now_and_then(batch_id, store)

    return _start(stream.select("body"), handle, checkpoint, trigger_once)


def word_marks(spark: SparkSession, target: str) -> BatchTotals:
    return BatchTotals(spark, f"{target}/marks", WORD_MARKS, ["word"], {"_lines": "sum", "_docs": "sum"})


def corpus_summary_stream(stream: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep per-word line/document marks of all posts seen; the summary derives from them."""
    spark = stream.sparkSession
    marks = word_marks(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks.commit(batch_key(batch_id), W.corpus_word_marks(batch))
        compact_now_and_then(batch_id, marks)
        # Also after a repeated batch: the first run may have stopped before this.
        write_table(W.summary_from_marks(marks.totals()), f"{target}/summary")

    return _start(stream.select("body"), handle, checkpoint, trigger_once)


def read_corpus_summary(spark, target: str) -> DataFrame:
    return W.summary_from_marks(word_marks(spark, target).totals())


# Ratings -------------------------------------------------------------------


def top_products_stream(
    stream: DataFrame, target: str, checkpoint: str, n: int = 10, trigger_once: bool = True
) -> StreamingQuery:
    """Keep the top ``n`` products over all usable ratings seen so far.

    A new rating re-centres all of its user's ratings, so the state is the
    highest rating per (user, product) and per-user (count, sum); the top
    table is recomputed from them after every batch.
    """
    if n < 1:
        raise ValueError(f"n must be positive, got {n}")
    spark = stream.sparkSession
    pairs, users = INC.pair_maxima(spark, f"{target}/pairs"), INC.user_totals(spark, f"{target}/users")
    top = SnapshotTable(spark, f"{target}/top", INC.TOP_PRODUCTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        INC.refresh_top_products(pairs, users, top, [key], lambda _keys: batch.withColumn("batch", F.lit(key)), n)
        compact_now_and_then(batch_id, pairs, users)

    usable = R.usable_ratings(stream).select("product_id", "user_id", "rating")
    return _start(usable, handle, checkpoint, trigger_once)


def user_product_totals(spark: SparkSession, target: str) -> BatchTotals:
    return BatchTotals(spark, target, USER_PRODUCT, ["user_id", "product_id"], {"n_ratings": "sum", "sum_rating": "sum"})


def user_means_stream(stream: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep per (user, product) counts and sums; per-user means and products derive from them."""
    spark = stream.sparkSession
    store = user_product_totals(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.commit(batch_key(batch_id), batch.select("user_id", "product_id", F.lit(1).alias("n_ratings"), F.col("rating").alias("sum_rating")))
        compact_now_and_then(batch_id, store)

    usable = R.usable_ratings(stream).select("product_id", "user_id", "rating")
    return _start(usable, handle, checkpoint, trigger_once)


def read_user_means(spark, target: str) -> DataFrame:
    pairs = user_product_totals(spark, target).totals()
    per_user = pairs.groupBy("user_id").agg(
        F.sum("n_ratings").cast("long").alias("n_ratings"),
        F.sum("sum_rating").alias("_sum"),
        F.count(F.lit(1)).alias("n_products"),
    )
    return per_user.select("user_id", "n_ratings", (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"), "n_products")


# Rating feed ---------------------------------------------------------------


def feed_ingest_stream(stream: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append valid feed lines to ``<target>/ratings`` and rejects to ``<target>/rejects``.

    Each batch is written under its batch id with overwrite, so a batch
    replayed after a restart replaces its own rows and no line_id is written
    twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["line_id"])
        valid, rejected = FD.split_feed(lines)
        write_table(valid, f"{target}/ratings/batch={batch_id}")
        write_table(rejected, f"{target}/rejects/batch={batch_id}")

    return _start(stream, handle, checkpoint, trigger_once)


# Clusters ------------------------------------------------------------------


def nearest_center_stream(
    stream: DataFrame, centers: Sequence[Sequence[float]], target: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Append nearest-centre assignments of valid vectors; quarantine invalid rows."""
    dim = len(centers[0])

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = P.valid_vectors(batch, "event_id", "features", dim)
        assigned = KM.assign_nearest(valid, centers, dim).select("event_id", "cluster", "sq_dist")
        write_table(assigned, f"{target}/assignments/batch={batch_id}")
        write_table(P.invalid_vectors(batch, "event_id", "features", dim), f"{target}/invalid/batch={batch_id}")

    return _start(stream, handle, checkpoint, trigger_once)


def cluster_statistics_stream(stream: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running per-zone count, centroid and spread with Structured Streaming state.

    Count, mean and population variance are mergeable aggregation buffers, so
    the state is k rows whatever the stream length; late rows still count as
    no watermark drops them.
    """
    pts = P.pickup_points(stream)
    stats = pts.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("lat").alias("_mlat"),
        F.avg("lon").alias("_mlon"),
        F.var_pop("lat").alias("_vlat"),
        F.var_pop("lon").alias("_vlon"),
    )
    table = stats.select(
        "cluster",
        "n",
        F.array("_mlat", "_mlon").alias("centroid"),
        (F.col("n") * (F.col("_vlat") + F.col("_vlon"))).alias("sse"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{target}/v={batch_id}")

    writer = table.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def cluster_sizes_stream(stream: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running point counts per zone with Structured Streaming state (late rows count)."""
    sizes = S.cluster_sizes(P.pickup_points(stream))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{target}/v={batch_id}")

    writer = sizes.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_version(spark, target: str) -> DataFrame:
    """The table written by the last batch of a complete-mode job."""
    versions = spark.read.parquet(target)
    last = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == last).drop("v")


def silhouette_approx_stream(
    stream: DataFrame, target: str, checkpoint: str, t: float = 100, seed: int = 42, trigger_once: bool = True
) -> StreamingQuery:
    """Keep the sample-based silhouette of all valid pickups seen so far.

    The sample depends on the cluster sizes, which change with every batch,
    so valid points are appended to ``<target>/points`` (per batch id) and
    the score is recomputed over them after each batch.
    """
    if not t > 0:
        raise ValueError(f"t must be positive, got {t}")
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(P.pickup_points(batch).select("pickup_id", "cluster", "features"), f"{target}/points/batch={batch_id}")
        seen = spark.read.parquet(f"{target}/points").drop("batch")
        design = S.design_sample(seen, t, seed)
        write_table(SH.silhouette_approx(seen, design, 2, "pickup_id"), f"{target}/score")

    return _start(stream, handle, checkpoint, trigger_once)


def kmeans_stream(
    stream: DataFrame,
    k: int,
    target: str,
    checkpoint: str,
    dim: int = P.MEASUREMENT_DIM,
    decay: float = 1.0,
    initial: Sequence[Sequence[float]] | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Online k-means: every batch moves each centre toward the mean of its new points.

    With weight w and decay a, a centre c that receives n points of mean m
    becomes (a w c + n m) / (a w + n) with weight a w + n; a = 1 gives the
    running mean of all points ever assigned to it.  Without ``initial``
    centres, the k lowest-id valid points start the model, as soon as that many
    have arrived; until then points wait in ``<target>-waiting``.
    """
    if k < 1 or not 0 < decay <= 1:
        raise ValueError("k must be positive and decay in (0, 1]")
    spark = stream.sparkSession
    model = SnapshotTable(spark, target, CENTERS)

    def waiting(valid: DataFrame, batch_id: int) -> DataFrame:
        """All valid points up to this batch."""
        write_table(valid.select("event_id", "features"), f"{target}-waiting/batch={batch_id}")
        return spark.read.parquet(f"{target}-waiting").drop("batch")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = P.valid_vectors(batch, "event_id", "features", dim)

        def combine(current: DataFrame, _keys: list[str]) -> DataFrame:
            points = valid
            rows = current.orderBy("cluster").collect()
            if rows:
                centers = [list(r["center"]) for r in rows]
                weights = [float(r["weight"]) for r in rows]
            else:
                points = waiting(valid, batch_id) if initial is None else valid
                start = initial or P.lowest_id_points(points, "event_id", k)
                if len(start) < k:
                    return current
                centers = [list(map(float, c)) for c in start]
                weights = [0.0] * len(centers)
            assigned = KM.assign_nearest(points, centers, dim)
            means = [F.avg(F.get(F.col("features"), j)).alias(f"_m{j}") for j in range(dim)]
            stats = {int(r["cluster"]): r for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *means).collect()}
            out = []
            for i, (c, w) in enumerate(zip(centers, weights)):
                kept = decay * w
                if i in stats:
                    n = float(stats[i]["n"])
                    c = [(kept * c[j] + n * stats[i][f"_m{j}"]) / (kept + n) for j in range(dim)]
                    kept += n
                out.append((i, c, kept))
            return spark.createDataFrame(out, CENTERS)

        model.merge(batch_key(batch_id), combine)

    return _start(stream, handle, checkpoint, trigger_once)
