"""Streaming jobs run over a table folder until everything available is processed.

Each function streams ``<folder>/<table>.parquet``, checkpoints in a fresh
folder under the session's checkpoint root, waits for the available-now
trigger to finish and returns the job's result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators import points as P
from centrum.plans import incremental as INC
from centrum.plans import measurements as M
from centrum.session import work_path
from centrum.sources.sinks import SnapshotTable
from centrum.sources.tables import SCHEMAS, table_path
from centrum.streaming import jobs as J
from centrum.streaming.sources import read_table_stream, run_to_end


def _stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_table_stream(spark, table_path(folder, name), SCHEMAS[name], max_files)


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    root = work_path(spark, job)
    return f"{root}/table", f"{root}/checkpoint"


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, "streaming_word_count")
    run_to_end(J.word_count_stream(_stream(spark, folder, "posts"), target, checkpoint))
    return INC.word_totals(spark, target).totals()


def streaming_corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, "streaming_corpus_summary")
    run_to_end(J.corpus_summary_stream(_stream(spark, folder, "posts"), target, checkpoint))
    return J.read_corpus_summary(spark, target)


def streaming_top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    target, checkpoint = _paths(spark, "streaming_top_products")
    run_to_end(J.top_products_stream(_stream(spark, folder, "ratings"), target, checkpoint, n))
    return SnapshotTable(spark, f"{target}/top", INC.TOP_PRODUCTS).read()


def streaming_user_means(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, "streaming_user_means")
    run_to_end(J.user_means_stream(_stream(spark, folder, "ratings"), target, checkpoint))
    return J.read_user_means(spark, target)


def streaming_rating_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, "streaming_rating_feed_ingest")
    run_to_end(J.feed_ingest_stream(_stream(spark, folder, "rating_lines"), target, checkpoint))
    rows = spark.read.parquet(f"{target}/ratings")
    return rows.select("line_id", "file_name", "line_no", "product_id", "user_id", "rating")


def streaming_nearest_center(
    spark: SparkSession, folder: str, centers: Sequence[Sequence[float]] | None = None
) -> DataFrame:
    if centers is None:
        centers = M.default_centers(M.points(spark, folder))
    target, checkpoint = _paths(spark, "streaming_nearest_center")
    run_to_end(J.nearest_center_stream(_stream(spark, folder, "measurements"), centers, target, checkpoint))
    return spark.read.parquet(f"{target}/assignments").select("event_id", "cluster", "sq_dist")


def streaming_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, "streaming_cluster_sizes")
    run_to_end(J.cluster_sizes_stream(_stream(spark, folder, "pickups"), target, checkpoint))
    return J.latest_version(spark, target)


def streaming_cluster_statistics(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, "streaming_cluster_statistics")
    run_to_end(J.cluster_statistics_stream(_stream(spark, folder, "pickups"), target, checkpoint))
    return J.latest_version(spark, target)


def streaming_silhouette_approx(spark: SparkSession, folder: str, t: float = 100, seed: int = 42) -> DataFrame:
    target, checkpoint = _paths(spark, "streaming_silhouette_approx")
    run_to_end(J.silhouette_approx_stream(_stream(spark, folder, "pickups"), target, checkpoint, t, seed))
    return spark.read.parquet(f"{target}/score")


def streaming_kmeans(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    target, checkpoint = _paths(spark, "streaming_kmeans")
    run_to_end(J.kmeans_stream(_stream(spark, folder, "measurements"), k, target, checkpoint, dim=P.MEASUREMENT_DIM))
    model = SnapshotTable(spark, target, J.CENTERS).read()
    return model.select("cluster", "center", "weight").orderBy(F.col("cluster"))
