"""Jobs over the measurement vectors: validation, assignment, k-means, k sweeps.

Valid points hold exactly 10 values, none null or NaN; every clustering job
uses exactly those rows.  Multi-pass jobs read and validate the points once
and persist them for all rounds and all k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.vectors import squared_distance_to
from centrum.operators import kmeans as KM
from centrum.operators import points as P
from centrum.operators import silhouette as SH
from centrum.operators import sweep as SW
from centrum.operators.unusual import unusual_points
from centrum.session import work_path
from centrum.sources.sinks import replace_and_read, write_table
from centrum.sources.tables import read_named

DIM = P.MEASUREMENT_DIM
ID = "event_id"


def measurements_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "measurements")


def points(spark: SparkSession, folder: str) -> DataFrame:
    return P.measurement_points(measurements_table(spark, folder))


def invalid_measurements(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine of vectors that are not 10-dimensional points, written as a table."""
    bad = P.invalid_measurements(measurements_table(spark, folder))
    return replace_and_read(spark, bad, output or work_path(spark, "invalid_measurements"))


def squared_distance(spark: SparkSession, folder: str, q: Sequence[float] | None = None) -> DataFrame:
    """Squared distance from every valid vector to ``q`` (default: the lowest-id valid vector)."""
    pts = points(spark, folder)
    if q is None:
        q = next(iter(P.lowest_id_points(pts, ID, 1)), [0.0] * DIM)
    dist = squared_distance_to("features", q)
    return pts.select(ID, dist.alias("sq_dist"))


def default_centers(pts: DataFrame, k: int = 6) -> list[list[float]]:
    """The k lowest-id valid vectors, the default fixed set of centres."""
    return P.lowest_id_points(pts, ID, k)


def nearest_center(spark: SparkSession, folder: str, centers: Sequence[Sequence[float]] | None = None) -> DataFrame:
    """Every valid vector with its nearest centre index and squared distance."""
    pts = points(spark, folder)
    centers = default_centers(pts) if centers is None else centers
    return KM.assign_nearest(pts, centers, DIM).select(ID, "cluster", "sq_dist")


def kmeans_fixed_start(spark: SparkSession, folder: str, k: int = 6, iterations: int = 10) -> DataFrame:
    """Lloyd k-means from the k lowest-id points, exactly ``iterations`` rounds."""
    pts = KM.persisted(points(spark, folder))
    try:
        result = KM.lloyd_kmeans(pts, default_centers(pts, k), iterations, DIM)
    finally:
        pts.unpersist()
    return result.to_frame(spark)


def kmeans_default_init(
    spark: SparkSession, folder: str, k: int = 6, iterations: int = 10, seed: int = 42, model: str | None = None
) -> DataFrame:
    """MLlib k-means (k-means|| start); the centres are written as a model table."""
    pts = KM.persisted(points(spark, folder))
    try:
        result = KM.mllib_kmeans(pts, k, iterations, seed, DIM)
    finally:
        pts.unpersist()
    return replace_and_read(spark, result.to_frame(spark), model or work_path(spark, "kmeans_model"))


def k_sweep_job(
    spark: SparkSession,
    folder: str,
    k_start: int = 2,
    h: int = 6,
    iterations: int = 10,
    m: float = 1000,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """MLlib k-means for each k, scored with the sample-based silhouette at t = M / k.

    Writes each k's centres under ``<output>/centers/k=<k>`` and the score rows
    under ``<output>/scores``.
    """
    SW.check_sweep(k_start, h, iterations, m)
    output = output or work_path(spark, "k_sweep")
    pts = KM.persisted(points(spark, folder))
    try:
        found = []
        for clustering in SW.sweep(pts, SW.random_start(pts, seed), range(k_start, k_start + h), iterations, ID, DIM, m, seed, SW.TOLERANCE):
            write_table(clustering.model.to_frame(spark), f"{output}/centers/k={clustering.k}")
            found.append(clustering)
    finally:
        pts.unpersist()
    written = replace_and_read(spark, SW.score_rows(spark, found), f"{output}/scores")
    return written.select("k", "n_centers", "cost", "silhouette")


def k_sweep_fixed_start(
    spark: SparkSession,
    folder: str,
    k_start: int = 2,
    h: int = 6,
    iterations: int = 10,
    m: float = 1000,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Fixed-start Lloyd k-means for each k, scored with the sample-based silhouette."""
    SW.check_sweep(k_start, h, iterations, m)
    pts = KM.persisted(points(spark, folder))
    try:
        start = SW.fixed_start(pts, ID, k_start + h - 1)
        scores = SW.score_rows(spark, SW.sweep(pts, start, range(k_start, k_start + h), iterations, ID, DIM, m, seed))
    finally:
        pts.unpersist()
    written = replace_and_read(spark, scores, output or work_path(spark, "k_sweep_fixed_start"))
    return written.select("k", "silhouette", "n_clusters", "n_unsampled_clusters")


def k_sweep_exact_silhouette(
    spark: SparkSession, folder: str, k_start: int = 2, h: int = 6, iterations: int = 10
) -> DataFrame:
    """Fixed-start Lloyd k-means for each k, scored with the exact silhouette."""
    SW.check_sweep(k_start, h, iterations)
    pts = KM.persisted(points(spark, folder))
    try:
        start = SW.fixed_start(pts, ID, k_start + h - 1)
        scores = SW.score_rows(spark, SW.sweep(pts, start, range(k_start, k_start + h), iterations, ID, DIM))
    finally:
        pts.unpersist()
    return scores.select("k", "silhouette", "n_clusters", "cost")


def best_k_clustering_job(
    spark: SparkSession,
    folder: str,
    k_start: int = 2,
    h: int = 6,
    iterations: int = 10,
    seed: int = 42,
    starts: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Every valid vector labelled by the k-means model whose k has the highest exact silhouette.

    Writes the score of every k under ``<output>/scores``, the kept centres under
    ``<output>/model`` and the labelled points under ``<output>/points``.  The best of
    ``starts`` randomised starts is taken for each k.
    """
    SW.check_sweep(k_start, h, iterations)
    output = output or work_path(spark, "best_k_clustering")
    pts = KM.persisted(points(spark, folder))
    try:
        found = SW.sweep(pts, SW.random_start(pts, seed, starts), range(k_start, k_start + h), iterations, ID, DIM, tolerance=SW.TOLERANCE)
        model = SW.best_clustering(found).model
        write_table(SW.score_rows(spark, found).drop("n_unsampled_clusters"), f"{output}/scores")
        write_table(model.to_frame(spark), f"{output}/model")
        labelled = KM.assign_nearest(pts, model.centers, DIM).select(ID, "cluster", "sq_dist")
        return replace_and_read(spark, labelled, f"{output}/points")
    finally:
        pts.unpersist()


def measurement_silhouette_report(
    spark: SparkSession, folder: str, k: int = 6, iterations: int = 10, t: float = 100, seed: int = 42
) -> DataFrame:
    """Fixed-start k-means labels, then both silhouettes of one stratified sample."""
    if not t > 0:
        raise ValueError(f"t must be positive, got {t}")
    pts = KM.persisted(points(spark, folder))
    try:
        result = KM.lloyd_kmeans(pts, default_centers(pts, k), iterations, DIM)
        labelled = KM.label_nearest(pts, result.centers, DIM)
        row = SH.silhouette_report(labelled, SW.sample_design(result, t, seed), DIM, ID).first()
    finally:
        pts.unpersist()
    schema = "approx_full double, exact_sample double, n_points long, n_sampled long, n_unsampled_clusters int"
    return spark.createDataFrame([tuple(row)], schema)


def unusual_measurements_job(spark: SparkSession, folder: str, m: int = 10, n: int = 100, output: str | None = None) -> DataFrame:
    """The ``n`` valid vectors furthest from their ``m``-th nearest neighbour, written as a ranked table."""
    finite = ~F.exists("features", lambda x: F.abs(x) == float("inf"))
    found = unusual_points(points(spark, folder).where(finite), DIM, m, n, ID)
    return replace_and_read(spark, found, output or work_path(spark, "unusual_measurements"))
