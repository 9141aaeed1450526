"""Clustering jobs over points read from text files of any dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centrum.operators import kmeans as KM
from centrum.operators import points as P
from centrum.operators import sampling as S
from centrum.operators import silhouette as SH
from centrum.operators import sweep as SW
from centrum.session import work_path
from centrum.sources.sinks import replace_and_read
from centrum.sources.text_files import read_labeled_points, read_points_with_id


def silhouette_report_from_files(
    spark: SparkSession, path: str, t: float = 100, partitions: int | None = None, seed: int = 42, output: str | None = None
) -> DataFrame:
    """Silhouettes of the labelled points in ``x1,...,xd,label`` lines, written as a one-row table.

    approx_full scores all points against a sample of about ``t`` points per label,
    exact_sample scores that sample against itself, exact_full all points against all.
    Equal lines are separate points.  The sample is written under ``<output>/sample``,
    the report under ``<output>/report``.
    """
    if not t > 0:
        raise ValueError(f"t must be positive, got {t}")
    output = output or work_path(spark, "silhouette_report_from_files")
    pts = KM.persisted(read_labeled_points(spark, path, num_partitions=partitions))
    try:
        dim = P.common_length(pts)
        design = S.design_sample(pts, t, seed)
        sample = replace_and_read(spark, S.random_sample(pts, design), f"{output}/sample")
        return replace_and_read(spark, SH.silhouette_report_of_sample(pts, sample, design, dim), f"{output}/report")
    finally:
        pts.unpersist()


def k_sweep_from_files(
    spark: SparkSession,
    path: str,
    k_start: int = 2,
    h: int = 6,
    iterations: int = 10,
    m: float = 1000,
    partitions: int | None = None,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Fixed-start k-means for each k over ``x1 ... xd id`` lines, scored with the sample-based silhouette.

    The lines are read once for all k.  Neither their order nor ``partitions`` changes
    the result, which is written with one row per k.
    """
    SW.check_sweep(k_start, h, iterations, m)
    pts = KM.persisted(read_points_with_id(spark, path, num_partitions=partitions))
    try:
        dim = P.common_length(pts)
        start = SW.fixed_start(pts, "id", k_start + h - 1)
        scores = SW.score_rows(spark, SW.sweep(pts, start, range(k_start, k_start + h), iterations, "id", dim, m, seed))
    finally:
        pts.unpersist()
    written = replace_and_read(spark, scores, output or work_path(spark, "k_sweep_from_files"))
    return written.select("k", "silhouette", "n_clusters", "n_unsampled_clusters")
