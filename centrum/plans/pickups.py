"""Jobs over the labelled pickups: validation, sampling and silhouettes.

Point = [lat, lon], label = zone, sample id = pickup_id.  Repeated rows are
separate points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centrum.operators import points as P
from centrum.operators import sampling as S
from centrum.operators import silhouette as SH
from centrum.operators.hot_spots import hot_spots
from centrum.session import work_path
from centrum.sources.sinks import replace_and_read
from centrum.sources.tables import read_named

DIM = 2
ID = "pickup_id"


def pickups_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "pickups")


def points(spark: SparkSession, folder: str) -> DataFrame:
    return P.pickup_points(pickups_table(spark, folder))


def invalid_pickups(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine of pickups without coordinates or zone, written as a table."""
    bad = P.invalid_pickups(pickups_table(spark, folder))
    return replace_and_read(spark, bad, output or work_path(spark, "invalid_pickups"))


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return S.cluster_sizes(points(spark, folder))


def sampling_rates(spark: SparkSession, folder: str, t: float = 100, seed: int = 42) -> DataFrame:
    pts = points(spark, folder)
    return S.sampling_rates(pts, S.design_sample(pts, t, seed), ID)


def stratified_sample(spark: SparkSession, folder: str, t: float = 100, seed: int = 42) -> DataFrame:
    pts = points(spark, folder)
    sample = S.stratified_sample(pts, S.design_sample(pts, t, seed), ID)
    return sample.select(ID, "lat", "lon", "cluster")


def sample_cluster_sizes(spark: SparkSession, folder: str, t: float = 100, seed: int = 42) -> DataFrame:
    pts = points(spark, folder)
    return S.sample_cluster_sizes(pts, S.design_sample(pts, t, seed), ID)


def cluster_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return SH.statistics_frame(points(spark, folder), DIM)


def cluster_distance_sums(spark: SparkSession, folder: str, t: float = 100, seed: int = 42) -> DataFrame:
    pts = points(spark, folder)
    return SH.cluster_distance_sums(pts, S.design_sample(pts, t, seed), DIM, ID)


def silhouette_points(spark: SparkSession, folder: str, t: float = 100, seed: int = 42) -> DataFrame:
    pts = points(spark, folder)
    return SH.approx_silhouette_points(pts, S.design_sample(pts, t, seed), DIM, ID)


def silhouette_approx(spark: SparkSession, folder: str, t: float = 100, seed: int = 42) -> DataFrame:
    pts = points(spark, folder)
    return SH.silhouette_approx(pts, S.design_sample(pts, t, seed), DIM, ID)


def silhouette_exact_sample(spark: SparkSession, folder: str, t: float = 100, seed: int = 42) -> DataFrame:
    pts = points(spark, folder)
    return SH.silhouette_exact_sample(pts, S.design_sample(pts, t, seed), DIM, ID)


def silhouette_exact_full(spark: SparkSession, folder: str) -> DataFrame:
    return SH.silhouette_exact(points(spark, folder), DIM)


def silhouette_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return SH.silhouette_per_cluster(points(spark, folder), DIM)


def silhouette_report(
    spark: SparkSession, folder: str, t: float = 100, seed: int = 42, output: str | None = None
) -> DataFrame:
    """Sample-based and exact-sample silhouettes from one sample, written as a one-row table."""
    if not t > 0:
        raise ValueError(f"t must be positive, got {t}")
    pts = points(spark, folder)
    report = SH.silhouette_report(pts, S.design_sample(pts, t, seed), DIM, ID)
    return replace_and_read(spark, report, output or work_path(spark, "silhouette_report"))


def pickup_hot_spots_job(spark: SparkSession, folder: str, eps: float = 0.00505, min_points: int | None = None, output: str | None = None) -> DataFrame:
    """Every pickup with the hot spot it belongs to, found without zones and written as a table."""
    found = hot_spots(pickups_table(spark, folder), eps, min_points)
    return replace_and_read(spark, found, output or work_path(spark, "pickup_hot_spots"))
