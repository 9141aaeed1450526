"""Silhouette scores with squared Euclidean distances, in closed form.

For a point x and a set S_c of m_c points with mean mu_c and
SSE_c = sum over y in S_c of |y - mu_c|^2:

    D(x, c) = sum over y in S_c of |x - y|^2 = m_c * |x - mu_c|^2 + SSE_c

so every distance sum needs only k rows of statistics instead of a join of
points against points.  The statistics are one grouped aggregate (partial
aggregation per task, k rows out).  They go to the tasks as arrays, and scoring
is a map-only pass over whole batches of points, O(k * d) arithmetic each, with
a plan that is the same for any k and d.

With D(x, c) and a divisor w_c per cluster, for x labelled i:
    a = D(x, i) / w_i,   b = min over c != i of D(x, c) / w_c,
    s = (b - a) / max(a, b), and s = 0 when a = b = 0; b and s are null with
    fewer than two clusters.

* exact: S_c is the whole cluster and w_c = n_c.
* sample-based (approximate): S_c is the stratified sample of cluster c and
  w_c = min(t, n_c), the expected sample size; a cluster without sampled
  points has D = 0 and so gives b = 0 to every other point.
* exact on the sample: only sampled points are scored, w_c = m_c, and
  clusters without sampled points are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.functions.vectors import as_lists, lookup, matrix, squared_distances
from centrum.operators.sampling import SampleDesign, stratified_sample


@dataclass(frozen=True)
class ClusterStats:
    """Per label: point count, centroid and sum of squared distances to it."""

    counts: dict[int, int]
    centroids: dict[int, tuple[float, ...]]
    sse: dict[int, float]

    @property
    def labels(self) -> list[int]:
        return sorted(self.counts)


def statistics_frame(df: DataFrame, dim: int, cluster: str = "cluster", features: str = "features") -> DataFrame:
    """One row per label: cluster, n, centroid ARRAY<DOUBLE>, sse.

    Points are ``dim`` values long.  One mergeable summary per label holds all dimensions.
    """
    summary = Summarizer.metrics("count", "mean", "variance").summary(array_to_vector(F.col(features)))
    spread = F.aggregate(vector_to_array("_s.variance"), F.lit(0.0), lambda total, v: total + v)
    return df.groupBy(F.col(cluster).alias("cluster")).agg(summary.alias("_s")).select(
        "cluster", F.col("_s.count").alias("n"), vector_to_array("_s.mean").alias("centroid"), ((F.col("_s.count") - 1) * spread).alias("sse")
    )


def collect_statistics(df: DataFrame, dim: int, cluster: str = "cluster", features: str = "features") -> ClusterStats:
    """Per-cluster statistics on the driver, one row per cluster."""
    rows = statistics_frame(df, dim, cluster, features).collect()
    return ClusterStats(
        counts={int(r["cluster"]): int(r["n"]) for r in rows},
        centroids={int(r["cluster"]): tuple(float(v) for v in r["centroid"]) for r in rows},
        sse={int(r["cluster"]): float(r["sse"]) for r in rows},
    )


def distance_sums(features: str, stats: ClusterStats, labels: list[int], dim: int) -> Column:
    """ARRAY of D(x, c) for each label in ``labels``; 0 for labels absent from ``stats``."""
    centroids = np.array([stats.centroids.get(c, (0.0,) * dim) for c in labels]).reshape(len(labels), dim)
    counts, sse = (np.array([x.get(c, 0) for c in labels], np.float64) for x in (stats.counts, stats.sse))

    @F.arrow_udf("array<double>")
    def sums(column: pa.Array) -> pa.Array:
        return as_lists(counts * squared_distances(matrix(column, dim), centroids) + sse)

    return sums(F.col(features))


def _with_sums(df: DataFrame, dim: int, stats: ClusterStats, labels: list[int], cluster: str, features: str) -> DataFrame:
    own = lookup(cluster, {c: i for i, c in enumerate(labels)}, "int")
    return df.select("*", distance_sums(features, stats, labels, dim).alias("_D"), own.alias("_own"))


def point_terms(scaled: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, s) of points from their mean distances to every cluster and the position of their own.

    ``scaled`` is overwritten.  Clusters that take no part are NaN, and so are terms that don't exist.
    """
    rows = np.flatnonzero(own >= 0)
    a = np.full(len(own), np.nan)
    a[rows] = scaled[rows, own[rows]]
    scaled[rows, own[rows]] = np.nan
    b = np.fmin.reduce(scaled, axis=1, initial=np.nan)
    largest = np.maximum(a, b)
    return a, b, np.where(largest == 0, 0.0, (b - a) / np.where(largest == 0, 1.0, largest))


def silhouette_terms(sums: str, own: str, weights: list[float | None]) -> tuple[Column, Column, Column]:
    """(a, b, s) from the distance-sum array column, the own-position column
    and per-position divisors.  Positions whose divisor is None take no part.
    """
    divisors = np.array([np.nan if w is None else w for w in weights], np.float64)

    @F.arrow_udf("a double, b double, s double")
    def terms(column: pa.Array, position: pa.Array) -> pa.Array:
        scaled = matrix(column, len(divisors)) / divisors
        at = np.nan_to_num(position.to_numpy(zero_copy_only=False).astype(np.float64), nan=-1).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(x, mask=np.isnan(x)) for x in point_terms(scaled, at)], ["a", "b", "s"])

    found = terms(F.col(sums), F.col(own))
    return found["a"], found["b"], found["s"]


def exact_silhouette_points(
    df: DataFrame, dim: int, cluster: str = "cluster", features: str = "features", stats: ClusterStats | None = None
) -> DataFrame:
    """Every point with a, b and s of the exact silhouette (all input columns kept)."""
    if stats is None:
        stats = collect_statistics(df, dim, cluster, features)
    labels = stats.labels
    summed = _with_sums(df, dim, stats, labels, cluster, features)
    a, b, s = silhouette_terms("_D", "_own", [float(stats.counts[c]) for c in labels])
    return summed.select("*", a.alias("a"), b.alias("b"), s.alias("s")).drop("_D", "_own")


def silhouette_exact(df: DataFrame, dim: int, cluster: str = "cluster", features: str = "features") -> DataFrame:
    """One row: silhouette (mean s over all points, exact), n_points."""
    scored = exact_silhouette_points(df, dim, cluster, features)
    return scored.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n_points"))


def silhouette_per_cluster(df: DataFrame, dim: int, cluster: str = "cluster", features: str = "features") -> DataFrame:
    """Per label: cluster, n_points, silhouette (mean exact s), n_negative."""
    scored = exact_silhouette_points(df, dim, cluster, features)
    return scored.groupBy(F.col(cluster).alias("cluster")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("s").alias("silhouette"),
        F.count_if(F.col("s") < 0).alias("n_negative"),
    )


def sample_statistics(
    df: DataFrame, design: SampleDesign, dim: int, id_col: str, cluster: str = "cluster", features: str = "features"
) -> ClusterStats:
    """Statistics of the sampled points of each cluster (clusters with m_c > 0)."""
    return collect_statistics(stratified_sample(df, design, id_col, cluster), dim, cluster, features)


def with_sample_sums(
    df: DataFrame, design: SampleDesign, stats: ClusterStats, dim: int, cluster: str = "cluster", features: str = "features"
) -> tuple[DataFrame, list[int]]:
    """Points with ``_D`` (sums to each cluster's sampled points) and ``_own`` index."""
    labels = sorted(design.sizes)
    return _with_sums(df, dim, stats, labels, cluster, features), labels


def cluster_distance_sums(
    df: DataFrame,
    design: SampleDesign,
    dim: int,
    id_col: str,
    cluster: str = "cluster",
    features: str = "features",
    stats: ClusterStats | None = None,
) -> DataFrame:
    """One row per point and label: id, cluster, to_cluster, dist_sum to its sampled points."""
    if stats is None:
        stats = sample_statistics(df, design, dim, id_col, cluster, features)
    summed, labels = with_sample_sums(df, design, stats, dim, cluster, features)
    label_array = F.array(*[F.lit(c) for c in labels])
    exploded = summed.select(
        id_col, F.col(cluster).alias("cluster"), F.posexplode("_D").alias("_pos", "dist_sum")
    )
    return exploded.select(
        id_col, "cluster", F.element_at(label_array, F.col("_pos") + 1).alias("to_cluster"), "dist_sum"
    )


def approx_silhouette_points(
    df: DataFrame,
    design: SampleDesign,
    dim: int,
    id_col: str,
    cluster: str = "cluster",
    features: str = "features",
    stats: ClusterStats | None = None,
) -> DataFrame:
    """Every point with the sample-based a, b and s: id, cluster, a, b, s."""
    if stats is None:
        stats = sample_statistics(df, design, dim, id_col, cluster, features)
    summed, labels = with_sample_sums(df, design, stats, dim, cluster, features)
    a, b, s = silhouette_terms("_D", "_own", [design.expected(c) for c in labels])
    return summed.select(id_col, F.col(cluster).alias("cluster"), a.alias("a"), b.alias("b"), s.alias("s"))


def unsampled_clusters(design: SampleDesign, stats: ClusterStats) -> int:
    """Labels with points but no sampled point."""
    return sum(1 for c in design.sizes if c not in stats.counts)


def silhouette_approx(
    df: DataFrame, design: SampleDesign, dim: int, id_col: str, cluster: str = "cluster", features: str = "features"
) -> DataFrame:
    """One row: silhouette (mean sample-based s over all points), n_unsampled_clusters."""
    stats = sample_statistics(df, design, dim, id_col, cluster, features)
    scored = approx_silhouette_points(df, design, dim, id_col, cluster, features, stats)
    return scored.agg(
        F.avg("s").alias("silhouette"),
        F.lit(unsampled_clusters(design, stats)).cast("int").alias("n_unsampled_clusters"),
    )


def silhouette_exact_sample(
    df: DataFrame, design: SampleDesign, dim: int, id_col: str, cluster: str = "cluster", features: str = "features"
) -> DataFrame:
    """One row: silhouette of the sample scored against itself, n_sampled."""
    sample = stratified_sample(df, design, id_col, cluster)
    stats = collect_statistics(sample, dim, cluster, features)
    labels = stats.labels
    summed = _with_sums(sample, dim, stats, labels, cluster, features)
    _, _, s = silhouette_terms("_D", "_own", [float(stats.counts[c]) for c in labels])
    return summed.agg(F.avg(s).alias("silhouette"), F.count(F.lit(1)).alias("n_sampled"))


def silhouette_report(
    df: DataFrame, design: SampleDesign, dim: int, id_col: str, cluster: str = "cluster", features: str = "features"
) -> DataFrame:
    """One row: approx_full, exact_sample, n_points, n_sampled, n_unsampled_clusters.

    Both scores use the same sample and the same distance sums, in one pass:
    the sample-based score divides by the expected sample sizes over all
    points, the exact one by the actual sample sizes over sampled points.
    """
    stats = sample_statistics(df, design, dim, id_col, cluster, features)
    summed, labels = with_sample_sums(df, design, stats, dim, cluster, features)
    _, _, s_approx = silhouette_terms("_D", "_own", [design.expected(c) for c in labels])
    exact_weights = [float(stats.counts[c]) if c in stats.counts else None for c in labels]
    _, _, s_exact = silhouette_terms("_D", "_own", exact_weights)
    sampled = design.sampled(cluster, id_col)
    return summed.agg(
        F.avg(s_approx).alias("approx_full"),
        F.avg(F.when(sampled, s_exact)).alias("exact_sample"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(sampled).alias("n_sampled"),
        F.lit(unsampled_clusters(design, stats)).cast("int").alias("n_unsampled_clusters"),
    )


def silhouette_report_of_sample(df: DataFrame, sample: DataFrame, design: SampleDesign, dim: int) -> DataFrame:
    """One row: approx_full, exact_sample, exact_full, n_points, n_sampled, for a sample already drawn.

    ``sample`` holds points of ``df`` drawn by ``design`` and is read twice, so it should
    be a stored table.
    """
    stats = collect_statistics(sample, dim)
    summed, labels = with_sample_sums(df, design, stats, dim)
    _, _, s = silhouette_terms("_D", "_own", [design.expected(c) for c in labels])
    approx = summed.agg(F.avg(s).alias("approx_full"))
    own = silhouette_exact(sample, dim).select(F.col("silhouette").alias("exact_sample"), F.col("n_points").alias("n_sampled"))
    full = silhouette_exact(df, dim).select(F.col("silhouette").alias("exact_full"), "n_points")
    rows = approx.join(own).join(full)
    return rows.select("approx_full", "exact_sample", "exact_full", "n_points", "n_sampled")
