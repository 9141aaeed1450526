"""Cluster sizes and the reproducible stratified Bernoulli sample.

A point of cluster c (n_c points) is sampled when u <= min(t / n_c, 1), with
u the hash draw of (seed, point id).  The sizes are a k-row aggregate handed
to the tasks as one map, so the sample is a map-only filter: no join, and the
same rows at any partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.functions.draws import hash_draw
from centrum.functions.vectors import lookup


def cluster_sizes(df: DataFrame, cluster: str = "cluster") -> DataFrame:
    """One row per label: cluster, cluster_size."""
    return df.groupBy(cluster).agg(F.count(F.lit(1)).alias("cluster_size"))


def collect_sizes(df: DataFrame, cluster: str = "cluster") -> dict[int, int]:
    """Cluster sizes as a dict; the driver receives one row per cluster."""
    return {int(r[0]): int(r[1]) for r in cluster_sizes(df, cluster).collect()}


@dataclass(frozen=True)
class SampleDesign:
    """A stratified sample: cluster sizes, the target t per cluster and the seed."""

    sizes: dict[int, int]
    t: float
    seed: int

    def __post_init__(self):
        if not self.t > 0:
            raise ValueError(f"t must be positive, got {self.t}")

    def probability(self, label: int) -> float:
        return min(self.t / self.sizes[label], 1.0)

    def expected(self, label: int) -> float:
        return float(min(self.t, self.sizes[label]))

    def p_column(self, label: str) -> Column:
        return lookup(label, {c: self.probability(c) for c in self.sizes}, "DOUBLE")

    def size_column(self, label: str) -> Column:
        return lookup(label, self.sizes, "BIGINT")

    def draw(self, id_col: str) -> Column:
        return hash_draw(self.seed, F.col(id_col))

    def sampled(self, label: str, id_col: str) -> Column:
        return self.draw(id_col) <= self.p_column(label)


def design_sample(df: DataFrame, t: float, seed: int = 42, cluster: str = "cluster") -> SampleDesign:
    """Measure the cluster sizes and fix the sample design for ``t`` and ``seed``."""
    if not t > 0:
        raise ValueError(f"t must be positive, got {t}")
    return SampleDesign(collect_sizes(df, cluster), float(t), int(seed))


def sampling_rates(
    df: DataFrame, design: SampleDesign, id_col: str, cluster: str = "cluster"
) -> DataFrame:
    """Every point with cluster_size, p, u and sampled."""
    u = design.draw(id_col)
    p = design.p_column(cluster)
    return df.select(
        id_col,
        F.col(cluster).alias("cluster"),
        design.size_column(cluster).alias("cluster_size"),
        p.alias("p"),
        u.alias("u"),
        (u <= p).alias("sampled"),
    )


def stratified_sample(df: DataFrame, design: SampleDesign, id_col: str, cluster: str = "cluster") -> DataFrame:
    """The sampled rows, all columns kept."""
    return df.where(design.sampled(cluster, id_col))


def random_sample(df: DataFrame, design: SampleDesign, cluster: str = "cluster") -> DataFrame:
    """A sample of rows without ids, each drawn on its own; store it, since it is drawn anew when computed again."""
    return df.where(F.rand(design.seed) < design.p_column(cluster))


def sample_cluster_sizes(
    df: DataFrame, design: SampleDesign, id_col: str, cluster: str = "cluster"
) -> DataFrame:
    """Per label: cluster, cluster_size, expected_size, sample_size."""
    sampled = design.sampled(cluster, id_col)
    counted = df.groupBy(F.col(cluster).alias("cluster")).agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.count_if(sampled).alias("sample_size"),
    )
    expected = F.least(F.lit(design.t), F.col("cluster_size").cast("double"))
    return counted.select("cluster", "cluster_size", expected.alias("expected_size"), "sample_size")
