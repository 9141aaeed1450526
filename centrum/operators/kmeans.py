"""Nearest-centre assignment, Lloyd k-means from a fixed start, MLlib k-means.

Centres are k vectors of d values; each Lloyd round is one pass over the
(persisted) points: every task sums up its points by nearest centre, and the k
combined rows are collected and handed to the next round as data.
The plan of every round is the same short scan for any k and d, and lineage does
not grow with the number of rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.functions.vectors import as_lists, is_finite_point, matrix, nearest_point, squared_distances

CENTERS_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("center", T.ArrayType(T.DoubleType()), False),
    T.StructField("cluster_size", T.LongType(), False),
    T.StructField("cost", T.DoubleType(), False),
])


def _check_centers(centers: Sequence[Sequence[float]], dim: int) -> list[list[float]]:
    if not centers:
        raise ValueError("at least one centre is needed")
    out = []
    for c in centers:
        c = [float(v) for v in c]
        if len(c) != dim:
            raise ValueError(f"centre of length {len(c)}, expected {dim}")
        if not is_finite_point(c):
            raise ValueError("centres must hold finite values")
        out.append(c)
    return out


def assign_nearest(
    df: DataFrame, centers: Sequence[Sequence[float]], dim: int, features: str = "features"
) -> DataFrame:
    """The input columns plus cluster (nearest centre, lowest index on a tie) and sq_dist.

    Existing ``cluster`` and ``sq_dist`` columns are replaced.
    """
    centers = _check_centers(centers, dim)
    found = df.drop("cluster", "sq_dist").select("*", nearest_point(features, centers).alias("_nearest"))
    return found.select("*", "_nearest.cluster", "_nearest.sq_dist").drop("_nearest")


def label_nearest(
    df: DataFrame, centers: Sequence[Sequence[float]], dim: int, features: str = "features", label: str = "cluster"
) -> DataFrame:
    """The input columns plus ``label``, the nearest centre index (replacing any ``label``)."""
    centers = _check_centers(centers, dim)
    return df.drop(label).select("*", nearest_point(features, centers)["cluster"].alias(label))


@dataclass(frozen=True)
class KMeansResult:
    """Final centres with the size and cost of the points nearest to each."""

    centers: list[list[float]]
    sizes: list[int]
    costs: list[float]

    @property
    def cost(self) -> float:
        return float(sum(self.costs))

    @property
    def n_clusters(self) -> int:
        """Centres that have at least one point."""
        return sum(1 for n in self.sizes if n > 0)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, c, n, cost) for i, (c, n, cost) in enumerate(zip(self.centers, self.sizes, self.costs))]
        return spark.createDataFrame(rows, CENTERS_SCHEMA)


def model_sums(df: DataFrame, models: Sequence[Sequence[Sequence[float]]], dim: int, features: str = "features") -> DataFrame:
    """model, cluster, n, mean and cost of the points nearest to each centre of several models.

    One pass serves all models.  Every task adds up its own points and hands on one row
    per centre; centres without points have none.
    """
    held = [np.array(centers, np.float64) for centers in models]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(centers), dim + 2)) for centers in held]
        for batch in batches:
            points = matrix(batch.column(0), dim)
            for centers, total in zip(held, totals, strict=True):
                distances = squared_distances(points, centers)
                best = np.argmin(distances, axis=1)
                columns = [np.ones(len(best)), distances[np.arange(len(best)), best], *points.T]
                total += np.stack([np.bincount(best, column, len(centers)) for column in columns], axis=1)
        for model, total in enumerate(totals):
            some = np.flatnonzero(total[:, 0])
            columns = [pa.array(np.full(len(some), model, np.int32)), pa.array(some, pa.int32()), pa.array(total[some, 0].astype(np.int64)), as_lists(total[some, 2:]), pa.array(total[some, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["model", "cluster", "n", "total", "cost"])

    sums = df.select(features).mapInArrow(add_up, "model int, cluster int, n long, total array<double>, cost double")
    total = vector_to_array(Summarizer.metrics("sum").summary(array_to_vector("total"))["sum"]).alias("total")
    added = sums.groupBy("model", "cluster").agg(F.sum("n").alias("n"), total, F.sum("cost").alias("cost"))
    return added.select("model", "cluster", "n", F.transform("total", lambda x: x / F.col("n")).alias("mean"), "cost")


def cluster_sums(
    df: DataFrame, centers: Sequence[Sequence[float]], dim: int, features: str = "features"
) -> DataFrame:
    """cluster, n, mean and cost of the points nearest to each centre, for centres that have any."""
    return model_sums(df, [centers], dim, features).drop("model")


def evaluate_models(
    df: DataFrame, models: Sequence[Sequence[Sequence[float]]], dim: int, features: str = "features"
) -> list[KMeansResult]:
    """Sizes and costs of the points nearest to each centre of every model (one pass)."""
    models = [_check_centers(centers, dim) for centers in models]
    found = {(r["model"], r["cluster"]): r for r in model_sums(df, models, dim, features).select("model", "cluster", "n", "cost").collect()}
    none = {"n": 0, "cost": 0.0}
    rows = [[found.get((m, i), none) for i in range(len(centers))] for m, centers in enumerate(models)]
    return [KMeansResult(centers, [int(r["n"]) for r in held], [float(r["cost"]) for r in held]) for centers, held in zip(models, rows, strict=True)]


def evaluate_centers(
    df: DataFrame, centers: Sequence[Sequence[float]], dim: int, features: str = "features"
) -> KMeansResult:
    """Sizes and costs of the points nearest to each centre (one pass)."""
    return evaluate_models(df, [centers], dim, features)[0]


def lloyd_models(
    df: DataFrame, starts: Sequence[Sequence[Sequence[float]]], iterations: int, dim: int, tolerance: float = 0.0, features: str = "features"
) -> list[KMeansResult]:
    """At most ``iterations`` Lloyd rounds from each start, every round one pass over the points for all models.

    One round labels every point with its nearest centre (lowest index on a
    tie) and moves each centre that has points to their mean; a centre
    without points stays.  A model of which no centre moved further than
    ``tolerance`` is done and takes no part in later rounds.  The caller should
    persist ``df``.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be positive, got {iterations}")
    models = [_check_centers(start, dim) for start in starts]
    running = list(range(len(models)))
    for _ in range(iterations):
        if not running:
            break
        means = {(running[r["model"]], r["cluster"]): list(r["mean"]) for r in model_sums(df, [models[m] for m in running], dim, features).collect()}
        moved = {m: [means.get((m, j), c) for j, c in enumerate(models[m])] for m in running}
        running = [m for m in running if max(map(math.dist, models[m], moved[m])) > tolerance]
        models = [moved.get(m, centers) for m, centers in enumerate(models)]
    return evaluate_models(df, models, dim, features)


def lloyd_kmeans(
    df: DataFrame, start: Sequence[Sequence[float]], iterations: int, dim: int, features: str = "features"
) -> KMeansResult:
    """``iterations`` Lloyd rounds from ``start``, or fewer if no centre moves any more."""
    return lloyd_models(df, [start], iterations, dim, features=features)[0]


def random_centers(df: DataFrame, k: int, seed: int, features: str = "features") -> list[list[float]]:
    """At most k starting centres, as MLlib draws them (k-means||)."""
    from pyspark.ml.clustering import KMeans

    vectors = df.select(array_to_vector(F.col(features)).alias("_vec"))
    model = KMeans(k=k, maxIter=0, seed=seed, featuresCol="_vec", initMode="k-means||").fit(vectors)
    return [[float(v) for v in c] for c in model.clusterCenters()]


def mllib_kmeans(
    df: DataFrame, k: int, max_iter: int, seed: int, dim: int, features: str = "features"
) -> KMeansResult:
    """MLlib k-means (k-means|| start, at most ``max_iter`` rounds).

    MLlib may return fewer than k centres when the points have fewer distinct
    values.  Sizes and costs are recomputed with the lowest-index tie rule.
    """
    from pyspark.ml.clustering import KMeans

    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    if max_iter < 1:
        raise ValueError(f"max_iter must be positive, got {max_iter}")
    vectors = df.select(array_to_vector(F.col(features)).alias("_vec"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_vec", initMode="k-means||").fit(vectors)
    centers = [[float(v) for v in c] for c in model.clusterCenters()]
    return evaluate_centers(df, centers, dim, features)


def persisted(df: DataFrame) -> DataFrame:
    """Persist points read several times; blocks lost with an executor are recomputed from the scan."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
