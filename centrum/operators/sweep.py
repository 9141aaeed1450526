"""Clusterings of the same points for a range of k, each scored by a silhouette.

All values of k share the passes over the points: one for each k-means round and two
for the scores.  The points are still read several times, so callers persist them.  Models
and scores are one row per cluster or per k; the points stay in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from centrum.functions.draws import hash_draw
from centrum.functions.vectors import matrix, squared_distances
from centrum.operators import kmeans as KM
from centrum.operators import points as P
from centrum.operators import sampling as S
from centrum.operators.silhouette import point_terms

#: The starting centres to try for a k.
Starts = Callable[[int], list[list[list[float]]]]
#: Above the number of values that the sums of one model can have.
PLACES = 1 << 40
#: Randomly started fits end when no centre moves further than this.
TOLERANCE = 1e-4

SWEEP_ROW = T.StructType([
    T.StructField("k", T.IntegerType(), False),
    T.StructField("silhouette", T.DoubleType(), True),
    T.StructField("n_clusters", T.IntegerType(), False),
    T.StructField("n_centers", T.IntegerType(), False),
    T.StructField("n_unsampled_clusters", T.IntegerType(), True),
    T.StructField("cost", T.DoubleType(), False),
])


@dataclass(frozen=True)
class ScoredClustering:
    """The model fitted for one k and its silhouette, null with fewer than two clusters."""

    k: int
    model: KM.KMeansResult
    silhouette: float | None
    n_unsampled_clusters: int | None = None


def check_sweep(k_start: int, h: int, iterations: int, m: float | None = None) -> None:
    if k_start < 1 or h < 1 or iterations < 1 or (m is not None and not m > 0):
        raise ValueError("k_start, h, iterations and M must be positive")


def fixed_start(pts: DataFrame, id_col: str, largest_k: int) -> Starts:
    """The k points of lowest id, for every k up to ``largest_k``."""
    first = P.lowest_id_points(pts, id_col, largest_k)
    return lambda k: [first[:k]]


def random_start(pts: DataFrame, seed: int, starts: int = 1) -> Starts:
    """Randomised starts, of which the one that ends with the least cost counts."""
    return lambda k: [KM.random_centers(pts, k, seed + i) for i in range(starts)]


def sample_design(model: KM.KMeansResult, t: float, seed: int) -> S.SampleDesign:
    """The sample design of a nearest-centre labelling, from the sizes the fit already measured."""
    return S.SampleDesign({i: n for i, n in enumerate(model.sizes) if n > 0}, float(t), int(seed))


def _labelled(batches: Iterator[pa.RecordBatch], models: Sequence[np.ndarray], dim: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Model number, points, their draws and the position of their nearest centre, batch by batch."""
    for batch in batches:
        points, draws = matrix(batch.column(0), dim), batch.column(1).to_numpy(zero_copy_only=False)
        for m, centers in enumerate(models):
            yield m, points, draws, np.argmin(squared_distances(points, centers), axis=1)


def silhouettes(pts: DataFrame, models: Sequence[KM.KMeansResult], id_col: str, dim: int, ts: Sequence[float] | None, seed: int = 42) -> list[tuple[float | None, int]]:
    """The silhouette of every model's nearest-centre labelling and its number of unsampled clusters.

    With ``ts``, one target per model, each score is the sample-based one; without it, the
    exact one.  Two passes over the points serve all models: the first adds up each cluster's
    sampled points as differences from its centre, the second scores all points.
    """
    centers = [np.array(model.centers) for model in models]
    sizes = [np.array(model.sizes, np.float64) for model in models]
    expected = [np.minimum(t, n) for t, n in zip(ts, sizes, strict=True)] if ts else sizes
    share = [w / np.maximum(n, 1) for w, n in zip(expected, sizes, strict=True)]
    drawn = pts.select("features", (hash_draw(seed, F.col(id_col)) if ts else F.lit(0.0)).alias("draw"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(c), dim + 2)) for c in centers]
        for m, points, draws, own in _labelled(batches, centers, dim):
            sampled = draws <= share[m][own]
            label, apart = own[sampled], points[sampled] - centers[m][own[sampled]]
            columns = [np.ones(len(label)), (apart**2).sum(axis=1), *apart.T]
            totals[m] += np.stack([np.bincount(label, column, len(centers[m])) for column in columns], axis=1)
        place = np.concatenate([m * PLACES + np.arange(t.size) for m, t in enumerate(totals)])
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.concatenate([t.ravel() for t in totals]))], ["place", "total"])

    totals = [np.zeros((len(c), dim + 2)) for c in centers]
    for row in drawn.mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals[row["place"] // PLACES].ravel()[row["place"] % PLACES] = row["total"]
    counts = [t[:, 0] for t in totals]
    shifts = [t[:, 2:] / np.maximum(n, 1)[:, None] for t, n in zip(totals, counts, strict=True)]
    spreads = [t[:, 1] - n * (shift**2).sum(axis=1) for t, n, shift in zip(totals, counts, shifts, strict=True)]
    weights = [np.where(n > 0, w, np.nan) for n, w in zip(sizes, expected, strict=True)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(models))
        for m, points, _, own in _labelled(batches, centers, dim):
            distances = counts[m] * squared_distances(points, centers[m] + shifts[m]) + spreads[m]
            sums[m] += point_terms(distances / weights[m], own)[2].sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(models))), pa.array(sums)], ["model", "s"])

    scores = {r["model"]: r["s"] for r in drawn.mapInArrow(score, "model long, s double").groupBy("model").agg(F.sum("s").alias("s")).collect()}
    return [
        (float(scores[m] / sizes[m].sum()) if model.n_clusters > 1 else None, int(((sizes[m] > 0) & (counts[m] == 0)).sum()))
        for m, model in enumerate(models)
    ]


def sweep(
    pts: DataFrame, start: Starts, ks: Iterable[int], iterations: int, id_col: str, dim: int, m: float | None = None, seed: int = 42, tolerance: float = 0.0, parallelism: int = 8
) -> list[ScoredClustering]:
    """Fit and score each k over points with the columns ``id_col`` and features.

    With ``m`` the score is the sample-based silhouette at t = m / k; without it,
    the exact silhouette of all points.  Every k-means round is one pass over the points
    for all k still running, and so are the passes that score them.  Only the starts are drawn for each k by
    itself, up to ``parallelism`` side by side.
    """
    ks = list(ks)
    pts.count()  # Fills the cache once, before the starts ask for it together.
    with ThreadPool(parallelism) as pool:
        starts = pool.map(inheritable_thread_target(pts.sparkSession)(start), ks)
    tried = [(k, centers) for k, several in zip(ks, starts, strict=True) for centers in several]
    fitted = KM.lloyd_models(pts, [centers for _, centers in tried], iterations, dim, tolerance)
    best = [min((model for (tried_k, _), model in zip(tried, fitted, strict=True) if tried_k == k), key=lambda model: model.cost) for k in ks]
    scores = silhouettes(pts, best, id_col, dim, None if m is None else [m / k for k in ks], seed)
    return [ScoredClustering(k, model, score, None if m is None else unsampled) for k, model, (score, unsampled) in zip(ks, best, scores, strict=True)]


def score_rows(spark: SparkSession, found: Iterable[ScoredClustering]) -> DataFrame:
    """One row per k: its silhouette, clusters, centres and cost."""
    rows = [(c.k, c.silhouette, c.model.n_clusters, len(c.model.centers), c.n_unsampled_clusters, c.model.cost) for c in found]
    return spark.createDataFrame(rows, SWEEP_ROW)


def best_clustering(found: Iterable[ScoredClustering]) -> ScoredClustering:
    """The clustering of highest silhouette, the smallest k on a tie."""
    return min(found, key=lambda c: (-c.silhouette if c.silhouette is not None else float("inf"), c.k))
