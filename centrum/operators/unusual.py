"""The points that lie furthest from all others.

A point's score is its distance to the m-th nearest other point.  Exact scores need a look
at every point, so few are computed: points are first grouped by their nearest pivot, and
the m-th nearest one within a part of the group bounds the score from above.  Points are then
scored in order of their bounds, a bounded number against all points at a time, until no bound
reaches the scores already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.draws import hash_draw
from centrum.functions.vectors import matrix, squared_distances
from centrum.operators.kmeans import label_nearest
from centrum.operators.ratings import rank_top
from centrum.sources.sinks import stored

#: Points compared with one another for a first bound.
GROUP = 2000
SCORED_AT_ONCE = 2000


def nearest_distances(points: np.ndarray, others: np.ndarray, m: int) -> np.ndarray:
    """Squared distances of each point to its m nearest of the others; missing ones are infinite."""
    found = squared_distances(points, others)
    if found.shape[1] < m:
        found = np.pad(found, ((0, 0), (0, m - found.shape[1])), constant_values=np.inf)
    return np.partition(found, m - 1, axis=1)[:, :m]


def upper_bounds(pts: DataFrame, n_points: int, m: int, id_col: str, dim: int) -> DataFrame:
    """Every point with ``bound``, its squared distance to the m-th nearest other point of its group."""
    n_pivots = max(1, int(n_points**0.5))
    pivots = [r[0] for r in pts.orderBy(hash_draw(1, F.col(id_col)), id_col).limit(n_pivots).select("features").collect()]
    placed = stored(label_nearest(pts, pivots, dim, label="pivot"), "placed_points")
    parts = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts"))
    dealt = placed.join(stored(parts, "pivot_parts"), "pivot").withColumn("part", F.pmod(F.xxhash64(id_col), "parts"))

    def bound(group: pa.Table) -> pa.Table:
        points = matrix(group["features"], dim)
        return pa.table({id_col: group[id_col], "features": group["features"], "bound": nearest_distances(points, points, m + 1)[:, m]})

    schema = pts.select(id_col, "features").schema.add("bound", "double")
    return dealt.groupBy("pivot", "part").applyInArrow(bound, schema)


def exact_scores(pts: DataFrame, chosen: np.ndarray, m: int, dim: int) -> np.ndarray:
    """The distance of each chosen point to the m-th nearest other point of the whole table.

    Every task hands on the m + 1 smallest distances of each chosen point, itself included.
    """

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.full((len(chosen), m + 1), np.inf)
        for batch in batches:
            near = nearest_distances(chosen, matrix(batch.column(0), dim), m + 1)
            held = np.partition(np.concatenate([held, near], axis=1), m, axis=1)[:, : m + 1]
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(chosen)), "near": pa.array(list(held), pa.list_(pa.float64()))})

    def merge(group: pa.Table) -> pa.Table:
        near = np.partition(group["near"].combine_chunks().flatten().to_numpy(), m)
        return pa.table({"place": group["place"][:1], "score": [float(near[m] ** 0.5)]})

    found = pts.select("features").mapInArrow(smallest, "place long, near array<double>").groupBy("place").applyInArrow(merge, "place long, score double")
    scores = np.full(len(chosen), np.inf)
    for row in found.collect():
        scores[row["place"]] = row["score"]
    return scores


def unusual_points(pts: DataFrame, dim: int, m: int = 10, n: int = 100, id_col: str = "event_id") -> DataFrame:
    """The ``n`` points of ``id_col`` and features with the highest score: rank, id and score.

    Scores are rounded to 6 decimals, equal ones ordered by id.  Equal points are separate.
    With at most ``m`` points there is no result.  The driver holds up to SCORED_AT_ONCE
    points and the scores of those tried.
    """
    if m < 1 or n < 1:
        raise ValueError(f"m and n must be positive, got {m} and {n}")
    pts = stored(pts.select(id_col, "features"), "points")
    schema = pts.select(id_col).schema.add("score", "double")
    n_points = pts.count()
    if n_points <= m:
        return rank_top(pts.sparkSession.createDataFrame([], schema), n, [F.desc("score"), id_col], [id_col, "score"])
    bounds = stored(upper_bounds(pts, n_points, m, id_col, dim), "score_bounds")
    best: list[tuple[float, int]] = []
    order = [F.desc("bound"), F.col(id_col)]
    rest = bounds
    while chosen := rest.orderBy(*order).limit(SCORED_AT_ONCE).collect():
        scores = exact_scores(pts, np.array([r["features"] for r in chosen]), m, dim)
        best = sorted([*best, *((-round(float(s), 6), r[id_col]) for s, r in zip(scores, chosen, strict=True))])[:n]
        last = chosen[-1]
        if len(best) == n and last["bound"] ** 0.5 < -best[-1][0] - 1e-6:
            break
        rest = bounds.where((F.col("bound") < last["bound"]) | ((F.col("bound") == last["bound"]) & (F.col(id_col) > last[id_col])))
    found = pts.sparkSession.createDataFrame([(i, -s) for s, i in best], schema)
    return rank_top(found, n, [F.desc("score"), F.col(id_col)], [id_col, "score"])
