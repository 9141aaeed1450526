"""Exact top-k search by inner product with a Voronoi join.

Vectors are grouped by their nearest pivot.  A group is summed up by its size and the
largest distance from its pivot, which bound every inner product with it from both
sides.  For each query the lower bounds give a score that k candidates surely reach,
and the query goes only to groups whose upper bound reaches it too.  Groups and their
queries are cut into blocks, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.llm.storage import stored

PIVOTS = 64
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def integer_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and each component as floor(scale * x).

    Vectors that are null or hold a null, NaN or infinite component are left out, and a
    repeated vec_id is taken once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
        .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
        .dropDuplicates(["vec_id"])
    )


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def top(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, ties to the first column."""
    n = scores.shape[1]
    order = scores.astype(np.int64) * n + np.arange(n - 1, -1, -1)
    return np.argpartition(-order, min(k, n) - 1, axis=1)[:, : min(k, n)]


def top_k(table: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank, vec_id and score of the k best partners of every ``every``-th vec_id.

    Scores are inner products of the integer vectors; a vector isn't its own partner, and
    ties go to the smaller vec_id.  With fewer than k partners all are returned.
    """
    vectors = stored(integer_vectors(table, scale), "integer_vectors")
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    width = int(vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0])
    pivots = np.zeros((len(chosen), width))
    for i, vector in enumerate(chosen["vector"]):
        pivots[i, : len(vector)] = vector

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("vector"), width)
            gaps = (values**2).sum(axis=1)[:, None] - 2 * values @ pivots.T + (pivots**2).sum(axis=1)
            near = np.argmin(gaps, axis=1)
            far = np.sqrt(((values - pivots[near]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "pivot": near.astype(np.int32), "distance": far})

    grouped = stored(vectors.mapInArrow(assign, "vec_id long, vector array<double>, pivot int, distance double"), "voronoi_groups")
    summary = grouped.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).orderBy("pivot").toPandas()
    present, size, radius = (summary[c].to_numpy() for c in ("pivot", "n", "radius"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("vector"), width)
            middle, reach = values @ pivots[present].T, np.linalg.norm(values, axis=1)[:, None] * radius + 1
            order = np.argsort(reach - middle, axis=1)
            enough = np.cumsum(size[order], axis=1) > k
            last = np.where(enough.any(axis=1), np.argmax(enough, axis=1), len(present) - 1)
            surely = np.take_along_axis(middle - reach, np.take_along_axis(order, last[:, None], 1), 1)
            query, group = np.nonzero((middle + reach >= surely) | ~enough.any(axis=1)[:, None])
            taken = pa.array(query)
            yield pa.RecordBatch.from_pydict({"query_id": batch.column("vec_id").take(taken), "query": batch.column("vector").take(taken), "pivot": present[group].astype(np.int32)})

    queries = stored(
        grouped.where(F.col("vec_id") % every == 0).select("vec_id", "vector").mapInArrow(route, "query_id long, query array<double>, pivot int"), "routed_queries"
    )
    blocks = F.broadcast(
        grouped.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("vector_blocks"))
        .join(queries.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("query_blocks")), "pivot")
    )
    keys = ["pivot", "vector_block", "query_block"]

    def dealt(rows: DataFrame, id_col: str, own: str, other: str) -> DataFrame:
        """Put each row into a block of its own side, once for every block of the other."""
        return (
            rows.join(blocks, "pivot").withColumn(own, F.pmod(F.xxhash64(id_col), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
        )

    left = dealt(queries, "query_id", "query_block", "vector_block").select(*keys, "query_id", "query")
    right = dealt(grouped, "vec_id", "vector_block", "query_block").select(*keys, "vec_id", "vector")

    def solve(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("vec_id")
        ids, asking = held["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        if len(ids) and len(asking):
            scores = matrix(asked["query"].combine_chunks(), width) @ matrix(held["vector"].combine_chunks(), width).T
            best = top(scores, k + 1)
            query = np.repeat(np.arange(len(asking)), best.shape[1])
            best = best.ravel()
            other = ids[best] != asking[query]
            query, best = query[other], best[other]
            out = [asking[query], ids[best], scores[query, best].astype(np.int64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
