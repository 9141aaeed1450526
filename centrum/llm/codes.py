"""Compression of vectors to a few bytes by codebooks, with exact integer arithmetic.

Vectors become whole numbers and are cut into equal parts.  Each part position has its own
codebook, fitted by k-means rounds; a vector's code lists the nearest entry of every part.

The search for the nearest entry skips most distances.  A few fixed pivots per part
position are chosen at the start, and the distances of all parts to them are computed once
and stored.  In each round the entries' own distances to the pivots are new; for every part
and entry the difference of the two is a lower bound of their distance.  Entries are tried
in order of that bound, and a part is done when the next bound exceeds its best distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.functions.vectors import as_lists, matrix
from centrum.llm.storage import stored

PIVOTS = 3
#: Pivot distances are stored as 32-bit floats, so bounds are lowered by this share of them.
ROUNDING = 1e-6


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def whole_numbers(vectors: np.ndarray, scale: int, parts: int) -> np.ndarray:
    """floor(scale * x) of all components, as rows of parts; numbers whose squares could overflow are refused."""
    scaled = np.floor(scale * vectors)
    width = vectors.shape[1] // parts
    if scaled.size and np.abs(scaled).max() > 2**30 / np.sqrt(width):
        raise ValueError(f"components up to {np.abs(vectors).max()} are too large for exact distances at scale {scale}")
    return scaled.astype(np.int64).reshape(len(vectors), parts, width)


def squared(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=-1)


def far_apart(entries: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the entries of one part: the first, then always the one furthest from those taken."""
    taken = [0]
    nearest = squared(entries - entries[0])
    while len(taken) < n and nearest.max() > 0:
        taken.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, squared(entries - entries[taken[-1]]))
    return entries[taken + [taken[-1]] * (n - len(taken))]


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of each point (the lowest on a tie), its squared distance, and how many distances it took."""
    of_entries = np.sqrt(squared(entries[:, None] - pivots[None]))
    bounds = np.zeros((len(points), len(entries)))
    for p in range(len(pivots)):
        one, other = to_pivots[:, p, None].astype(np.float64), of_entries[None, :, p]
        bounds = np.maximum(bounds, np.abs(one - other) - ROUNDING * (one + other))
    bounds *= bounds
    order = np.argsort(bounds, axis=1, kind="stable")
    best = order[:, 0].copy()
    distance = squared(points - entries[best])
    rows, computed = np.arange(len(points)), len(points)
    for place in range(1, len(entries)):
        rows = rows[bounds[rows, order[rows, place]] <= distance[rows]]
        if not len(rows):
            break
        tried = order[rows, place]
        found = squared(points[rows] - entries[tried])
        computed += len(rows)
        better = (found < distance[rows]) | ((found == distance[rows]) & (tried < best[rows]))
        best[rows[better]], distance[rows[better]] = tried[better], found[better]
    return best, distance, computed


def held_parts(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts and pivot distances stored for a batch of vectors."""
    parts, _, width = books.shape
    values = batch.column("parts").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, parts, width)
    return values, batch.column("to_pivots").flatten().to_numpy(zero_copy_only=False).reshape(-1, parts, PIVOTS)


def prepared(kept: DataFrame, vector: str, scale: int, parts: int, pivots: np.ndarray) -> DataFrame:
    """All other columns, the parts as whole numbers and their distances to the pivots."""
    others = [c for c in kept.columns if c != vector]
    width = parts * pivots.shape[2]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(matrix(batch.column(vector), width), scale, parts)
            distances = np.sqrt(squared(values[:, :, None] - pivots[None])).astype(np.float32)
            columns = [*(batch.column(c) for c in others), as_lists(values.reshape(-1, width).astype(np.int32)), as_lists(distances.reshape(-1, parts * PIVOTS))]
            yield pa.RecordBatch.from_arrays(columns, [*others, "parts", "to_pivots"])

    schema = T.StructType([kept.schema[c] for c in others]).add("parts", T.ArrayType(T.IntegerType())).add("to_pivots", T.ArrayType(T.FloatType()))
    return kept.select(*others, vector).mapInArrow(cut, schema)


def moved_entries(held: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of the parts nearest to it; entries without any stay.

    Every task adds up its own parts, so the shuffle carries one row per component and task.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            values, to_pivots = held_parts(batch, books)
            for part in range(len(books)):
                best = nearest_entries(values[:, part], to_pivots[:, part], books[part], pivots[part])[0]
                np.add.at(totals[part], best, np.column_stack([values[:, part], np.ones(len(best), np.int64)]))
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])

    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for row in held.select("parts", "to_pivots").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals.ravel()[row["place"]] = row["total"]
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def coded(held: DataFrame, books: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """All other columns, the code (one byte per part) and the summed squared distance to its entries."""
    others = [c for c in held.columns if c not in ("parts", "to_pivots")]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, to_pivots = held_parts(batch, books)
            found = [nearest_entries(values[:, p], to_pivots[:, p], books[p], pivots[p])[:2] for p in range(len(books))]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)], [*others, "code", "error"])

    return held.mapInArrow(assign, T.StructType([held.schema[c] for c in others]).add("code", "binary").add("error", "long"))


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ("label",), parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """The coded vectors and the codebooks they refer to (parts x entries x components).

    The rows have ``id_col``, the columns ``keep``, code and error.  Codebooks start from the
    vectors of the ``entries`` smallest ids.  Vectors that are null or hold a null or non-finite
    component, and those of another length than the one of the smallest id, take no part; rows
    that repeat an id count separately.  No usable vector gives no rows and empty codebooks.
    """
    if not 1 <= entries <= 256 or parts < 1 or rounds < 0 or scale < 1:
        raise ValueError("a code has 1 to 256 entries, at least one part and scale, and no negative number of rounds")
    rows = vectors.where(usable(vector) & F.col(id_col).isNotNull()).select(id_col, *keep, vector)

    def smallest(df: DataFrame) -> list[list[float]]:
        return [row[0] for row in df.orderBy(id_col, vector).limit(entries).select(vector).collect()]

    first = smallest(rows)
    width = len(first[0]) if first else 0
    if width % parts or (first and not width):
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    kept = rows.where(F.size(vector) == width)
    if any(len(v) != width for v in first):
        first = smallest(kept)
    if not first:
        schema = T.StructType([kept.schema[c] for c in (id_col, *keep)]).add("code", "binary").add("error", "long")
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    books = whole_numbers(np.array(first, np.float64), scale, parts).transpose(1, 0, 2)
    pivots = np.stack([far_apart(book, PIVOTS) for book in books])
    held = stored(prepared(kept, vector, scale, parts, pivots), "vector_parts")
    for _ in range(rounds):
        books = moved_entries(held, books, pivots)
    return coded(held, books, pivots), books


def compression_report(vectors: DataFrame) -> DataFrame:
    """vec_id, code in hexadecimal, error, the error of all vectors of the same label, and a digest of the codebooks."""
    found, books = compress(vectors)
    rows = stored(found, "vector_codes")
    totals = stored(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
