"""Vector expressions over ``ARRAY<DOUBLE>`` columns.

Points, centres and per-cluster values are handed to the tasks as data, never as
text of the query, so plans and generated code have the same size for any number
of clusters and dimensions.  Distances to all of them are array operations over
whole Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Arrays as rows of a matrix; rows of another length, or null, become NaN.

    The optimizer may evaluate a function before the filter that drops such rows.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False), nan=-1).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.full((len(column), width), np.nan)
    out[lengths == width] = values[np.repeat(lengths == width, np.maximum(lengths, 0))].reshape(-1, width)
    return out


def as_lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, (n + 1) * width, width, dtype=np.int32) if width else np.zeros(n + 1, np.int32), values.ravel())


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of every row to every point, from the differences themselves."""
    out = np.empty((len(rows), len(points)))
    for i, point in enumerate(points):
        out[:, i] = ((rows - point) ** 2).sum(axis=1)
    return out


def squared_distance_to(features: str, point: Sequence[float]) -> Column:
    """Squared Euclidean distance from array column ``features`` to a fixed point."""
    return nearest_point(features, [point])["sq_dist"]


def nearest_point(features: str, points: Sequence[Sequence[float]]) -> Column:
    """STRUCT of cluster, the index of the nearest point (the lowest on a tie), and sq_dist."""
    held = np.array(points, np.float64)

    @F.arrow_udf("cluster int, sq_dist double")
    def nearest(column: pa.Array) -> pa.Array:
        distances = squared_distances(matrix(column, held.shape[1]), held)
        best = np.argmin(distances, axis=1)
        found = distances[np.arange(len(best)), best]
        return pa.StructArray.from_arrays([pa.array(best, pa.int32()), pa.array(found, mask=np.isnan(found))], ["cluster", "sq_dist"])

    return nearest(F.col(features))


def lookup(key: str, values: Mapping[int, float | int], cast: str) -> Column:
    """The value of an integer key, null for unknown keys.

    The values travel in two strings, which the optimizer turns into one map.
    """
    if not values:
        return F.lit(None).cast(cast)
    keys, held = (F.split(F.lit(",".join(map(repr, x))), ",") for x in zip(*sorted(values.items()), strict=True))
    return F.try_element_at(F.map_from_arrays(keys.cast("array<bigint>"), held.cast(f"array<{cast}>")), F.col(key).cast("bigint"))


def invalid_vector_reason(features: Column, dim: int) -> Column:
    """Why a vector cannot serve as a ``dim``-dimensional point, else null.

    The first that applies of 'null_vector', 'wrong_length', 'null_value' and
    'nan_value'.
    """
    return (
        F.when(features.isNull(), F.lit("null_vector"))
        .when(F.size(features) != dim, F.lit("wrong_length"))
        .when(F.exists(features, lambda x: x.isNull()), F.lit("null_value"))
        .when(F.exists(features, lambda x: F.isnan(x)), F.lit("nan_value"))
    )


def is_finite_point(values: Sequence[float]) -> bool:
    """Whether every value is a finite number (driver-side parameter check)."""
    return all(v is not None and math.isfinite(v) for v in values)
