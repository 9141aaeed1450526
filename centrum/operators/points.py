"""Labelled and unlabelled points: validation and adapters to one layout.

Operators on points use an ``ARRAY<DOUBLE>`` column ``features`` of a known
dimension, an integer ``cluster`` label where there is one, and an id column
(used as the sample id by the hash draw).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.vectors import invalid_vector_reason

MEASUREMENT_DIM = 10


def invalid_pickups(df: DataFrame) -> DataFrame:
    """Pickups that cannot serve as labelled points: pickup_id, reason."""
    no_coords = F.col("lat").isNull() | F.col("lon").isNull()
    reason = F.when(no_coords, F.lit("null_coordinates")).otherwise(F.lit("null_zone"))
    return df.where(no_coords | F.col("zone").isNull()).select("pickup_id", reason.alias("reason"))


def pickup_points(df: DataFrame) -> DataFrame:
    """Valid pickups as points: pickup_id, cluster (zone), features [lat, lon], lat, lon."""
    valid = df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("zone").isNotNull())
    return valid.select(
        "pickup_id",
        F.col("zone").alias("cluster"),
        F.array(F.col("lat"), F.col("lon")).alias("features"),
        "lat",
        "lon",
    )


def invalid_vectors(df: DataFrame, id_col: str, features: str, dim: int) -> DataFrame:
    """Rows whose vector is not a ``dim``-dimensional point: id, reason, n_values."""
    reason = invalid_vector_reason(F.col(features), dim)
    n_values = F.when(F.col(features).isNotNull(), F.size(features)).cast("int")
    return (
        df.select(id_col, reason.alias("reason"), n_values.alias("n_values"))
        .where(F.col("reason").isNotNull())
    )


def valid_vectors(df: DataFrame, id_col: str, features: str, dim: int) -> DataFrame:
    """Rows whose vector is a ``dim``-dimensional point: id, features (as doubles)."""
    reason = invalid_vector_reason(F.col(features), dim)
    return df.where(reason.isNull()).select(
        id_col, F.col(features).cast("array<double>").alias("features")
    )


def invalid_measurements(df: DataFrame, dim: int = MEASUREMENT_DIM) -> DataFrame:
    """Measurement rows that cannot serve as points: event_id, reason, n_values."""
    return invalid_vectors(df, "event_id", "features", dim)


def measurement_points(df: DataFrame, dim: int = MEASUREMENT_DIM) -> DataFrame:
    """Valid measurement vectors: event_id, features."""
    return valid_vectors(df, "event_id", "features", dim)


def usual_length(df: DataFrame, features: str) -> int:
    """The most common array length among non-null vectors (ties: the shorter)."""
    row = (
        df.where(F.col(features).isNotNull())
        .groupBy(F.size(features).alias("n"))
        .count()
        .orderBy(F.col("count").desc(), F.col("n").asc())
        .first()
    )
    if row is None:
        raise ValueError("no vectors to take a length from")
    return int(row["n"])


def common_length(df: DataFrame, features: str = "features") -> int:
    """The length that all vectors share, 0 without vectors; differing lengths or a NaN are an error."""
    found = df.agg(
        F.min(F.size(features)).alias("least"), F.max(F.size(features)).alias("most"), F.count_if(F.exists(features, F.isnan)).alias("n_nan")
    ).first()
    if found["least"] != found["most"] or found["n_nan"]:
        raise ValueError(f"points have {found['least']} to {found['most']} values, and {found['n_nan']} hold NaN")
    return found["least"] or 0


def embedding_points(
    df: DataFrame, dim: int | None = None, require_label: bool = True
) -> tuple[DataFrame, int]:
    """Valid embeddings: (vec_id, cluster, features), and the dimension used.

    The dimension defaults to the table's most common vector length.  Rows
    without a label are dropped only when ``require_label`` is set.
    """
    if dim is None:
        dim = usual_length(df, "embedding")
    keep = invalid_vector_reason(F.col("embedding"), dim).isNull()
    if require_label:
        keep = keep & F.col("label").isNotNull()
    points = df.where(keep).select(
        "vec_id",
        F.col("label").alias("cluster"),
        F.col("embedding").cast("array<double>").alias("features"),
    )
    return points, dim


def lowest_id_points(df: DataFrame, id_col: str, k: int, features: str = "features") -> list[list[float]]:
    """Features of the ``k`` rows with the smallest ids, in id order (at most k rows)."""
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    rows = df.orderBy(F.col(id_col).asc()).limit(k).select(features).collect()
    return [list(map(float, r[0])) for r in rows]
