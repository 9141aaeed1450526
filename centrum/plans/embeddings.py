"""Jobs over the shared labelled embeddings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators import kmeans as KM
from centrum.operators import points as P
from centrum.operators import sampling as S
from centrum.operators import silhouette as SH
from centrum.sources.tables import read_named

ID = "vec_id"


def silhouette_report_embeddings(spark: SparkSession, folder: str, t: float = 20, seed: int = 42) -> DataFrame:
    """Sample-based, exact-sample and exact whole-table silhouettes of the embedding labels."""
    pts, dim = P.embedding_points(read_named(spark, folder, "embeddings"))
    pts = KM.persisted(pts)
    try:
        design = S.design_sample(pts, t, seed)
        report = SH.silhouette_report(pts, design, dim, ID).first()
        full = SH.silhouette_exact(pts, dim).first()
    finally:
        pts.unpersist()
    row = (report["approx_full"], report["exact_sample"], full["silhouette"],
           report["n_points"], report["n_sampled"], report["n_unsampled_clusters"])
    schema = ("approx_full double, exact_sample double, exact_full double, "
              "n_points long, n_sampled long, n_unsampled_clusters int")
    return spark.createDataFrame([row], schema)


def kmeans_fixed_start_embeddings(spark: SparkSession, folder: str, k: int = 4, iterations: int = 3) -> DataFrame:
    """Fixed-start Lloyd k-means of the embeddings from the k lowest vec_ids."""
    pts, dim = P.embedding_points(read_named(spark, folder, "embeddings"), require_label=False)
    pts = KM.persisted(pts.select(ID, F.col("features")))
    try:
        start = P.lowest_id_points(pts, ID, k)
        result = KM.lloyd_kmeans(pts, start, iterations, dim)
    finally:
        pts.unpersist()
    return result.to_frame(spark)
