"""Fixed schemas of the input tables and a reader that applies them.

Reading with a declared schema (no inference) keeps jobs stable when files
change, and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RATING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PICKUPS = T.StructType([
    T.StructField("pickup_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("zone", T.IntegerType()),
    T.StructField("picked_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

MEASUREMENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("recorded_at", T.TimestampType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

LINEITEM_RATINGS = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_quantity", T.DoubleType()),
])

ORDERS_CUSTOMERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
])

SCHEMAS = {
    "ratings": RATINGS,
    "rating_lines": RATING_LINES,
    "pickups": PICKUPS,
    "measurements": MEASUREMENTS,
    "posts": POSTS,
    "documents": DOCUMENTS,
    "embeddings": EMBEDDINGS,
    "lineitem": LINEITEM_RATINGS,
    "orders": ORDERS_CUSTOMERS,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema (extra stored columns are skipped)."""
    return spark.read.schema(schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    """The path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return read_table(spark, table_path(folder, name), SCHEMAS[name])
