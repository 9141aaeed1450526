"""Streaming reads of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from centrum.session import is_directory


def read_table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of the Parquet table at ``path`` (a folder, or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, re-raising its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
