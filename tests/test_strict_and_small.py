"""Malformed numbers, tables without rows, ratings from files, users with very many rows, slow starts of streams."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.operators import ratings as R
from centrum.plans import feed, measurements
from centrum.sources.tables import SCHEMAS
from centrum.sources.text_files import read_labeled_points, read_points
from centrum.streaming import jobs
from centrum.streaming.sources import read_table_stream, run_to_end


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_points_that_are_not_numbers_fail(spark, tmp_path, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for i, (line, read) in enumerate([("1.0 abc", read_points), ("1.5d 2", read_points), ("1  2", read_points), ("1,2,x", read_labeled_points), ("1,,3", read_labeled_points)]):
            spark.createDataFrame([(line,)], "value string").write.text(f"{tmp_path}/{i}")
            with pytest.raises(Exception, match="not a"):
                read(spark, f"{tmp_path}/{i}").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_feed_without_lines(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["rating_lines"]).write.parquet(f"{tmp_path}/rating_lines.parquet")
    for query in (feed.rating_feed_load, feed.rating_feed_rejects, feed.top_products_from_feed):
        assert query(spark, str(tmp_path)).collect() == []


def test_distance_without_points(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["measurements"]).write.parquet(f"{tmp_path}/measurements.parquet")
    assert measurements.squared_distance(spark, str(tmp_path)).collect() == []


def test_top_products_of_text_files(spark, tmp_path):
    # Ratings made up for the test: means are 3 for u1 and 4 for u2.
    lines = ["﻿p1,u1,5,1", "p2,u1,1", "p3,u2,4.", "p2,u2,five", "", "p4,u1,3,x,y"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{tmp_path}/in")
    found = feed.top_products_from_files(spark, f"{tmp_path}/in", 3, 2, f"{tmp_path}/out").collect()
    assert [tuple(r) for r in found] == [(1, "p1", 2.0), (2, "p3", 0.0), (3, "p4", 0.0)]
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() == 2


def test_join_splits_a_user_with_very_many_ratings(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        user = F.when(F.col("id") % 3 > 0, "many").otherwise(F.concat(F.lit("u"), F.col("id")))
        rows = spark.range(0, 60_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("product_id"), user.alias("user_id"), (F.col("id") % 5).cast("double").alias("rating"))
        joined = R.normalized_ratings(rows, keep=("product_id",))
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_online_kmeans_waits_for_enough_points(spark, tmp_path):
    points = np.random.default_rng(4).normal(0, 1, (12, 10)).round(3).tolist()
    frame = spark.createDataFrame([(i, p, None) for i, p in enumerate(points)], "event_id long, features array<double>, recorded_at timestamp")
    for i in range(4):
        frame.where(F.col("event_id") % 4 == i).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    stream = read_table_stream(spark, f"{tmp_path}/in", SCHEMAS["measurements"], 1)
    run_to_end(jobs.kmeans_stream(stream, 6, f"{tmp_path}/model", f"{tmp_path}/checkpoint"))
    model = jobs.SnapshotTable(spark, f"{tmp_path}/model", jobs.CENTERS).read().collect()
    assert len(model) == 6 and sum(r["weight"] for r in model) == 12
    whole = sum(np.array(r["center"]) * r["weight"] for r in model)
    assert np.allclose(whole, np.sum(points, axis=0))
