"""Readers, reload-safe loads, incremental merges and streaming restarts."""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from centrum.operators import ratings as R
from centrum.operators import words as W
from centrum.plans import feed, incremental, text
from centrum.sources.sinks import SnapshotTable
from centrum.sources.tables import POSTS, RATINGS, read_named
from centrum.sources.text_files import read_labeled_points, read_lines, read_points
from centrum.streaming import jobs as J
from centrum.streaming.sources import read_table_stream, run_to_end


def scratch():
    return tempfile.mkdtemp(prefix="centrum-test-")


def write_bytes(folder, name, data: bytes, packed=False):
    path = os.path.join(folder, name)
    with (gzip.open if packed else open)(path, "wb") as fh:
        fh.write(data)


def test_read_lines_endings_and_gzip(spark):
    folder = scratch()
    write_bytes(folder, "a.txt", b"one\r\ntwo\rthree\n\n  spaced \t\n")
    write_bytes(folder, "b.txt.gz", "café \U0001F600\nlast".encode(), packed=True)
    got = sorted(r["text"] for r in read_lines(spark, folder, num_partitions=3).collect())
    assert got == sorted(["one", "two", "three", "", "  spaced \t", "café \U0001F600", "last"])


def test_read_labeled_points(spark):
    folder = scratch()
    write_bytes(folder, "p.txt", b"1.5,-2.0,3\n41.1483,-72.7829,0\n")
    got = sorted((tuple(r["features"]), r["cluster"]) for r in read_labeled_points(spark, folder).collect())
    assert got == [((1.5, -2.0), 3), ((41.1483, -72.7829), 0)]


@pytest.mark.parametrize("line", [b"1.5\n", b"1.5,abc,2\n", b"1.5,2.5,x\n"])
def test_read_labeled_points_fails_on_malformed(spark, line):
    folder = scratch()
    write_bytes(folder, "p.txt", b"1,2,3\n" + line)
    with pytest.raises(Exception):
        read_labeled_points(spark, folder).collect()


def test_read_points_keep_and_drop_last(spark):
    folder = scratch()
    write_bytes(folder, "v.txt", b"1 2 3  \n4 NaN 6\n")
    full = sorted(tuple(r["features"]) for r in read_points(spark, folder).collect())
    assert full[0] == (1.0, 2.0, 3.0) and full[1][0] == 4.0 and full[1][2] == 6.0
    cut = sorted(tuple(r["features"]) for r in read_points(spark, folder, drop_last=True).collect())
    assert cut[0] == (1.0, 2.0) and len(cut[1]) == 2
    bad = scratch()
    write_bytes(bad, "v.txt", b"1 two 3\n")
    with pytest.raises(Exception):
        read_points(spark, bad).collect()


def test_feed_load_rerun_adds_nothing(spark, sf0001):
    target = os.path.join(scratch(), "feed")
    lines = read_named(spark, sf0001, "rating_lines")
    store = feed.load_feed(spark, lines, target)
    first = store.ratings().count()
    feed.load_feed(spark, lines, target)
    again = feed.load_feed(spark, lines, target)
    ids = again.ratings().select("line_id")
    assert ids.count() == first and ids.distinct().count() == first
    rejects = again.rejects().count()
    assert first + rejects == lines.count()


def test_snapshot_merge_is_idempotent(spark):
    store = SnapshotTable(spark, os.path.join(scratch(), "t"), incremental.WORD_COUNTS)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n long")
    add = lambda current, _keys: current.unionByName(batch).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    assert store.merge("day-1", add) == ["day-1"]
    assert store.merge("day-1", add) == []
    reopened = SnapshotTable(spark, store.root, incremental.WORD_COUNTS)
    assert reopened.merge(["day-1", "day-2"], add) == ["day-2"]
    assert dict(map(tuple, reopened.read().collect())) == {"a": 2, "b": 4}


def sorted_rows(df, places=9):
    return sorted(tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in df.collect())


def split_table(spark, folder, name, schema, ts, parts=4):
    """Write a table as several files, one per time slice, for a multi-batch stream."""
    out = os.path.join(scratch(), name)
    df = read_named(spark, folder, name)
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(10**6 * 3600 * 24 * 50)).cast("int")
    df.withColumn("_slice", bucket).repartition(parts, "_slice").drop("_slice").write.parquet(out)
    return out


def test_streaming_word_count_survives_restart(spark, sf0001):
    source = split_table(spark, sf0001, "posts", POSTS, "posted_at")
    root = scratch()
    target, checkpoint = os.path.join(root, "table"), os.path.join(root, "ckpt")
    first = J.word_count_stream(read_table_stream(spark, source, POSTS, max_files_per_trigger=1), target, checkpoint, trigger_once=False)
    first.processAllAvailable()
    first.stop()
    # a restart on the same checkpoint finds nothing new and counts nothing twice
    run_to_end(J.word_count_stream(read_table_stream(spark, source, POSTS, max_files_per_trigger=1), target, checkpoint))
    got = incremental.word_totals(spark, target).totals()
    assert sorted_rows(got) == sorted_rows(W.word_count(read_named(spark, sf0001, "posts")))


def test_streaming_top_products_multi_batch(spark, sf0001):
    source = split_table(spark, sf0001, "ratings", RATINGS, "loaded_at")
    root = scratch()
    query = J.top_products_stream(read_table_stream(spark, source, RATINGS, max_files_per_trigger=1), os.path.join(root, "t"), os.path.join(root, "c"))
    run_to_end(query)
    got = SnapshotTable(spark, os.path.join(root, "t", "top"), incremental.TOP_PRODUCTS).read()
    expected = R.top_products(read_named(spark, sf0001, "ratings"), 10)
    assert sorted_rows(got) == sorted_rows(expected)


def test_batches_count_once_and_only_write_their_own_rows(spark):
    store = incremental.word_totals(spark, os.path.join(scratch(), "t"))
    day = lambda *words: spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    assert store.commit("1", day("a", "b", "a")) and not store.commit("1", day("a")) and store.commit("2/x", day("c"))
    sizes = sorted(len(spark.read.parquet(os.path.join(store.root, "parts", "0", run)).collect()) for run in os.listdir(os.path.join(store.root, "parts", "0")))
    assert sizes == [1, 2]
    for _ in range(2):
        store.compact()
        assert sorted_rows(store.totals()) == [("a", 2), ("b", 1), ("c", 1)]
    assert not store.commit("2/x", day("c")) and store.commit("3", day("c"))
    assert sorted_rows(store.totals()) == [("a", 2), ("b", 1), ("c", 2)]


def test_batches_added_together_count_once_each(spark):
    store = incremental.word_totals(spark, os.path.join(scratch(), "t"))
    rows = spark.createDataFrame([("1", "a", 1), ("2", "a", 1), ("2/x", "a", 5), ("2/x", "b", 1)], "batch string, word string, n long")
    rows_of = lambda new: rows.where(F.col("batch").isin(new))
    # The last batch has no rows, but is done as well.
    assert store.commit_each(["1", "2/x", "4"], rows_of) == ["1", "2/x", "4"]
    assert sorted_rows(store.totals()) == [("a", 6), ("b", 1)]
    assert store.commit_each(["4", "2", "2/x", "2"], rows_of) == ["2"] and store.commit_each(["1"], rows_of) == []
    os.remove(os.path.join(store.root, "batches", "batch-2%2Fx"))
    assert sorted_rows(store.totals()) == [("a", 2)]
    assert store.commit_each(["1", "2/x"], rows_of) == ["2/x"]
    assert sorted_rows(store.totals()) == [("a", 7), ("b", 1)]


def test_top_products_are_current_after_every_day(spark, sf0001):
    table = read_named(spark, sf0001, "ratings")
    root, days = scratch(), incremental.batch_dates(table, "loaded_at")[:7]
    # Batches come in any order, alone or several at a time.
    runs = [days[3:4], [days[5], days[0], days[6]], days[1:5]]
    pairs, users = incremental.pair_maxima(spark, f"{root}/pairs"), incremental.user_totals(spark, f"{root}/users")
    seen = []
    for run in runs:
        top = SnapshotTable(spark, f"{root}/top", incremental.TOP_PRODUCTS)
        incremental.refresh_top_products(pairs, users, top, run, incremental.days_of(table, "loaded_at"), 10)
        seen += [day for day in run if day not in seen]
    assert top.latest_version() == len(seen) == 7
    for i in range(1, 8):
        top._latest = i
        assert sorted_rows(top.read()) == sorted_rows(R.top_products(incremental.rows_of_days(table, "loaded_at", seen[:i]), 10))


def test_snapshot_merge_survives_a_stop_before_its_markers(spark):
    root = os.path.join(scratch(), "t")
    batch = spark.createDataFrame([("a", 1)], "word string, n long")
    add = lambda current, _keys: current.unionByName(batch).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    for i in range(1, 6):
        assert SnapshotTable(spark, root, incremental.WORD_COUNTS).merge(f"day/{i}", add) == [f"day/{i}"]
    os.remove(os.path.join(root, "_log", "keys", "key-day%2F5"))
    reopened = SnapshotTable(spark, root, incremental.WORD_COUNTS)
    assert reopened.merge("day/5", add) == [] and reopened.latest_version() == 5
    assert sorted_rows(reopened.read()) == [("a", 5)]


def test_corpus_summary_is_written_after_a_stop_between_its_writes(spark, sf0001, monkeypatch):
    source = split_table(spark, sf0001, "posts", POSTS, "posted_at")
    target, checkpoint = os.path.join(scratch(), "t"), os.path.join(scratch(), "c")
    run = lambda: run_to_end(J.corpus_summary_stream(read_table_stream(spark, source, POSTS, max_files_per_trigger=1), target, checkpoint))

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(J, "write_table", stop)
        with pytest.raises(Exception):
            run()
    run()
    want = sorted_rows(text.corpus_summary_job(spark, sf0001))
    assert sorted_rows(spark.read.parquet(f"{target}/summary")) == want
