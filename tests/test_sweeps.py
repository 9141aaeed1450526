"""Clusterings over a range of k and silhouettes of points from files, against pairwise NumPy scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.functions.draws import hash_draw
from centrum.operators import kmeans
from centrum.operators import ratings as R
from centrum.plans import measurements, point_files

BLOBS = [(0.0, 0.0, 0.0), (50.0, 0.0, 10.0), (0.0, 80.0, -20.0)]


def silhouette(x, labels, sampled, divisor):
    """Mean score of all points, from every pairwise distance to the sampled ones."""
    names = np.unique(labels)
    distances = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    sums = np.stack([distances[:, (labels == c) & sampled].sum(axis=1) / divisor(c) for c in names], axis=1)
    own = names.searchsorted(labels)
    a = sums[np.arange(len(x)), own]
    sums[np.arange(len(x)), own] = np.inf
    b = sums.min(axis=1)
    return float(np.mean(np.where(np.maximum(a, b) == 0, 0, (b - a) / np.where(np.maximum(a, b) == 0, 1, np.maximum(a, b)))))


def nearest(x, centers):
    distances = ((x[:, None, :] - np.array(centers)[None, :, :]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


@pytest.fixture(scope="module")
def vectors(spark, sf0001):
    """The valid measurement vectors and each one's draw for the seed 42."""
    rows = measurements.points(spark, sf0001).select("features", hash_draw(42, F.col("event_id")).alias("u")).collect()
    return np.array([r["features"] for r in rows]), np.array([r["u"] for r in rows])


def sample_based(x, u, labels, t):
    sizes = {c: int((labels == c).sum()) for c in np.unique(labels)}
    sampled = u <= np.array([min(t / sizes[c], 1) for c in labels])
    return silhouette(x, labels, sampled, lambda c: min(t, sizes[c])), sampled


def test_every_k_is_scored_by_its_written_centres(spark, sf0001, vectors, tmp_path):
    x, u = vectors
    found = measurements.k_sweep_job(spark, sf0001, 2, 3, 5, 60, output=str(tmp_path)).collect()
    assert sorted(r["k"] for r in found) == [2, 3, 4]
    for r in found:
        model = spark.read.parquet(f"{tmp_path}/centers/k={r['k']}").orderBy("cluster").collect()
        labels, distances = nearest(x, [c["center"] for c in model])
        assert r["n_centers"] == len(model)
        assert r["cost"] == pytest.approx(distances.sum())
        assert r["silhouette"] == pytest.approx(sample_based(x, u, labels, 60 / r["k"])[0])


def test_both_silhouettes_of_fixed_start_clusters(spark, sf0001, vectors):
    x, u = vectors
    model = measurements.kmeans_fixed_start(spark, sf0001, 4, 5).orderBy("cluster").collect()
    labels, _ = nearest(x, [c["center"] for c in model])
    approx, sampled = sample_based(x, u, labels, 10)
    own = labels[sampled]
    exact = silhouette(x[sampled], own, np.ones(len(own), bool), lambda c: (own == c).sum())
    row = measurements.measurement_silhouette_report(spark, sf0001, 4, 5, 10).first()
    assert (row["approx_full"], row["exact_sample"]) == (pytest.approx(approx), pytest.approx(exact))
    assert (row["n_points"], row["n_sampled"]) == (len(x), sampled.sum())


def test_exact_sweep_and_best_clustering(spark, sf0001, vectors, tmp_path):
    x, _ = vectors
    points = measurements.best_k_clustering_job(spark, sf0001, 2, 3, 5, output=str(tmp_path)).join(measurements.points(spark, sf0001), "event_id").collect()
    model = spark.read.parquet(f"{tmp_path}/model").orderBy("cluster").collect()
    scores = {r["k"]: r["silhouette"] for r in spark.read.parquet(f"{tmp_path}/scores").collect()}
    x = np.array([r["features"] for r in points])
    labels, distances = nearest(x, [c["center"] for c in model])
    assert [r["cluster"] for r in points] == list(labels) and np.allclose([r["sq_dist"] for r in points], distances)
    score = silhouette(x, labels, np.ones(len(x), bool), lambda c: (labels == c).sum())
    assert max(scores.values()) == pytest.approx(score) == pytest.approx(scores[len(model)])
    fixed = {r["k"]: r["silhouette"] for r in measurements.k_sweep_exact_silhouette(spark, sf0001, 2, 3, 5).collect()}
    assert score >= max(fixed.values()) - 0.05


def write_lines(spark, lines, path):
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
    return path


def test_sweep_of_lines_finds_the_number_of_blobs(spark, tmp_path):
    rng = np.random.default_rng(5)
    # Blobs take turns, so the points of lowest id start one cluster in each.
    x = np.stack([rng.normal(center, 1.0, (30, 3)) for center in BLOBS], axis=1).reshape(-1, 3)
    lines = [" ".join(map(repr, [*map(float, p), i])) for i, p in enumerate(x)]
    there = write_lines(spark, lines, f"{tmp_path}/a")
    back = write_lines(spark, lines[::-1], f"{tmp_path}/b")
    one, two = ({r["k"]: r["silhouette"] for r in point_files.k_sweep_from_files(spark, path, 2, 3, 2, 30, partitions).collect()} for path, partitions in ((there, None), (back, 5)))
    assert max(one, key=one.get) == 3 and one[3] > 0.9
    assert two == pytest.approx(one)


@pytest.mark.parametrize("lines", [["1 2 0", "1 2 3 1"], ["1 x 0"], ["NaN 1 0"], ["1 2 0.5"]])
def test_sweep_fails_on_malformed_lines(spark, tmp_path, lines):
    with pytest.raises(Exception, match="not a|points have"):
        point_files.k_sweep_from_files(spark, write_lines(spark, lines, f"{tmp_path}/in"), 1, 1, 1)


def test_report_of_labelled_lines(spark, tmp_path):
    rng = np.random.default_rng(6)
    x = np.round(np.concatenate([rng.normal(center, 30.0, (n, 3)) for center, n in zip(BLOBS, (60, 25, 4))]), 2)
    x[1] = x[0]
    labels = np.repeat([7, 0, 3], (60, 25, 4))
    path = write_lines(spark, [",".join(map(repr, [*map(float, p), int(c)])) for p, c in zip(x, labels)], f"{tmp_path}/in")
    exact = silhouette(x, labels, np.ones(len(x), bool), lambda c: (labels == c).sum())
    whole = point_files.silhouette_report_from_files(spark, path, 60).first()
    assert list(whole) == [*[pytest.approx(exact)] * 3, 89, 89]

    row = point_files.silhouette_report_from_files(spark, path, 10, 3, output=f"{tmp_path}/out").first()
    sample = spark.read.parquet(f"{tmp_path}/out/sample").collect()
    assert row["n_sampled"] == len(sample) < 89 and sum(r["cluster"] == 3 for r in sample) == 4
    s, own = np.array([r["features"] for r in sample]), np.array([r["cluster"] for r in sample])
    distances = ((x[:, None, :] - s[None, :, :]) ** 2).sum(axis=2)
    sums = {c: distances[:, own == c].sum(axis=1) / min(10, (labels == c).sum()) for c in (0, 3, 7)}
    a = np.array([sums[c][i] for i, c in enumerate(labels)])
    b = np.array([min(sums[d][i] for d in sums if d != c) for i, c in enumerate(labels)])
    assert row["approx_full"] == pytest.approx(np.mean((b - a) / np.maximum(a, b)))
    assert row["exact_sample"] == pytest.approx(silhouette(s, own, np.ones(len(s), bool), lambda c: (own == c).sum()))
    assert row["exact_full"] == pytest.approx(exact)


def test_report_without_lines(spark, tmp_path):
    row = point_files.silhouette_report_from_files(spark, write_lines(spark, [], f"{tmp_path}/in")).first()
    assert list(row) == [None, None, None, 0, 0]


def test_current_ratings_stay_when_applied_again(spark):
    # Ratings made up for the test: a repeat, an older one that arrives late, ties, and unusable rows.
    rows = [("p", "u", 1.0, 5, 5), ("p", "u", 1.0, 5, 5), ("p", "u", 4.0, 3, 9), ("q", "u", 2.0, 1, 1), ("q", "u", 3.0, 1, 1), ("q", "u ", 5.0, 1, 1), ("q", None, 5.0, 2, 2), ("q", "u", None, 9, 9)]
    df = spark.createDataFrame(rows, "product_id string, user_id string, rating double, rated_at long, loaded_at long")
    once = R.current_ratings(df)
    found = sorted(map(tuple, once.collect()))
    assert found == [("p", "u", 1.0, 5, 5), ("q", "u", 3.0, 1, 1), ("q", "u ", 5.0, 1, 1)]
    assert sorted(map(tuple, R.current_ratings(once).collect())) == found


def test_all_k_share_each_pass(spark, sf0001, monkeypatch):
    passes = []
    sums = kmeans.model_sums
    monkeypatch.setattr(kmeans, "model_sums", lambda df, models, *rest: passes.append(len(models)) or sums(df, models, *rest))
    measurements.k_sweep_fixed_start(spark, sf0001, 2, 4, 3, 60)
    assert passes == [4] * 4


def test_finished_models_leave_the_rounds(spark):
    pts = spark.createDataFrame([(float(i), [float(x)]) for i, x in enumerate([0, 1, 10, 11])], "id double, features array<double>")
    settled, moving = kmeans.lloyd_models(pts, [[[0.5], [10.5]], [[0.0], [1.0]]], 10, 1)
    assert settled.centers == moving.centers == [[0.5], [10.5]]
    assert (moving.sizes, moving.cost) == ([2, 2], 1.0)


def test_derived_ratings_are_computed_once(spark, sf0001, tmp_path):
    rows = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(rating):
        rows.add(1)
        return rating

    table = spark.read.parquet(f"{sf0001}/ratings.parquet")
    ratings = table.select("product_id", "user_id", F.when(F.col("rating").isNotNull(), counted("rating")).alias("rating"))
    top = [tuple(r) for r in R.top_products(ratings, derived=True).collect()]
    assert top == [tuple(r) for r in R.top_products(table).collect()]
    assert rows.value <= 2 * table.count()
