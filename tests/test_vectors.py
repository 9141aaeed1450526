"""Silhouettes, sampling and k-means on hand-sized points and the shared embeddings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.operators import kmeans as KM
from centrum.operators import sampling as S
from centrum.operators import silhouette as SH
from centrum.plans import embeddings, measurements, expected_sql


def frame(spark, points, labels=None):
    rows = [(i, labels[i] if labels else 0, [float(x) for x in np.atleast_1d(p)]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id long, cluster int, features array<double>")


@pytest.fixture(scope="module")
def toy(spark):
    return frame(spark, [0, 2, 10, 12], [0, 0, 1, 1])


def approx_with_sample(toy, sample_ids, t):
    design = S.SampleDesign({0: 2, 1: 2}, float(t), 42)
    stats = SH.collect_statistics(toy.where(F.col("id").isin(sample_ids)), 1)
    scored = SH.approx_silhouette_points(toy, design, 1, "id", stats=stats)
    rows = sorted(scored.collect(), key=lambda r: r["id"])
    return [r["a"] for r in rows], [r["b"] for r in rows], scored.agg(F.avg("s")).first()[0]


@pytest.mark.parametrize(
    "sample,t,a,b,score",
    [
        ([0, 1, 2, 3], 2, [2, 2, 2, 2], [122, 82, 82, 122], 0.979608),
        ([0, 2], 1, [0, 4, 0, 4], [100, 64, 100, 144], 0.977431),
        ([0, 1, 2], 1, [4, 4, 0, 4], [100, 64, 164, 244], 0.970277),
        ([0, 1], 1, [4, 4, 0, 0], [0, 0, 164, 244], 0.0),
    ],
)
def test_toy_sample_based_silhouette(toy, sample, t, a, b, score):
    got_a, got_b, got = approx_with_sample(toy, sample, t)
    assert np.allclose(got_a, a) and np.allclose(got_b, b)
    assert round(got, 6) == score


def test_exact_silhouette_toy_and_invariances(spark, toy):
    assert round(SH.silhouette_exact(toy, 1).first()["silhouette"], 6) == 0.979608
    moved = frame(spark, [100.5, 102.5, 110.5, 112.5], [42, 42, 7, 7])
    assert round(SH.silhouette_exact(moved, 1).first()["silhouette"], 6) == 0.979608
    single = frame(spark, [0, 2, 10], [3, 3, 3])
    assert SH.silhouette_exact(single, 1).first()["silhouette"] is None
    same = frame(spark, [0.1, 0.1, 0.1, 0.1], [0, 0, 1, 1])
    assert SH.silhouette_exact(same, 1).first()["silhouette"] == pytest.approx(0.0, abs=1e-9)


def test_singleton_scores_one(spark):
    df = frame(spark, [0, 2, 50], [0, 0, 1])
    scored = {r["id"]: r["s"] for r in SH.exact_silhouette_points(df, 1).collect()}
    assert scored[2] == 1.0


def brute_silhouette(x, labels, sample_mask, t):
    """Pairwise silhouette: sample-based with divisor min(t, n_c)."""
    labs = sorted(set(labels))
    n = {c: sum(1 for l in labels if l == c) for c in labs}
    out = []
    for i in range(len(x)):
        d = {c: sum(float(np.sum((x[i] - x[j]) ** 2)) for j in range(len(x)) if labels[j] == c and sample_mask[j]) for c in labs}
        a = d[labels[i]] / min(t, n[labels[i]])
        b = min(d[c] / min(t, n[c]) for c in labs if c != labels[i])
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_sample_based_matches_pairwise(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(c, 1.0, size=(n, 3)) for c, n in ((0, 40), (5, 25), (9, 8))])
    labels = [0] * 40 + [1] * 25 + [2] * 8
    df = frame(spark, list(x), labels)
    design = S.design_sample(df, 10, 42)
    mask = {r["id"]: r["sampled"] for r in S.sampling_rates(df, design, "id").collect()}
    expected = brute_silhouette(x, labels, [mask[i] for i in range(len(x))], 10)
    got = SH.silhouette_approx(df, design, 3, "id").first()["silhouette"]
    assert got == pytest.approx(expected, rel=1e-9)
    full = S.design_sample(df, 1000, 42)
    assert SH.silhouette_approx(df, full, 3, "id").first()["silhouette"] == pytest.approx(
        SH.silhouette_exact(df, 3).first()["silhouette"], rel=1e-12
    )


def test_draw_values(spark):
    design = S.SampleDesign({0: 3}, 1.0, 42)
    df = spark.createDataFrame([(i,) for i in range(3)], "pickup_id long")
    got = [round(r[0], 6) for r in df.select(design.draw("pickup_id")).orderBy("pickup_id").collect()]
    assert got == [0.660529, 0.347867, 0.468102]


def test_sample_does_not_depend_on_partitioning(spark):
    rows = [(i, i % 3, [float(i)]) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, cluster int, features array<double>")
    design = S.design_sample(df, 20, 42)
    a = sorted(r["id"] for r in S.stratified_sample(df.repartition(1), design, "id").collect())
    b = sorted(r["id"] for r in S.stratified_sample(df.repartition(7), design, "id").collect())
    assert a == b


def test_assignment_tie_goes_to_lowest_index(spark):
    df = frame(spark, [6.0])
    row = KM.assign_nearest(df, [[1.0], [11.0]], 1).first()
    assert (row["cluster"], row["sq_dist"]) == (0, 25.0)


def test_lloyd_toy(spark, toy):
    one = KM.lloyd_kmeans(toy, [[0.0], [2.0]], 1, 1)
    assert one.centers == [[0.0], [8.0]]
    two = KM.lloyd_kmeans(toy, [[0.0], [2.0]], 2, 1)
    assert two.centers == [[1.0], [11.0]] and two.sizes == [2, 2] and two.costs == [2.0, 2.0]


def test_lloyd_empty_centre_stays(spark, toy):
    result = KM.lloyd_kmeans(toy, [[0.0], [100.0], [200.0]], 2, 1)
    assert result.centers[2] == [200.0] and result.sizes[2] == 0


def test_mllib_fewer_centres(spark):
    df = frame(spark, [1.0, 1.0, 2.0])
    result = KM.mllib_kmeans(df, 3, 5, 1, 1)
    assert len(result.centers) <= 3 and sum(result.sizes) == 3


def numpy_lloyd(x, start, rounds):
    c = np.array(start, dtype=float)
    for _ in range(rounds):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        for j in range(len(c)):
            if np.any(lab == j):
                c[j] = x[lab == j].mean(axis=0)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    lab = d.argmin(axis=1)
    return c, np.bincount(lab, minlength=len(c)), d.min(axis=1).sum()


def test_fixed_start_matches_numpy(spark, sf001):
    got = sorted(measurements.kmeans_fixed_start(spark, sf001, k=5, iterations=4).collect(), key=lambda r: r["cluster"])
    pts = measurements.points(spark, sf001).orderBy("event_id").collect()
    x = np.array([r["features"] for r in pts])
    centers, sizes, cost = numpy_lloyd(x, x[:5], 4)
    assert np.allclose([r["center"] for r in got], centers, rtol=1e-9, atol=1e-9)
    assert [r["cluster_size"] for r in got] == list(sizes)
    assert sum(r["cost"] for r in got) == pytest.approx(cost, rel=1e-9)


def test_default_init_cost_close_to_fixed_start(spark, sf001):
    fixed = sum(r["cost"] for r in measurements.kmeans_fixed_start(spark, sf001, k=6, iterations=10).collect())
    mllib = measurements.kmeans_default_init(spark, sf001, k=6, iterations=10, seed=42).collect()
    n_valid = measurements.points(spark, sf001).count()
    assert sum(r["cluster_size"] for r in mllib) == n_valid and len(mllib) <= 6
    assert sum(r["cost"] for r in mllib) <= 1.1 * fixed


def test_embeddings_known_figures(spark, sf001):
    row = embeddings.silhouette_report_embeddings(spark, sf001).first()
    assert round(row["approx_full"], 6) == -0.174836
    assert round(row["exact_sample"], 6) == 0.011841
    assert round(row["exact_full"], 6) == -0.005164
    assert row["n_unsampled_clusters"] == 0
    sizes = sorted(r["cluster_size"] for r in embeddings.kmeans_fixed_start_embeddings(spark, sf001).collect())
    assert sizes == sorted([120, 112, 147, 121])


def test_embedding_sample_sizes(spark, sf001):
    from centrum.operators import points as P
    from centrum.sources.tables import read_named

    pts, _ = P.embedding_points(read_named(spark, sf001, "embeddings"))
    design = S.design_sample(pts, 20, 42)
    got = [r["sample_size"] for r in S.sample_cluster_sizes(pts, design, "vec_id").orderBy("cluster").collect()]
    assert got == [20, 20, 19, 17, 21, 18, 22, 21, 15, 18]


def plan_size(df):
    return len(df._jdf.queryExecution().optimizedPlan().numberedTreeString().split("\n"))


def test_plans_do_not_grow_with_clusters(spark):
    sizes = set()
    for k in (2, 300):
        df = frame(spark, [[i, i % 7, 1.0] for i in range(600)], [i % k for i in range(600)])
        centers = [[float(i), 0.0, 0.0] for i in range(k)]
        design = S.design_sample(df, 1, 42)
        sizes.add((plan_size(KM.assign_nearest(df, centers, 3)), plan_size(SH.silhouette_approx(df, design, 3, "id"))))
        assert len(SH.collect_statistics(df, 3).labels) == k
    assert len(sizes) == 1


def test_sweep_row_equals_independent_score(spark, sf001):
    sweep = {r["k"]: r for r in measurements.k_sweep_fixed_start(spark, sf001, k_start=3, h=2, iterations=3, m=300).collect()}
    pts = measurements.points(spark, sf001)
    for k in (3, 4):
        result = KM.lloyd_kmeans(pts, measurements.default_centers(pts, k), 3, 10)
        labelled = KM.label_nearest(pts, result.centers, 10)
        design = S.design_sample(labelled, 300 / k, 42)
        expected = SH.silhouette_approx(labelled, design, 10, "event_id").first()
        assert sweep[k]["silhouette"] == pytest.approx(expected["silhouette"], rel=1e-9)
        assert sweep[k]["n_unsampled_clusters"] == expected["n_unsampled_clusters"]
        assert sweep[k]["n_clusters"] == len(design.sizes)
