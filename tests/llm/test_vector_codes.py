"""Vector codes against k-means rounds that compute every distance.  All vectors are made up."""

import math
import random

import numpy as np
import pytest

from centrum.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n, width=16, seed=1):
    """Vectors around a few centres, some equal, some unusable."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(7)]
    out = [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)], rng.choice([0, 1, None])) for i in range(n)]
    return out + [(n, out[0][1], 1), (n + 1, out[0][1], None), (n + 2, None, 0), (n + 3, [None] * width, 0), (n + 4, [math.inf] * width, 0), (n + 5, [math.nan] * width, 1)]


def plain(points, entries, rounds):
    """Codebook, nearest entries and squared distances of one part."""
    book = points[:entries].copy()
    for _ in range(rounds):
        best = ((points[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
        book = np.array([points[best == e].sum(axis=0) // (best == e).sum() if (best == e).any() else book[e] for e in range(len(book))])
    distances = ((points[:, None] - book[None]) ** 2).sum(axis=2)
    return book, distances.argmin(axis=1), distances.min(axis=1)


@pytest.mark.parametrize("n", [9, 300])
def test_same_codes_as_with_all_distances(spark, n):
    table = vectors(n)
    rows = spark.createDataFrame(table, SCHEMA)
    found, books = codes.compress(rows.repartition(3))
    held = {r.vec_id: r.embedding for r in rows.collect()}
    ids = [*range(n + 2)]
    points = np.floor(4096 * np.array([held[i] for i in ids], np.float64)).astype(np.int64)
    expected = [plain(points[:, 2 * p : 2 * p + 2], 16, 6) for p in range(8)]
    assert np.array_equal(books, np.stack([book for book, _, _ in expected]))
    got = {r.vec_id: r for r in found.collect()}
    assert sorted(got) == ids
    for i in ids:
        assert list(got[i].code) == [best[i] for _, best, _ in expected]
        assert got[i].error == sum(distance[i] for _, _, distance in expected)
    report = {r.vec_id: r for r in codes.compression_report(rows).collect()}
    for label in (0, 1, None):
        same = [i for i in ids if table[i][2] == label]
        assert {report[i].label_error for i in same} == ({sum(got[i].error for i in same)} if same else set())


def test_bounds_save_distances():
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(2000, 8)) * 50 + rng.choice([-4000, 0, 4000], size=(2000, 1))).astype(np.int64)
    entries = points[:16]
    pivots = codes.far_apart(entries, codes.PIVOTS)
    to_pivots = np.sqrt(codes.squared(points[:, None] - pivots[None])).astype(np.float32)
    best, distance, computed = codes.nearest_entries(points, to_pivots, entries, pivots)
    everything = codes.squared(points[:, None] - entries[None])
    assert np.array_equal(best, everything.argmin(axis=1)) and np.array_equal(distance, everything.min(axis=1))
    assert computed < everything.size / 3


def test_odd_tables(spark):
    none = spark.createDataFrame([(1, None, 1), (2, [math.inf] * 8, 0)], SCHEMA)
    assert codes.compression_report(none).count() == 0
    assert codes.compression_report(none.limit(0)).count() == 0
    mixed = spark.createDataFrame([(1, [0.5] * 8, 1), (2, [0.5] * 16, 1), (None, [0.5] * 8, 1), (3, [0.25] * 8, None), (3, [0.25] * 8, None)], SCHEMA)
    assert sorted(r.vec_id for r in codes.compression_report(mixed).collect()) == [1, 3, 3]
    with pytest.raises(ValueError, match="equal parts"):
        codes.compress(spark.createDataFrame([(1, [0.5] * 9, 1)], SCHEMA))
