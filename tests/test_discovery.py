"""Hot spots, fair scores, similar products, unusual points and keywords against plain versions.  All rows are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from centrum.operators import hot_spots, unusual
from centrum.operators.keywords import keywords

PICKUPS = "pickup_id long, lat double, lon double"


def spots_of_all_pairs(points, eps, min_points):
    ids = np.array(sorted(points))
    x = np.array([points[i] for i in ids])
    near = ((x[:, None] - x[None]) ** 2).sum(axis=2) <= eps * eps
    dense = near.sum(axis=1) >= min_points
    spot = ids.copy()
    while True:
        least = np.where(near & dense[:, None] & dense, spot[None], np.iinfo(np.int64).max).min(axis=1)
        if (least[dense] == spot[dense]).all():
            break
        spot[dense] = least[dense]
    joined = np.where(near & dense, spot[None], np.iinfo(np.int64).max).min(axis=1)
    return {int(i): (int(s) if s < np.iinfo(np.int64).max else None, bool(d)) for i, s, d in zip(ids, joined, dense, strict=True)}


@pytest.mark.parametrize("block", [20_000, 30])
def test_hot_spots(spark, monkeypatch, block):
    monkeypatch.setattr(hot_spots, "BLOCK", block)
    rng = random.Random(1)
    centres = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(6)]
    places = [(round(x + rng.gauss(0, 0.03), 2), round(y + rng.gauss(0, 0.1), 2)) for x, y in (rng.choice(centres) for _ in range(700))]
    points = dict(zip(rng.sample(range(10_000), len(places)), places, strict=True))
    rows = [(i, x, y) for i, (x, y) in points.items()] + [(20_000, None, 1.0), (20_001, float("nan"), 1.0), (20_002, 0.0, float("inf"))]
    found = hot_spots.hot_spots(spark.createDataFrame(rows + rows[:9], PICKUPS).repartition(5), 0.0305, 6).collect()
    assert {r.pickup_id: (r.hot_spot, r.is_dense) for r in found} == spots_of_all_pairs(points, 0.0305, 6)
    assert len(found) == len(points)


def test_crowded_places_need_few_distances():
    rng = np.random.default_rng(6)
    x, y = rng.uniform(0, 3, (2, 6000))
    cells = [np.floor(c * hot_spots.CELLS_PER_EPS).astype(np.int64) for c in (x, y)]
    places = pa.table({"place": np.arange(6000), "x": x, "y": y, "value": rng.integers(1, 4, 6000), "cx": cells[0], "cy": cells[1]})
    near = list(hot_spots.near_places(places, places, 1.0))
    assert sum(within.size for *_, within in near) < 6000 * 6000 / 8
    within = (x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 <= 1
    assert (hot_spots.weight_near(places, places, iter(near))["total"] == within @ places["value"].to_numpy()).all()
    assert (hot_spots.least_near(places, places, iter(near))["hot_spot"] == np.where(within, places["value"], 9).min(axis=1)).all()


def test_hot_spots_of_nothing(spark):
    assert hot_spots.hot_spots(spark.createDataFrame([], PICKUPS), 0.1).count() == 0
    with pytest.raises(ValueError, match="positive"):
        hot_spots.hot_spots(spark.createDataFrame([], PICKUPS), 0.0)


def ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id string, product_id string, rating double")


def points(spark, values):
    return spark.createDataFrame([(i, [float(v)]) for i, v in enumerate(values)], "event_id long, features array<double>")


def test_unusual_points(spark, monkeypatch):
    assert [tuple(r) for r in unusual.unusual_points(points(spark, [0, 1, 5]), 1, 1).orderBy("rank").collect()] == [(1, 2, 4.0), (2, 0, 1.0), (3, 1, 1.0)]
    assert unusual.unusual_points(points(spark, [0, 1, 5]), 1, 3).count() == 0
    monkeypatch.setattr(unusual, "SCORED_AT_ONCE", 20)
    monkeypatch.setattr(unusual, "GROUP", 15)
    rng = random.Random(4)
    values = [rng.choice([0, 50, 90]) + rng.gauss(0, rng.choice([1, 1, 8])) for _ in range(300)] + [7.0] * 5
    expected = sorted((-round(sorted(abs(v - w) for w in values)[4], 6), i) for i, v in enumerate(values))[:25]
    found = unusual.unusual_points(points(spark, values).repartition(4), 1, 4, 25).orderBy("rank").collect()
    assert [(-r.score, r.event_id) for r in found] == expected


def test_keywords(spark):
    posts = [(1, "sun sun moon sky"), (1, "sun sun moon sky"), (2, "moon  sky sky"), (3, "sky"), (4, ""), (5, None)]
    found = keywords(spark.createDataFrame(posts, "post_id long, body string"), 1).collect()
    assert sorted((r.post_id, r.rank, r.word, r.n, r.n_posts) for r in found) == [(1, 1, "moon", 1, 2), (2, 1, "moon", 1, 2), (3, 1, "sky", 1, 3)]
    with pytest.raises(ValueError, match="positive"):
        keywords(spark.createDataFrame(posts, "post_id long, body string"), 0)
