"""The best products after each step: few rows per task, whatever the ratings."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from centrum.operators import daily_top

MEANS = pa.list_(pa.struct([("step", pa.int32()), ("mean", pa.float64())]))


@pytest.mark.parametrize("size", [7, 2_000])
def test_a_task_keeps_the_best_products_of_every_step(monkeypatch, size):
    monkeypatch.setattr(daily_top, "ROWS", size)
    draw, steps, n = random.Random(3), 9, 4
    means = [[{"step": s, "mean": draw.choice([1.0, 1.5, 2.0, 3.25])} for s in sorted(draw.sample(range(steps + 1), 3))] for _ in range(40)]
    rows = []
    for _ in range(600):
        changes = draw.choice(means)
        rows.append({"product_id": f"p{draw.randrange(60):02}", "max_rating": draw.choice([1.0, 2.0, 4.5, 5.0]), "step": draw.choice(changes)["step"], "means": changes})
    rows.append({"product_id": "p99", "max_rating": float("nan"), "step": 5, "means": [{"step": 5, "mean": float("nan")}]})
    schema = pa.schema([("product_id", pa.string()), ("max_rating", pa.float64()), ("step", pa.int32()), ("means", MEANS)])
    batches = pa.Table.from_pylist(rows, schema).to_batches(max_chunksize=250)
    found = pa.Table.from_batches(daily_top.best_after_each(steps, n)(iter(batches))).to_pylist()

    expected = []
    for step in range(1, steps + 1):
        scores: dict[str, float] = {}
        for row in rows:
            if row["step"] <= step:
                mean = [m["mean"] for m in row["means"] if m["step"] <= step][-1]
                score = float("inf") if mean != mean else row["max_rating"] - mean
                scores[row["product_id"]] = max(score, scores.get(row["product_id"], score))
        expected += [(step, p, s) for p, s in sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:n]]
    assert [(r["step"], r["product_id"], float("inf") if r["max_norm_rating"] != r["max_norm_rating"] else r["max_norm_rating"]) for r in found] == expected
