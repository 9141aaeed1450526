"""The best products after each of several steps, from ratings whose user means change step by step."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

#: Rows looked at together; the first ones of a task set the scores that later ones must reach.
ROWS = 2_000

BEST = "step int, product_id string, max_norm_rating double"


def best_after_each(steps: int, n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For a task's ratings: the ``n`` best products after each of the steps 1 to ``steps``.

    Rows have product_id, max_rating, the step that they came with (0: before all) and
    ``means``, the user's means with the steps from which they hold, ascending.  A product
    among the best of all tasks is also among the best of the task that has its highest
    rating, so a few rows per task are enough to rank all.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = pd.DataFrame({"step": np.zeros(0, np.int32), "product_id": np.zeros(0, object), "max_norm_rating": np.zeros(0)})
        floor = np.full(steps + 1, -np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                means = rows["means"].flatten()
                since, mean = (means.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                row = np.repeat(np.arange(len(rows)), rows["means"].value_lengths().to_numpy(zero_copy_only=False))
                last = np.append(row[1:] != row[:-1], True)
                until = np.where(last, steps, np.append(since[1:], 0) - 1)
                since = np.maximum(np.maximum(since, rows["step"].to_numpy()[row]), 1)
                with np.errstate(invalid="ignore"):
                    score = rows["max_rating"].to_numpy()[row] - mean
                # The lowest score that is still among the best in any of the steps i to j.
                lowest = np.minimum.accumulate(np.where(np.tri(steps + 1, k=-1, dtype=bool), np.inf, floor), axis=1)
                at = np.flatnonzero((since <= until) & ~(score < lowest[since, np.maximum(since, until)]))
                length = until[at] - since[at] + 1
                step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(since[at], length)
                at = np.repeat(at, length)
                hit = ~(score[at] < floor[step])
                if not hit.any():
                    continue
                at, step = at[hit], step[hit]
                found = pd.DataFrame({"step": step.astype(np.int32), "product_id": rows["product_id"].take(pa.array(row[at])).to_numpy(zero_copy_only=False), "max_norm_rating": score[at]})
                # NaN counts as the highest score and a null id as the first, as in Spark's order.
                top = pd.concat([top, found]).sort_values(["step", "max_norm_rating", "product_id"], ascending=[True, False, True], na_position="first")
                top = top.drop_duplicates(["step", "product_id"]).groupby("step").head(n)
                full = top.groupby("step").nth(n - 1)
                floor[full["step"]] = full["max_norm_rating"].fillna(np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(top["step"], pa.int32()), pa.array(top["product_id"], pa.string()), pa.array(top["max_norm_rating"].to_numpy(), pa.float64())], ["step", "product_id", "max_norm_rating"])

    return best
