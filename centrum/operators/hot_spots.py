"""Places where points of the plane concentrate, of any number and shape.

Density-based clusters: a point is dense if enough points lie within ``eps`` of it, dense
points within ``eps`` of each other belong together, and other points join a cluster that has
a dense point within ``eps``.

Points at the same coordinates are one place with a weight.  The plane is cut into cells so
small that all dense places of a cell belong together, which leaves only cells to be linked.
Tiles of many cells, with the places just around them, are searched side by side; a tile with
very many places is dealt into blocks, and every pair of blocks is a group of its own.
Inside a cell, places are taken patch by patch: what lies within ``eps`` of a whole patch, or
of none of it, needs no distances to its places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.operators.components import components
from centrum.sources.sinks import stored

#: Cells are eps / 1.5 wide: their diagonal is below eps, and eps reaches two cells far.
CELLS_PER_EPS = 1.5
REACH = 2
TILE = 16
BLOCK = 200_000

Near = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def patches(rows: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """The rows of a cell by small squares, the smaller the more rows there are."""
    sides = int(len(rows) ** 0.28)
    if sides < 2:
        return [rows]
    at = [np.minimum((c - c.min()) / (np.ptp(c) or 1.0) * sides, sides - 1).astype(np.int64) for c in (x, y)]
    patch = at[0] * sides + at[1]
    order = np.argsort(patch, kind="stable")
    return np.split(rows[order], np.flatnonzero(np.diff(patch[order])) + 1)


def near_places(own: pa.Table, others: pa.Table, eps: float) -> Near:
    """For the own places of each patch: their rows, the others within eps of all, those within eps of some, and which pairs of these are."""
    (x, y, cx, cy), (ox, oy, ocx, ocy) = ([t[c].to_numpy() for c in ("x", "y", "cx", "cy")] for t in (own, others))
    if not len(ocy):
        return
    order = np.lexsort((ocy, ocx))
    low, width = ocy.min() - REACH, np.ptp(ocy) + 4 * REACH + 2
    keys = (ocx * width + ocy - low)[order]
    cells, cell_of = np.unique(np.stack([cx, cy], axis=1), axis=0, return_inverse=True)
    by_cell = np.argsort(cell_of, kind="stable")
    bounds = np.searchsorted(cell_of[by_cell], np.arange(len(cells) + 1))
    for at, (a, b) in enumerate(cells):
        rows = by_cell[bounds[at] : bounds[at + 1]]
        lines = (a + np.arange(-REACH, REACH + 1)) * width - low
        first, last = np.clip(b - REACH, low, low + width - 1), np.clip(b + REACH, low, low + width - 1)
        around = np.concatenate([order[slice(*np.searchsorted(keys, [line + first, line + last + 1]))] for line in lines])
        if not len(around):
            continue
        ax, ay = ox[around], oy[around]
        for patch in patches(rows, x[rows], y[rows]):
            px, py = x[patch], y[patch]
            left, right, under, over = px.min() - ax, px.max() - ax, py.min() - ay, py.max() - ay
            all_near = np.maximum(left**2, right**2) + np.maximum(under**2, over**2) <= eps * eps
            some_near = np.maximum(np.maximum(left, -right), 0) ** 2 + np.maximum(np.maximum(under, -over), 0) ** 2 <= eps * eps
            some = np.flatnonzero(some_near & ~all_near)
            yield patch, around[all_near], around[some], (px[:, None] - ax[some]) ** 2 + (py[:, None] - ay[some]) ** 2 <= eps * eps


def search(own: DataFrame, others: DataFrame, eps: float, reduce: Callable[[pa.Table, pa.Table, Near], dict], schema: str) -> DataFrame:
    """Apply ``reduce`` to own places and the others around them, tile by tile.

    Both have place, x, y and value.  An own place may be in several groups, each with
    other neighbours, so callers combine what they get for it.
    """
    side = eps / CELLS_PER_EPS
    tile = [(F.floor((F.floor(F.col(c) / side) + d) / TILE)) for c, d in (("x", 0), ("y", 0))]
    corners = [F.struct(F.floor((F.floor(F.col("x") / side) + i) / TILE).alias("tx"), F.floor((F.floor(F.col("y") / side) + j) / TILE).alias("ty")) for i in (-REACH, REACH) for j in (-REACH, REACH)]
    columns = ["place", "x", "y", "value", F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy")]
    mine = own.select(*columns, F.lit(True).alias("own"), F.struct(tile[0].alias("tx"), tile[1].alias("ty")).alias("tile"))
    rows = mine.unionByName(others.select(*columns, F.lit(False).alias("own"), F.explode(F.array_distinct(F.array(*corners))).alias("tile"))).select("*", "tile.*").drop("tile")
    sizes = rows.groupBy("tx", "ty").agg(*[F.ceil(F.count_if(c) / BLOCK).cast("int").alias(name) for name, c in (("n_own", F.col("own")), ("n_others", ~F.col("own")))])
    sizes = stored(sizes.where("n_own > 0 and n_others > 0"), "tile_blocks")
    block = F.pmod(F.xxhash64("place"), F.when(F.col("own"), F.col("n_own")).otherwise(F.col("n_others"))).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.when(F.col("own"), F.col("n_others")).otherwise(F.col("n_own")) - 1))
    dealt = rows.join(sizes, ["tx", "ty"]).withColumn("block", block).withColumn("copy", copies)
    i, j = (F.when(F.col("own") == side_own, F.col("block")).otherwise(F.col("copy")) for side_own in (True, False))

    def group(table: pa.Table) -> pa.Table:
        own, others = (table.filter(pc.equal(table["own"], flag)) for flag in (True, False))
        return pa.table(reduce(own, others, near_places(own, others, eps)))

    return dealt.select("tx", "ty", i.alias("i"), j.alias("j"), "place", "x", "y", "value", "cx", "cy", "own").groupBy("tx", "ty", "i", "j").applyInArrow(group, schema)


def weight_near(own: pa.Table, others: pa.Table, near: Near) -> dict:
    total, weight = np.zeros(len(own), np.int64), others["value"].to_numpy()
    for rows, inside, around, within in near:
        total[rows] += weight[inside].sum() + np.where(within, weight[around], 0).sum(axis=1)
    return {"place": own["place"], "total": total}


def linked_nodes(own: pa.Table, others: pa.Table, near: Near) -> dict:
    node, other = own["value"].to_numpy(), others["value"].to_numpy()
    links = [np.zeros((0, 2), np.int64)]
    for rows, inside, around, within in near:
        met = np.unique(other[np.concatenate([inside, around[within.any(axis=0)]])])
        links.append(np.stack([np.full(len(met), node[rows[0]]), met], axis=1))
    a, b = np.unique(np.concatenate(links), axis=0).T
    return {"a": a, "b": b}


def least_near(own: pa.Table, others: pa.Table, near: Near) -> dict:
    none = np.iinfo(np.int64).max
    least, value = np.full(len(own), none), others["value"].to_numpy()
    for rows, inside, around, within in near:
        nearest = np.where(within, value[around], none).min(axis=1, initial=none)
        least[rows] = np.minimum(least[rows], np.minimum(nearest, value[inside].min(initial=none)))
    some = least < none
    return {"place": own["place"].to_numpy()[some], "hot_spot": least[some]}


def hot_spots(points: DataFrame, eps: float, min_points: int | None = None, id_col: str = "pickup_id", x: str = "lat", y: str = "lon") -> DataFrame:
    """Every point with its hot_spot, the smallest id among the cluster's dense points, and is_dense.

    ``min_points`` defaults to a thousandth of the points, at least 5, itself included.  A
    point near several clusters joins the one of smallest id, a point near none has a null.
    Rows that repeat a point count once; those without finite coordinates are left out.
    """
    if not eps > 0 or (min_points is not None and min_points < 1):
        raise ValueError(f"eps and min_points must be positive, got {eps} and {min_points}")
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in (x, y)]
    rows = stored(points.where(finite[0] & finite[1]).select(id_col, F.col(x).alias("x"), F.col(y).alias("y")).distinct(), "points")
    if min_points is None:
        min_points = max(5, -(-rows.count() // 1000))
    places = stored(rows.groupBy("x", "y").agg(F.min(id_col).cast("long").alias("place"), F.count(F.lit(1)).alias("value")), "places")
    totals = search(places, places, eps, weight_near, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    places = stored(places.join(totals, "place").select("place", "x", "y", (F.col("total") >= min_points).alias("is_dense")), "places")

    side = eps / CELLS_PER_EPS
    cell = [F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy")]
    dense = places.where("is_dense").select("place", "x", "y", *cell)
    dense = stored(dense.join(dense.groupBy("cx", "cy").agg(F.min("place").alias("value")), ["cx", "cy"]).select("place", "x", "y", "value"), "dense_places")
    joined = components(search(dense, dense, eps, linked_nodes, "a long, b long").where("a > b"))
    dense = stored(dense.join(joined, dense["value"] == joined["node"], "left").select("place", "x", "y", F.coalesce("component", "value").alias("value")), "dense_places")
    border = search(places.where("not is_dense").withColumn("value", F.lit(0).cast("long")), dense, eps, least_near, "place long, hot_spot long")
    named = border.groupBy("place").agg(F.min("hot_spot").alias("hot_spot")).unionByName(dense.select("place", F.col("value").alias("hot_spot")))
    labelled = stored(places.join(named, "place", "left").select("x", "y", "hot_spot", "is_dense"), "labelled_places")
    return rows.join(labelled, ["x", "y"]).select(id_col, "hot_spot", "is_dense")
