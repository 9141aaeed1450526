"""Documents that share most of their word shingles, by circulant MinHash.

A document is the set of its distinct shingles (runs of three words).  A first permutation
sends every shingle to a place on a ring, and a second one gives each place of the ring a
rank.  Turning the ring by one place gives the next coordinate of the signature, so two
permutations serve for all coordinates: the smallest rank among the set's places.

Documents with equal sets are one node.  Nodes whose signatures agree in a whole band meet
in a bucket, and links between them are confirmed on the full sets:

1. every node against the smallest one of its buckets, which joins most near copies;
2. within buckets that still hold several components, nodes outside the largest component
   against all others.  They are dealt into blocks of bounded size, each pair of blocks a
   group of its own, so a very large group of near copies is spread over tasks.

Pairs already in one component are never compared, and signatures that disagree too often
for two similar sets save the exact check.  With the default bands a link at the threshold
is missed once in 10**8 cases, and more similar documents less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.storage import stored
from centrum.llm.wordhash import TextSlice, mixed, prefix_sums, span_hashes, text_slices
from centrum.operators.components import components

BANDS, BAND_ROWS = 32, 5
COORDINATES = 512
RING_BITS = 21
PLACES_AT_ONCE = 4096
BLOCK = 512
#: Signatures of similar sets agree this many standard deviations below the threshold or better.
DEVIATIONS = 6

_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@cache
def turned_ranks() -> np.ndarray:
    """Row i has the ranks that place i of the ring takes under all turns."""
    ranks = np.random.default_rng(7).permutation(1 << RING_BITS).astype(np.uint32)
    return sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES]]), COORDINATES)


def shingle_sets(part: TextSlice, words: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of the distinct shingles of every text, A to Z lower-cased.

    A text with fewer words is one shingle, a text without any has none.
    """
    inside = np.zeros(len(part.data) + 2, bool)
    inside[1:-1] = ~_GAP[part.data]
    opens = np.zeros(len(part.data) + 1, bool)
    opens[part.offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | opens[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | opens[1:])) + 1
    hashes = np.append(span_hashes(prefix_sums(part.data, folded=True), start, end), np.zeros(words, np.uint64))
    bounds = np.searchsorted(start, part.offsets)
    row, at = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), np.arange(len(start))
    left = bounds[1:][row] - at
    shingles = np.zeros(len(start), np.uint64)
    for i in range(words):
        shingles = mixed(shingles * _FACTOR + np.where(i < left, hashes[i : i + len(start)], np.uint64(0)))
    whole = (left >= words) | (at == bounds[:-1][row])
    row, shingles = row[whole], shingles[whole]
    order = np.lexsort((shingles, row))
    row, shingles = row[order], shingles[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    return np.split(shingles[new], np.searchsorted(row[new], np.arange(1, len(bounds) - 1)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest rank of a set's places under each turn of the ring."""
    places = (shingles >> np.uint64(64 - RING_BITS)).astype(np.int64)
    least = np.full(COORDINATES, 2**32 - 1, np.uint32)
    for first in range(0, len(places), PLACES_AT_ONCE):
        np.minimum(least, turned_ranks()[places[first : first + PLACES_AT_ONCE]].min(axis=0), out=least)
    return least


def set_names(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """128 bits, in two numbers, that are equal for equal sets."""
    return tuple(np.array([mixed(s ^ key).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for key in (np.uint64(1), _FACTOR))


def signed(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, the name of the set (a, b), its buckets and one byte of each coordinate."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sets = shingle_sets(part, words)
                signatures = np.stack([signature(s) for s in sets])
                bands = signatures[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
                buckets = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(sets), axis=0)
                for i in range(BAND_ROWS):
                    buckets = mixed(buckets * _FACTOR + bands[:, :, i])
                a, b = set_names(sets)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(part.first, len(sets)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "a": a, "b": b,
                    "buckets": pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64())), "signature": pa.array([s.astype(np.uint8).tobytes() for s in signatures], pa.binary()),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, a long, b long, buckets array<long>, signature binary")


def sets_of(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """node and shingles, the full set as bytes, of some nodes.

    ``nodes`` has node, a and b; of rows that share a doc_id those with another set are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sets = shingle_sets(part, words)
                names = np.stack(set_names(sets))
                held = batch.slice(part.first, len(sets))
                right = (names == np.stack([held.column(c).to_numpy() for c in ("a", "b")])).all(axis=0)
                rows = pa.RecordBatch.from_pydict({"node": held.column("node"), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
                yield rows.filter(pa.array(right))

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(nodes.select("node", "a", "b"), "node")
    return texts.mapInArrow(cut, "node long, shingles binary").dropDuplicates(["node"])


def similar(one: bytes, other: bytes, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of all their shingles."""
    a, b = sorted((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)), key=len)
    if 100 * len(a) < percent * len(b):
        return False
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def least_agreement(percent: int) -> float:
    """Coordinates in which the signatures of sets at the threshold agree at the very least."""
    share = percent / 100
    return COORDINATES * share - DEVIATIONS * np.sqrt(COORDINATES * share * (1 - share))


def confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar; signatures rule out most others first."""

    @F.arrow_udf("boolean")
    def likely(x: pa.Array, y: pa.Array) -> pa.Array:
        rows = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, COORDINATES) for c in (x, y))
        return pa.array(np.equal(*rows).sum(axis=1) >= least_agreement(percent))

    @F.arrow_udf("boolean")
    def same(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([similar(p.as_py(), q.as_py(), percent) for p, q in zip(x, y, strict=True)], pa.bool_())

    def with_both(df: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            df = df.join(table.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
        return df

    near = stored(with_both(pairs, nodes, "signature").where(likely("signature_a", "signature_b")).select("a", "b"), "likely_pairs")
    return with_both(near, sets, "shingles").where(same("shingles_a", "shingles_b")).select("a", "b")


def block_pairs(rows: DataFrame) -> DataFrame:
    """Rows of ``place``, ``node`` and ``component`` copied to every pair of blocks they have part in.

    A place's nodes outside its largest component fill the first blocks, the others the rest;
    every pair with one of the first blocks becomes a group (place, i, j), i <= j.  Places of
    up to one block are a single group.
    """
    outside = F.col("component") != F.col("place")
    sizes = rows.groupBy("place").agg(F.count(F.lit(1)).alias("n"), F.count_if(outside).alias("n_outside"))
    blocks = stored(sizes.select(
        "place", F.when(F.col("n") <= BLOCK, 1).otherwise(F.ceil(F.col("n_outside") / BLOCK)).cast("int").alias("first"),
        F.when(F.col("n") <= BLOCK, 0).otherwise(F.ceil((F.col("n") - F.col("n_outside")) / BLOCK)).cast("int").alias("rest"),
    ), "minhash_blocks")
    dealt = F.xxhash64("node")
    mine = F.when(outside | (F.col("rest") == 0), F.pmod(dealt, "first")).otherwise(F.col("first") + F.pmod(dealt, F.greatest("rest", F.lit(1)))).cast("int")
    up_to = F.transform(F.sequence(F.lit(0), F.least(F.col("block"), F.col("first") - 1)), lambda i: F.struct(i.alias("i"), F.col("block").alias("j")))
    beyond = F.when((F.col("block") < F.col("first")) & (F.col("block") + 1 < F.col("first") + F.col("rest")), F.transform(
        F.sequence(F.col("block") + 1, F.col("first") + F.col("rest") - 1), lambda j: F.struct(F.col("block").alias("i"), j.alias("j"))
    )).otherwise(F.array().cast("array<struct<i: int, j: int>>"))
    return rows.join(blocks, "place").withColumn("block", mine).select("place", "node", "component", "block", F.explode(F.concat(up_to, beyond)).alias("pair")).select("place", "pair.*", "block", "node", "component")


def links_across(rows: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar nodes of one place that belong to different components."""
    dealt = stored(block_pairs(rows), "minhash_block_pairs")
    held = dealt.join(nodes.select("node", "signature"), "node").join(sets, "node")

    def compare(table: pa.Table) -> pa.Table:
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        block, node, component = (table[c].to_numpy() for c in ("block", "node", "component"))
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        found = []
        for x in np.flatnonzero(block == i):
            others = np.flatnonzero((block == j) & (component != component[x]) & ((i != j) | (node > node[x])))
            others = others[(signatures[others] == signatures[x]).sum(axis=1) >= least_agreement(percent)]
            mine = table["shingles"][x].as_py() if len(others) else b""
            found += [(node[x], node[y]) for y in others if similar(mine, table["shingles"][y].as_py(), percent)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return held.groupBy("place", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_sets(docs: DataFrame, words: int = 3, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row.

    Documents are linked when they share at least ``percent`` of the distinct shingles that
    either has; component_id is the smallest doc_id that links lead to, the document itself
    included, and kept marks that document.  Null texts and those without words have no
    shingles and no links.  Repeated rows are one document; a row without an id gives the
    others no id, has no component and is kept.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive and percent between 1 and 100")
    rows = stored(signed(docs, words), "minhash_signatures")
    same = rows.where("n_shingles > 0 and doc_id is not null").groupBy("a", "b")
    nodes = stored(same.agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"), F.first("signature").alias("signature")), "minhash_nodes")
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = stored(placed.groupBy("bucket").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", "least"), "minhash_buckets")
    members = stored(placed.join(shared, "bucket"), "minhash_members")
    met = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sets = stored(sets_of(docs, met, words), "minhash_sets")
    pairs = stored(members.where("node != least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct(), "minhash_pairs")
    links = stored(confirmed(pairs, nodes, sets, percent), "minhash_links")

    joined = components(links)
    held = stored(members.join(joined, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component")), "minhash_held")
    counted = held.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = F.max(F.struct("n", "component")).getField("component")
    mixed_up = stored(counted.groupBy("bucket").agg(largest.alias("place"), F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", "place"), "minhash_mixed")
    rest = stored(held.join(mixed_up, "bucket").select("place", "node", "component").distinct(), "minhash_rest")
    links = stored(links.unionByName(links_across(rest, nodes, sets, percent)), "minhash_links")

    named = stored(nodes.join(components(links), "node", "left").select("a", "b", F.coalesce("component", "node").alias("_component")), "minhash_components")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.when(F.col("doc_id").isNotNull(), F.col("_component")))
    return rows.select("doc_id", "n_shingles", "a", "b").join(named, ["a", "b"], "left").select("doc_id", "n_shingles", own.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
