"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most two bits both differ in at most one bit from
some third number.  Every distinct fingerprint is therefore sent to all numbers within
half the distance, and those that meet at a number are checked and linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.storage import stored
from centrum.operators.components import components

BITS = 64
HASH_SEED = 42
#: Fingerprints that one task turns into variants, so that the number of tasks follows the table.
SPREAD = 10_000
COUNTED_AT_ONCE = 1 << 14


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The bits that are set in more than half of the text's shingle hashes.

    Lower-cases A to Z, splits at ASCII white space and hashes each run of
    ``shingle_words`` words, repeats included; a shorter text is one shingle, and a
    text without words gives 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)), np.uint64, n
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        part = hashes[at : at + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint, as a signed 64-bit number, of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def links_within(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all ``node`` values whose fingerprints differ in ``max_bits`` bits or fewer.

    What meets at a number lies in a ball of half the distance around it, so a group is
    bounded by the size of that ball and all of it is close enough.  Linking a group to
    its smallest node joins the same documents as linking every pair.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that half of it is a whole number of bits")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(BITS), n)]
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in flips])
    met = distinct.repartition(1 + distinct.count() // SPREAD, "fingerprint").select(
        F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("variant"), F.struct("node", "fingerprint").alias("member")
    ).groupBy("variant").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    pairs = met.select(F.explode("members").alias("x"), F.array_min("members").alias("y")).where("x.node > y.node")
    return pairs.where(F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id that links lead to, the document itself included.
    Equal fingerprints are linked once, through their smallest doc_id.  Null and empty
    texts have the fingerprint 0 and are linked like others.
    """
    hashed = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    linked = components(links_within(distinct, max_bits))
    named = stored(
        distinct.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint_components"
    )
    return hashed.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without those that have a near-duplicate of smaller doc_id."""
    later = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(stored(later, "later_copies"), "doc_id", "left_anti").select(docs.columns)
