"""Even shards of a corpus by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id, so
equal texts stand together.  The boundaries between shards are found by counting:
each round splits the key range around every open boundary into even probes,
sums the exact bytes below each, and keeps the range that holds the target.  When
all boundaries are close enough, one exchange puts every row into its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.llm.storage import numbered, stored

PROBE_BITS = 12
KEY_BITS = 64
ROW_BYTES = 16
LOWEST, END = -(1 << 63), 1 << 63
#: A boundary: rows whose (text hash, id hash) is not below it belong to later shards.
Boundary = tuple[int, int]


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 16), text_crc32 and the two sort keys.

    A null text counts as no bytes.  Other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"), F.xxhash64(F.col("doc_id").cast("long")).alias("id_key"),
    )


def find_boundaries(sizes: DataFrame, shards: int, tolerance: float = 0.001) -> list[Boundary]:
    """Boundaries that split the bytes evenly, each within ``tolerance`` of a mean shard.

    A range of a single row or of wholly equal keys can't be split further; then the
    nearer side is taken.  Each round collects at most shards x 2**PROBE_BITS sums.
    """
    total = int(sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    near = tolerance * total / shards
    found: dict[int, Boundary] = {}
    # An open range: its text key (None while that is still being split), its prefix, the bytes below it, its targets.
    ranges = [(None, 0, 0, [(j, total * j / shards) for j in range(1, shards)])]
    done_bits, of_id = 0, False
    while ranges and total:
        key, shift = ("id_key" if of_id else "text_key"), max(0, KEY_BITS - done_bits - PROBE_BITS)
        held = sizes
        if done_bits or of_id:
            wanted = [(t, p) for t, p, _, _ in ranges]
            held = sizes.where(_in_ranges(wanted, key, KEY_BITS - done_bits, of_id))
        probe = F.shiftright(key, shift)
        groups = [*(["text_key"] if of_id else []), probe.alias("probe")]
        counted = held.groupBy(*groups).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
        narrower = []
        for text_key, prefix, below, targets in ranges:
            inside = sorted(
                (r["probe"], r["size"], r["n"]) for r in counted
                if (not of_id or r["text_key"] == text_key) and (done_bits == 0 or r["probe"] >> (KEY_BITS - done_bits - shift) == prefix)
            )
            for value, size, n in inside:
                here = [(j, t) for j, t in targets if below <= t < below + size]
                last = n == 1 or of_id and shift == 0
                open_here = [(j, t) for j, t in here if not last and min(t - below, below + size - t) > near]
                for j, t in here:
                    if (j, t) not in open_here:
                        found[j] = _boundary(text_key, value + (t - below > below + size - t), shift, of_id)
                if open_here:
                    narrower.append((value if shift == 0 and not of_id else text_key, value, below, open_here))
                below += size
        ranges, done_bits = narrower, KEY_BITS - shift
        if shift == 0:
            ranges, done_bits, of_id = [(t, 0, b, x) for t, _, b, x in ranges], 0, True
    return [found[j] for j in sorted(found)]


def _in_ranges(wanted: list[tuple[int | None, int]], key: str, shift: int, of_id: bool) -> Column:
    if not of_id:
        return F.shiftright(key, shift).isin([p for _, p in wanted])
    texts = F.col("text_key").isin([t for t, _ in wanted])
    return texts if shift == KEY_BITS else texts & F.shiftright(key, shift).isin([p for _, p in wanted])


def _boundary(text_key: int | None, value: int, shift: int, of_id: bool) -> Boundary:
    start = value << shift
    if not of_id:
        return start, LOWEST
    return (text_key, start) if start < END else (text_key + 1, LOWEST)


def shard_of(boundaries: list[Boundary]) -> Column:
    """The number of boundaries at or below a row's keys."""
    kept = [F.struct(F.lit(a).cast("long"), F.lit(b).cast("long")) for a, b in boundaries if a < END]
    if not kept:
        return F.lit(0)
    return F.size(F.filter(F.array(*kept), lambda b: b <= F.struct(F.col("text_key"), F.col("id_key"))))


def even_shards(docs: DataFrame, shards: int = 40, tolerance: float = 0.001) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size, text_crc32, law, shard, slot (from 0 without gaps in each
    shard) and grown_shard, which is null because these shards depend on the whole
    corpus.  Equal texts share a shard unless a boundary must cut a large group of
    them.  Repeated rows stay apart as rows of their own; an empty table has no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    sizes = stored(document_sizes(docs), "document_sizes")
    placed = sizes.withColumn("shard", shard_of(find_boundaries(sizes, shards, tolerance)).cast("int"))
    slots = numbered(placed, ["shard"], ["text_key", "id_key", "doc_id"], "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 40, tolerance: float = 0.001) -> None:
    """Write all columns of ``docs`` as Parquet folders ``shard=N``, exchanging the rows once.

    A column of ``docs`` named ``shard`` is replaced.
    """
    sizes = stored(document_sizes(docs), "document_sizes")
    keys = {"text_key": F.xxhash64(F.coalesce("text", F.lit(""))), "id_key": F.xxhash64(F.col("doc_id").cast("long"))}
    where = shard_of(find_boundaries(sizes, shards, tolerance))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"])
    placed = docs.select(row.alias("row"), *[v.alias(k) for k, v in keys.items()]).select("row", where.alias("shard"))
    placed.repartition("shard").select("row.*", "shard").write.partitionBy("shard").parquet(path)
