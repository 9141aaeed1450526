"""Passages that occur more than once in a corpus, found with suffix arrays.

Every string of ``length`` bytes is filed under its anchor, the 32 bytes in it with the
smallest hash, so equal strings share an anchor.  Anchors that occur only once drop out.
The text around the others is cut into segments, each with all the strings of one
anchor; copies of a segment become one with a weight.  Shards of whole anchors then get
a suffix array with common prefixes, in which equal strings are neighbours.

An anchor with very many segments is spread over several shards.  Each hands on its
sorted list of strings, cut at fixed bounds, and the lists are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.storage import stored
from centrum.llm.suffixes import common_prefixes, suffix_array
from centrum.llm.wordhash import TextSlice, mixed, powers, prefix_sums, span_hashes, text_slices

ANCHOR_BYTES = 32
#: Segments of one anchor in a shard, and bytes sorted at once unless an anchor has more.
SHARD_SEGMENTS = 2000
SHARD_BYTES = 1 << 19
#: start: first string of the segment in its document; strings: how many start in it.
SEGMENT = "anchor long, segment long, start int, strings int"
#: The repeated strings of a segment as a range of starts, counted from its first.
SPAN = "anchor long, segment long, low int, high int"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    ahead = np.minimum.accumulate(padded.reshape(blocks, width), axis=1).ravel()
    behind = np.minimum.accumulate(padded.reshape(blocks, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def segments(part: TextSlice, length: int) -> tuple[np.ndarray, ...]:
    """Row, anchor hash, segment hash, start and number of strings of the segments of some rows."""
    n = len(part.data) - ANCHOR_BYTES + 1
    if len(part.data) < length:
        return (np.zeros(0, np.int64),) * 5
    sums = prefix_sums(part.data)
    anchors = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * powers(len(sums))[1][:n])
    low = np.uint64(0xFFFFFFFF)
    least = (sliding_least(anchors & ~low | np.arange(n, dtype=np.uint64), length - ANCHOR_BYTES + 1) & low).astype(np.int64)
    sizes = np.diff(part.offsets)
    row_start = np.repeat(part.offsets[:-1], sizes)[: len(least)]
    whole = np.arange(len(least)) - row_start <= np.repeat(sizes, sizes)[: len(least)] - length
    starts = np.flatnonzero(whole)
    first = np.flatnonzero(np.concatenate([[True], np.diff(least[starts]) != 0])) if len(starts) else starts
    strings = np.diff(first, append=len(starts))
    start = starts[first]
    row = np.searchsorted(part.offsets, start, "right") - 1
    return row, anchors[least[start]].view(np.int64), span_hashes(sums, start, start + strings + length - 1).view(np.int64), start - part.offsets[row], strings


def find_segments(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                row, anchor, segment, start, strings = segments(part, length)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(row + part.first)), "anchor": anchor, "segment": segment,
                    "start": start.astype(np.int32), "strings": strings.astype(np.int32),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(find, f"doc_id long, {SEGMENT}")


def segment_texts(docs: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """Distinct segments whose anchor occurs more than once: their weight, shard and bytes."""
    kinds = found.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("weight"), F.min(F.struct("doc_id", "start", "strings")).alias("first"))
    kinds = stored(kinds.select("anchor", "segment", "weight", "first.*"), "segment_kinds")
    shared = stored(
        kinds.groupBy("anchor").agg(F.sum("weight").alias("n"), F.ceil(F.count(F.lit(1)) / SHARD_SEGMENTS).cast("int").alias("shards")).where("n > 1").drop("n"),
        "shared_anchors",
    )
    wanted = kinds.join(shared, "anchor").select("doc_id", F.struct("anchor", "segment", "weight", "shards", "start", "strings").alias("cut"))
    wanted = stored(wanted.groupBy("doc_id").agg(F.collect_list("cut").alias("cuts")), "wanted_segments").hint("shuffle_hash")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(batch.column("text"), batch.column("cuts"), strict=True):
                data, rows = text.as_py().encode(), cuts.values
                starts, strings = rows.field("start").to_numpy(), rows.field("strings").to_numpy()
                texts = [data[a : a + n + length - 1] for a, n in zip(starts.tolist(), strings.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({**{c: rows.field(c) for c in ("anchor", "segment", "weight", "shards")}, "bytes": pa.array(texts, pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(wanted, "doc_id").select("text", "cuts")
    rows = texts.mapInArrow(cut, "anchor long, segment long, weight long, shards int, bytes binary")
    return stored(rows.withColumn("shard", F.pmod("segment", "shards").cast("int")), "segment_texts")


class Shard:
    """Some segments side by side: their bytes, where they start and the strings that count."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows, self.length = rows, length
        texts = rows["bytes"].to_pylist()
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(sizes) - sizes
        self.of = np.repeat(np.arange(len(texts)), sizes)
        self.counts = sizes - length + 1
        self.own = np.arange(len(self.data)) - self.starts[self.of] < self.counts[self.of]

    def repeated(self) -> np.ndarray:
        """Positions whose string occurs again in the shard, by weight."""
        order = suffix_array(self.data)
        order = order[self.own[order]]
        shared = common_prefixes(self.data, order, self.starts, self.counts, self.length)
        group = np.cumsum(shared < self.length)
        weight = np.bincount(group, self.rows["weight"].to_numpy()[self.of[order]])
        again = np.zeros(len(self.data), bool)
        again[order] = weight[group] > 1
        return again

    def strings(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all strings that count."""
        at = np.flatnonzero(self.own)
        return at, span_hashes(prefix_sums(self.data), at, at + self.length)

    def spans(self, repeated: np.ndarray) -> pa.Table:
        """The repeated strings as ranges of starts, counted from the segment's first."""
        edge = np.flatnonzero(repeated[1:] != repeated[:-1]) + 1 if len(repeated) else np.zeros(0, np.int64)
        edge = np.unique(np.concatenate([edge, self.starts, [len(repeated)]])).astype(np.int64)
        low, high = edge[:-1][repeated[edge[:-1]]], edge[1:][repeated[edge[:-1]]]
        of = self.of[low]
        return pa.table({
            "anchor": self.rows["anchor"].take(pa.array(of)), "segment": self.rows["segment"].take(pa.array(of)),
            "low": (low - self.starts[of]).astype(np.int32), "high": (high - self.starts[of] - 1).astype(np.int32),
        })


def repeats_in_shards(texts: DataFrame, length: int) -> DataFrame:
    """Repeated strings of each shard.  Anchors are dealt so that a shard has about ``SHARD_BYTES``."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("bytes")), F.lit(0))).first()[0]
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(1 + size // SHARD_BYTES)))

    def search(rows: pa.Table) -> pa.Table:
        shard = Shard(rows, length)
        return shard.spans(shard.repeated())

    return dealt.groupBy("part", "shard").applyInArrow(search, SPAN)


def repeats_across_shards(texts: DataFrame, length: int) -> DataFrame:
    """Strings that lie in several shards of one anchor."""
    spread = texts.where("shards > 1")

    def listed(rows: pa.Table) -> pa.Table:
        """The sorted string hashes of a shard, cut into as many ranges as the anchor has shards."""
        found, shards = np.unique(Shard(rows, length).strings()[1]), rows["shards"][0].as_py()
        bounds = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
        cuts = np.split(found, np.searchsorted(found, bounds))
        return pa.table({
            "anchor": rows["anchor"].slice(0, 1).take(pa.array([0] * shards)), "shard": rows["shard"].slice(0, 1).take(pa.array([0] * shards)),
            "range": pa.array(range(shards), pa.int32()), "strings": pa.array([c.tobytes() for c in cuts], pa.binary()),
        })

    def merged(rows: pa.Table) -> pa.Table:
        """Of each list, the hashes that another list has too."""
        lists = [np.frombuffer(x, np.uint64) for x in rows["strings"].to_pylist()]
        union = np.sort(np.concatenate(lists))
        both = [x[np.searchsorted(union, x, "right") - np.searchsorted(union, x) > 1].tobytes() for x in lists]
        return pa.table({"anchor": rows["anchor"], "shard": rows["shard"], "strings": pa.array(both, pa.binary())})

    lists = spread.groupBy("anchor", "shard").applyInArrow(listed, "anchor long, shard int, range int, strings binary")
    shared = lists.groupBy("anchor", "range").applyInArrow(merged, "anchor long, shard int, strings binary")

    def located(rows: pa.Table, found: pa.Table) -> pa.Table:
        shard = Shard(rows, length)
        repeated = np.zeros(len(shard.data), bool)
        at, strings = shard.strings()
        repeated[at] = np.isin(strings, np.frombuffer(b"".join(found["strings"].to_pylist()), np.uint64))
        return shard.spans(repeated)

    keys = ("anchor", "shard")
    return spread.groupBy(*keys).cogroup(shared.groupBy(*keys)).applyInArrow(located, SPAN)


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id and passages: the byte ranges (low, high) covered by strings of ``length`` bytes that start elsewhere too.

    The ranges of a document may overlap.  Documents without any are left out.
    """
    if length <= ANCHOR_BYTES:
        raise ValueError(f"length must be over {ANCHOR_BYTES}")
    found = stored(find_segments(docs, length), "segments")
    texts = segment_texts(docs, found, length)
    spans = stored(repeats_in_shards(texts, length).unionByName(repeats_across_shards(texts, length)), "repeated_strings")
    here = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + length).alias("high"))
    return found.join(spans, ["anchor", "segment"]).groupBy("doc_id").agg(F.collect_list(here).alias("passages"))


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept, the bytes outside the passages joined up.

    A cut may split a character, so ``kept`` is binary.  A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("passages"), strict=True):
                data = (text.as_py() or "").encode()
                kept, end, spans = [], 0, 0
                if ranges.is_valid:
                    low, high = (ranges.values.field(c).to_numpy() for c in ("low", "high"))
                    order = np.argsort(low, kind="stable")
                    for a, b in zip(low[order].tolist(), high[order].tolist(), strict=True):
                        spans += a > end or not end
                        kept.append(data[end:a])
                        end = max(end, b)
                left = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(left), spans, left))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())], names)

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(passages.hint("shuffle_hash"), "doc_id", "left")
    return joined.select("doc_id", "text", "passages").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every repeated passage, first copies included, and describe what is left.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every document.
    Passages are judged on the whole input, so the order of documents plays no part.
    Rows that repeat a doc_id must be equal; they count as copies.  A row without a
    doc_id is neither searched nor cut.
    """
    left = cut_passages(docs, stored(repeated_passages(docs, length), "passages"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
