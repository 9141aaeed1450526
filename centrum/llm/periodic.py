"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period q (words q apart are identical) that
holds at least four periods and that no neighbouring word extends.  Runs are found from
string synchronising sets.  At every scale s (a power of two) a hash of the s words that
follow selects some positions, in a way that depends on the next 2 s words alone.  In a
run with a period between s and 2 s, a selected position is selected again one period
later, with the same words after it, so neighbours of equal context propose all periods
of that scale.  Stretches whose period is at most a quarter of the scale would select too
much; they are known from smaller scales by then and left out.  The smallest periods are
read off directly.

The work for a text of n words grows with n times the number of scales, whatever the
number of runs.  Contexts are compared by 64-bit hashes, the ends of runs word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.wordhash import mixed, text_slices

PERIODS = 4
FIRST_SCALE = 4
NONE = np.uint64(2**64 - 1)
COMPARED_AT_ONCE = 1 << 20

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Runs(NamedTuple):
    """Runs [start, end) of a sequence and their smallest periods."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def joined(runs: list[Runs]) -> Runs:
    return Runs(*map(np.concatenate, zip(*runs, strict=True)))


def joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring stretches as one."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def short_periods(ids: np.ndarray) -> Runs:
    """Runs with a period below the first scale, by comparing words that lie so far apart."""
    found = []
    for period in range(1, FIRST_SCALE):
        equal = np.zeros(max(len(ids) - period, 0) + 2, np.int8)
        equal[1:-1] = ids[period:] == ids[: len(ids) - period] if len(ids) > period else 0
        start, stop = np.flatnonzero(np.diff(equal) == 1), np.flatnonzero(np.diff(equal) == -1)
        long = stop - start >= (PERIODS - 1) * period
        start, stop = start[long], stop[long]
        # Periods two and three are prime, so a smaller one can only be a single repeated word.
        single = np.ones(len(start), bool) if period > 1 else np.zeros(len(start), bool)
        for i in range(1, period):
            single &= ids[start] == ids[start + i]
        found.append(Runs(start[~single], stop[~single] + period, np.full((~single).sum(), period)))
    return joined(found)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from running minima of blocks of that width."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, NONE)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def selected_positions(names: np.ndarray, scale: int, known: Runs) -> np.ndarray:
    """The synchronising set of a scale: where the smallest hash lies at one end of the window.

    ``names`` has the hash of the ``scale`` words from each position on.
    """
    inside = (known.period * PERIODS <= scale) & (known.end - known.start >= scale) & (known.start < len(names))
    depth = np.zeros(len(names) + 1, np.int64)
    np.add.at(depth, known.start[inside], 1)
    np.add.at(depth, known.end[inside] - scale + 1, -1)
    names = np.where(np.cumsum(depth[:-1]) > 0, NONE, names)
    least = sliding_minimum(names, scale + 1)
    return np.flatnonzero((least != NONE) & ((least == names[: len(least)]) | (least == names[scale:])))


def matching(ids: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal the ones a period behind; ``most`` at most."""
    counts = np.zeros(len(at), np.int64)
    block = max(1, COMPARED_AT_ONCE // most)
    for first in range(0, len(at), block):
        here = at[first : first + block, None] + step * np.arange(most)
        other = here - step * period[first : first + block, None]
        within = (here >= 0) & (here < len(ids))
        equal = within & (ids[np.where(within, here, 0)] == ids[np.where(within, other, 0)])
        counts[first : first + block] = np.where(equal.all(axis=1), most, np.argmin(equal, axis=1))
    return counts


def runs_of_scale(ids: np.ndarray, names: np.ndarray, scale: int, known: Runs) -> Runs:
    """Runs with a period from ``scale`` up to twice that."""
    positions = selected_positions(names, scale, known)
    contexts = joined_hashes(names[positions], names[positions + scale])
    order = np.argsort(contexts, kind="stable")
    positions, contexts = positions[order], contexts[order]
    period = np.diff(positions)
    proposed = (contexts[1:] == contexts[:-1]) & (period >= scale) & (period < 2 * scale)
    first, period = positions[:-1][proposed], period[proposed]
    # What a pair shows to be periodic reaches to the end of its second context; such
    # stretches of one period belong together where they overlap by a period or more.
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(period) != 0) | (np.diff(first) > 2 * scale)])[: len(first)])
    closes = np.append(opens[1:], len(first))[: len(opens)] - 1
    start, end, period = first[opens], first[closes] + period[opens] + 2 * scale, period[opens]
    start = start - matching(ids, start - 1, period, -1, scale)
    end = end + matching(ids, end, period, 1, scale)
    long = end - start >= PERIODS * period
    return Runs(start[long], end[long], period[long])


def runs_of_words(ids: np.ndarray, sizes: np.ndarray) -> Runs:
    """All runs of at least four periods in a sequence of texts.

    Texts follow one another from the longest to the shortest, each closed by a number that
    occurs nowhere else; ``sizes`` are their numbers of words.  A scale is
    searched only in texts long enough for it, which are the first ones.
    """
    ends = np.cumsum(sizes + 1)
    found, names, scale = short_periods(ids), mixed(ids), 1
    while (texts := int(np.searchsorted(-sizes, -8 * scale, "right"))) > 0:
        end = int(ends[texts - 1])
        names = joined_hashes(names[: end - 2 * scale + 1], names[scale : end - scale + 1])
        scale *= 2
        if scale >= FIRST_SCALE:
            found = joined([found, runs_of_scale(ids[:end], names, scale, found)])
    return found


def collapsed_texts(texts: list[bytes], min_words: int) -> tuple[np.ndarray, list[Runs], list[bytes]]:
    """Number of words, runs in order of start and period, and the text left, of every text."""
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-sizes, kind="stable")
    starts = np.concatenate([[0], np.cumsum(sizes[order] + 1)])
    ids = np.empty(starts[-1], np.int64)
    closing = starts[1:] - 1
    ids[closing] = -1 - np.arange(len(texts))
    inner = np.ones(len(ids), bool)
    inner[closing] = False
    ids[inner] = pa.array([w for i in order for w in words[i]], pa.large_binary()).dictionary_encode().indices.to_numpy()
    runs = runs_of_words(ids, sizes[order])
    long = runs.end - runs.start >= min_words
    at = np.lexsort((runs.period[long], runs.start[long]))
    runs = Runs(*(x[long][at] for x in runs))
    repeated = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeated, runs.start + runs.period, 1)
    np.add.at(repeated, runs.end, -1)
    repeated = np.cumsum(repeated) > 0
    per_text = np.searchsorted(runs.start, starts)
    found: list[Runs] = [None] * len(texts)  # type: ignore[list-item]
    left: list[bytes] = [b""] * len(texts)
    for i, row in enumerate(order):
        a, b = per_text[i], per_text[i + 1]
        found[row] = Runs(runs.start[a:b] - starts[i], runs.end[a:b] - starts[i], runs.period[a:b])
        kept = words[row]
        if a < b:
            kept = [w for w, drop in zip(kept, repeated[starts[i] : starts[i + 1] - 1].tolist(), strict=True) if not drop]
        left[row] = b" ".join(kept)
    return sizes, found, left


def repeated_words(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """doc_id, n_words, runs and collapsed of every row.

    ``runs`` lists the runs of at least ``min_words`` words and four periods by start and
    period, with word numbers from 0.  ``collapsed`` is the text with only the first period
    of each run, its words joined by one space.  Words are separated by ASCII white space
    and compared exactly.  A null or empty text has no words and collapses to an empty one;
    rows that repeat an id, or have none, are treated like all others.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, got {min_words}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                held = part.data.tobytes()
                sizes, found, left = collapsed_texts([held[a:b] for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True)], min_words)
                runs = joined([*found, Runs(*np.zeros((3, 0), np.int64))])
                fields = pa.StructArray.from_arrays([pa.array(x) for x in (runs.start, runs.end - runs.start, runs.period)], ["start", "length", "period"])
                offsets = np.cumsum([0, *(len(r.start) for r in found)]).astype(np.int32)
                ids = batch.column("doc_id").slice(part.first, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.ListArray.from_arrays(offsets, fields), pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCHEMA)


def repetition_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_runs, the run with the most periods, and digests of all runs and of the text left.

    The run with the greatest length for its period is given by start, length, period and
    exponent_milli, its periods in thousandths; they are null without runs.  Of equal ones the first counts.
    """
    found = repeated_words(docs)
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "most.*", F.expr("most.length * 1000 div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
