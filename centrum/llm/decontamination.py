"""Benchmark questions found in documents, also when their numbers or names were changed.

Texts are reduced to templates: numbers, names and units of measurement become typed
placeholders, other words are lower-cased, punctuation goes.  Windows of template words
and of the true words are looked up in hash tables of the benchmark's windows.  A window counts only if its
changed values are replaced by the same new value wherever the item has them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.wordhash import TextSlice, mixed, prefix_sums, span_hashes, text_slices, words

WINDOW_WORDS = 8
#: Shorter items are found only word for word; their templates can't be told from ordinary text.
LEAST_WORDS = 5
#: So many consecutive words of an item are a leak, however long the item is.
PASSAGE_WORDS = 50
#: Benchmark text held by the executors at once.
BLOCK_BYTES = 32 << 20
NUMBER, NAME, UNIT = 1, 2, 3
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec min h hr hrs kb mb gb v w kw hz khz mhz "
    "metres meters miles feet inches grams kilograms pounds litres liters seconds minutes hours days weeks months years dollars euros cents percent"
).split()


def _hashes(text: str) -> np.ndarray:
    part = next(text_slices(pa.array([text])))
    found = words(part)
    return span_hashes(prefix_sums(part.data, folded=True), found.start, found.end)


class Template(NamedTuple):
    """Words of some rows: their template values, true values, placeholder kinds and number in each row."""

    value: np.ndarray
    word: np.ndarray
    kind: np.ndarray
    counts: np.ndarray


UNIT_HASHES = np.sort(_hashes(" ".join(UNITS)))


def among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted, non-empty table."""
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def template(part: TextSlice) -> Template:
    """A number starts with a digit, a unit follows one, and a name has a capital inside a sentence."""
    found = words(part)
    row = np.repeat(np.arange(len(found.counts)), found.counts)[~found.symbol]
    start, end = found.start[~found.symbol], found.end[~found.symbol]
    counts = np.bincount(row, minlength=len(found.counts))
    if not len(start):
        return Template(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int8), counts)
    word = span_hashes(prefix_sums(part.data, folded=True), start, end)
    data = np.concatenate([part.data, [0]])
    first, second = data[start], data[start + 1]
    number = (first >= 48) & (first <= 57)
    capital = (first >= 65) & (first <= 90) & ~((second >= 65) & (second <= 90)) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    stops = np.concatenate([[0], np.cumsum(np.isin(part.data, np.frombuffer(b".!?:\n", np.uint8)))])
    inner = np.zeros(len(start), bool)
    inner[1:] = (row[1:] == row[:-1]) & (stops[start[1:]] == stops[end[:-1]])
    unit = np.zeros(len(start), bool)
    unit[1:] = number[:-1] & (row[1:] == row[:-1]) & among(word[1:], UNIT_HASHES)
    kind = np.select([number, unit, capital & inner], [NUMBER, UNIT, NAME], 0).astype(np.int8)
    return Template(np.where(kind > 0, kind.astype(np.uint64), word), word, kind, counts)


def windows(found: Template, size: int, exact: bool) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows inside a row.

    ``exact``: windows of the true words; otherwise of template words, at least half of them literal.
    """
    values = found.word if exact else found.value
    last = np.repeat(np.cumsum(found.counts), found.counts) - size
    n = max(0, len(found.value) - size + 1)
    hashes, literal = np.zeros(n, np.uint64), np.zeros(n, np.int16)
    for i in range(size):
        hashes = mixed(hashes + values[i : n + i]) if i == size - 1 else (hashes + values[i : n + i]) * np.uint64(0x9E3779B97F4A7C15)
        literal += found.kind[i : n + i] == 0
    at = np.flatnonzero((np.arange(n) <= last[:n]) & (exact | (2 * literal >= size)))
    return at, hashes[at]


def consistent(own: Template, found: Template, shift: int, spans: list[tuple[int, int]]) -> np.ndarray:
    """The words of the matched windows (start, size) in which no value contradicts another.

    An item's value that has several new ones in the text rules out the windows that hold
    a changed one; two values may become the same.
    """
    here = np.unique(np.concatenate([np.arange(p, p + size) for p, size in spans]))
    old, new = own.word[here - shift], found.word[here]
    slot = found.kind[here] > 0
    replaced: dict[int, set[int]] = {}
    for a, b in zip(old[slot].tolist(), new[slot].tolist(), strict=True):
        replaced.setdefault(a, set()).add(b)
    wrong = {p for p, a, b in zip(here.tolist(), old.tolist(), new.tolist(), strict=True) if a != b and len(replaced.get(a, ())) != 1}
    kept = [np.arange(p, p + size) for p, size in spans if wrong.isdisjoint(range(p, p + size))]
    return np.unique(np.concatenate([np.zeros(0, np.int64), *kept]))


class Benchmark:
    """The windows of benchmark items in order of their hashes."""

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        kept = [(i, t) for i, t in zip(item_ids, texts, strict=True) if t and i is not None]
        parts = [(i, template(next(text_slices(pa.array([t]))))) for i, t in kept]
        self.items = [(i, t) for i, t in parts if len(t.value)]
        self.tables = {}
        sizes = {min(WINDOW_WORDS, len(t.value)) for _, t in self.items}
        for size, exact in [(n, True) for n in sizes] + [(n, False) for n in sizes if n >= LEAST_WORDS]:
            found = [(k, *windows(t, size, exact)) for k, (_, t) in enumerate(self.items) if min(WINDOW_WORDS, len(t.value)) == size]
            hashes = np.concatenate([h for _, _, h in found])
            item, at = np.concatenate([np.full(len(h), k) for k, _, h in found]), np.concatenate([a for _, a, _ in found])
            order = np.argsort(hashes, kind="stable")
            self.tables[size, exact] = hashes[order], item[order], at[order]

    def matches(self, part: TextSlice, least_share: float) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item id, matched words, the item's words and changed values of each leak in some rows."""
        found = template(part)
        starts = np.cumsum(found.counts)
        hits: dict[tuple[int, int], dict[int, list[tuple[int, int]]]] = {}
        for (size, exact), (hashes, item, at) in self.tables.items():
            if not len(hashes):
                continue
            place, value = windows(found, size, exact)
            place = place[among(value, hashes)]
            value = value[among(value, hashes)]
            low, high = np.searchsorted(hashes, value), np.searchsorted(hashes, value, "right")
            for p, a, b in zip(place.tolist(), low.tolist(), high.tolist(), strict=True):
                row = int(np.searchsorted(starts, p, "right"))
                for k in range(a, b):
                    hits.setdefault((row, int(item[k])), {}).setdefault(p - int(at[k]), []).append((p, size))
        for (row, k), shifts in sorted(hits.items()):
            item_id, own = self.items[k]
            covered, changed, longest = np.zeros(len(own.value), bool), 0, 0
            for shift, spans in shifts.items():
                here = consistent(own, found, shift, spans)
                covered[here - shift] = True
                breaks = np.flatnonzero(np.diff(here, prepend=-2, append=-2) != 1)
                longest = max(longest, int(np.diff(breaks).max(initial=0)))
                old, new = own.word[here - shift], found.word[here]
                changed += len(set(zip(old[old != new].tolist(), new[old != new].tolist(), strict=True)))
            if longest >= PASSAGE_WORDS or covered.sum() >= least_share * len(covered):
                yield row, item_id, int(covered.sum()), len(covered), changed


def leaked_items(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.3) -> DataFrame:
    """One row for each document and benchmark item that it holds at least ``least_share`` of.

    A passage of ``PASSAGE_WORDS`` consecutive words of the item is enough as well.

    Returns doc_id, item_id, matched_words, item_words and changed_values.  ``benchmark``
    has item_id and text and is matched in blocks of bounded size; items under five words
    are found only word for word.  Null and empty texts match nothing.  Repeated documents are reported one
    by one.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = 1 + int(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // BLOCK_BYTES
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, matched_words int, item_words int, changed_values int"

    def against(block: int) -> DataFrame:
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(held["item_id"].tolist(), held["text"].tolist()))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = schema.replace(",", "").split()[::2]
            for batch in batches:
                ids = batch.column("doc_id")
                found = [(ids[part.first + row].as_py(), *rest) for part in text_slices(batch.column("text")) for row, *rest in shared.value.matches(part, least_share)]
                columns = list(zip(*found, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 2 else pa.int32()) for i, c in enumerate(columns)], names)

        return texts.mapInArrow(match, schema)

    return reduce(DataFrame.unionByName, map(against, range(blocks)))
