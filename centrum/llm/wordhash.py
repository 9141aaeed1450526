"""Word positions and word hashes of whole Arrow text columns, without a loop over words.

The hash of a word is read off prefix sums of a polynomial over the bytes, so
every word of a batch costs the same few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, WORD, SYMBOL = 0, 1, 2
SLICE_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all the others."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


_KIND = np.full(256, SYMBOL, np.uint8)
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = WORD
_KIND[[*range(0, 33), 127]] = SPACE
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E6C63D0876A9A47
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base, and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_sums(data: np.ndarray, folded: bool = False) -> np.ndarray:
    """Sums whose differences identify the byte strings between two positions."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if folded else _BYTE)[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings [start, end), equal for equal strings."""
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start])


class TextSlice(NamedTuple):
    """Some whole rows of a text column: the first row, row offsets and all their bytes."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of whole rows of about ``size`` bytes; null counts as empty.

    A text above that size forms a run of its own, so memory follows the longest text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield TextSlice(row, offsets[row : stop + 1] - offsets[row], data[offsets[row] : offsets[stop]])
        row = stop


class Words(NamedTuple):
    """Words and single symbols in text order; ``counts`` has their number in each row."""

    start: np.ndarray
    end: np.ndarray
    symbol: np.ndarray
    counts: np.ndarray


def words(part: TextSlice) -> Words:
    """Words (runs of letters, digits and non-ASCII characters) and symbols of each row."""
    kind = _KIND[part.data]
    row_starts = np.zeros(len(kind) + 1, bool)
    row_starts[part.offsets] = True
    inside = np.zeros(len(kind) + 2, bool)
    inside[1:-1] = kind == WORD
    opens = inside[1:-1] & (~inside[:-2] | row_starts[:-1])
    closes = np.flatnonzero(inside[:-1] & (~inside[1:] | row_starts))
    symbol = kind == SYMBOL
    start = np.flatnonzero(opens | symbol)
    symbol = symbol[start]
    end = start + 1
    end[~symbol] = closes
    return Words(start, end, symbol, np.diff(np.searchsorted(start, part.offsets)))
