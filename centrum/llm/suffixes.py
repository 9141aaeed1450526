"""Suffix arrays of byte strings in numpy."""

from __future__ import annotations

import numpy as np

WORD_BYTES = 8
FIRST_BYTES = 5
#: Two words are equal in as many leading bytes as there are bounds above their difference.
LEADING = np.array([256**i for i in range(WORD_BYTES)], np.uint64)


def leading_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number in byte order; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for i in range(WORD_BYTES):
        out = out << np.uint64(8) | padded[i : i + len(data)]
    return out


def sorted_keys(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of non-negative ``keys`` of so many bits, and the keys in that order.

    If a key and its place fit into one number, sorting these is several times faster
    than sorting places by key.
    """
    places = max(1, len(keys).bit_length())
    if bits + places > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << places | np.arange(len(keys)))
    return packed & ((1 << places) - 1), packed >> places


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by Larsson and Sadakane's refinement.

    Suffixes are first grouped by a few bytes.  Each round sorts the groups that still
    have several members by the group of the suffix as many bytes further on, which
    doubles the number of bytes compared, and leaves the others alone.
    """
    n, depth = len(data), FIRST_BYTES
    order, keys = sorted_keys((leading_words(data) >> np.uint64(8 * (WORD_BYTES - FIRST_BYTES))).astype(np.int64), 8 * FIRST_BYTES)
    new = np.ones(n, bool)
    new[1:] = keys[1:] != keys[:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    open_at = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_at):
        suffix = order[open_at]
        further = suffix + depth
        # Of suffixes that end before that, the shorter comes first.
        second = np.where(further < n, rank[np.minimum(further, n - 1)] + depth + 1, n - suffix)
        bits = (n + depth + 1).bit_length()
        by_key, keys = sorted_keys(rank[suffix] << bits | second, bits + n.bit_length())
        suffix = suffix[by_key]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        order[open_at] = suffix
        rank[suffix] = open_at[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        open_at = open_at[~(new & np.append(new[1:], True))]
        depth *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix in ``order`` shares with the one before it.

    ``order`` holds the suffixes of some stretches of the text, given by their ``starts``
    and ``lengths``.  By Kasai's rule a suffix shares at most one byte less than the one
    that starts a byte earlier, so each stretch is compared nearly once in all.  The
    stretches advance side by side, eight bytes at a time.  Where the earlier suffix's
    neighbour was the last of its stretch, the rule says nothing and counting starts anew.
    """
    n = len(data)
    words = np.concatenate([leading_words(data), np.zeros(most + WORD_BYTES, np.uint64)])
    before = np.full(n + 1, -1)
    before[order[1:]] = order[:-1]
    last = np.zeros(n + 1, bool)
    last[starts + lengths - 1] = True
    shared = np.zeros(n, np.int64)
    by_length = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[by_length], lengths[by_length]
    known, other = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
    for step in range(int(lengths[0]) if len(lengths) else 0):
        running = int(np.searchsorted(-lengths, -step, "left"))
        here = starts[:running] + step
        known = np.where(last[other[:running]] | (other[:running] < 0), 0, np.maximum(known[:running] - 1, 0))
        other = before[here]
        known[other < 0] = 0
        limit = np.minimum(most, n - np.maximum(here, other))
        left = np.flatnonzero((other >= 0) & (known < limit))
        while len(left):
            differ = words[here[left] + known[left]] ^ words[other[left] + known[left]]
            equal = WORD_BYTES - np.searchsorted(LEADING, differ, "right")
            known[left] = np.minimum(known[left] + equal, limit[left])
            left = left[(differ == 0) & (known[left] < limit[left])]
        shared[here] = known
    return shared[order]
