"""Runs of repeated words against a search by definition.  All texts are made up."""

import random
from fractions import Fraction
from hashlib import sha256

from centrum.llm import periodic
from tests.llm import rows


def runs_by_definition(words, min_words=6):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            stretch = words[start : stop + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(min_words, 4 * period) and not smaller:
                found.append((start, len(stretch), period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def text_with_runs(rng, words):
    out = []
    while len(out) < words:
        piece = [rng.choice("abcde"[: rng.choice([1, 2, 5])]) for _ in range(rng.randint(1, 40))]
        out += piece if rng.random() < 0.5 else (piece * 9)[: rng.randint(1, 8 * len(piece))]
    return out[:words]


def test_same_as_by_definition(spark):
    rng = random.Random(11)
    texts = [text_with_runs(rng, n) for n in [0, 1, 5, 6, 7, 8, 40, 90, 150] * 8]
    docs = rows.frame(spark, [rng.choice([" ", "\t", " \n"]).join(t) for t in texts])
    for row in periodic.repeated_words(docs).collect():
        words = texts[row.doc_id]
        expected = runs_by_definition(words)
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert (row.n_words, row.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))


def test_long_periods_and_long_texts():
    rng = random.Random(3)
    block = [str(rng.random()) for _ in range(5000)]
    words = ["x", *block * 5, *block[:77], "y"]
    sizes, found, left = periodic.collapsed_texts([" ".join(words).encode()], 6)
    assert [tuple(map(int, r)) for r in zip(*found[0], strict=True)] == [(1, 25078, 5000)]
    assert left == [" ".join(["x", *block, "y"]).encode()]


def test_report_names_the_run_with_most_periods(spark):
    texts = ["a b c d", "k " * 8 + "a b " * 5 + "c " * 8, None, "a b c " * 4 + "a"]
    found = {r.doc_id: r for r in periodic.repetition_report(rows.frame(spark, texts)).collect()}
    assert [found[i].n_runs for i in range(4)] == [0, 3, 0, 1]
    assert (found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (0, 8, 1, 8000)
    assert (found[3].length, found[3].exponent_milli) == (13, int(1000 * Fraction(13, 3)))
    assert found[0].start is None and found[2].runs_sha256 == sha256(b"").hexdigest()
    assert found[1].runs_sha256 == sha256(b"0,8,1\n8,10,2\n18,8,1\n").hexdigest()
    assert found[1].collapsed_sha256 == sha256(b"k a b c").hexdigest()
