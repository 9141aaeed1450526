"""Groups of similar shingle sets against a comparison of all pairs.  All texts are made up."""

import random
import re

import pytest

from centrum.llm import minhash
from tests.llm import rows


def edited(rng, words, share):
    return [f"w{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def components_of_all_pairs(texts, percent=85):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    smallest = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                if smallest[a] != smallest[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                    changed = True
    return {i: (len(s), smallest[i], smallest[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [512, 8])
def test_same_groups_as_all_pairs(spark, monkeypatch, block):
    """Near copies of one text with more and more edits, so that many lie close to the threshold."""
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(4)
    templates = [rows.prose(i, 120).split() for i in range(3)]
    texts = [" ".join(edited(rng, templates[i % 3], rng.choice([0, 0.01, 0.02, 0.03, 0.05]))) for i in range(90)]
    texts += ["", None, " \t", "one", "ONE", "one two", "one  Two\n", "É x y", "é x y", texts[5].upper()]
    rng.shuffle(texts)
    found = minhash.near_duplicate_sets(rows.frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == components_of_all_pairs(texts)


def test_signatures_estimate_similarity():
    part = next(minhash.text_slices(minhash.pa.array([rows.prose(1, 2000), rows.prose(1, 2000)[:6000], rows.prose(2, 2000)])))
    sets = minhash.shingle_sets(part, 3)
    signatures = [minhash.signature(s) for s in sets]
    for a, b in ((0, 1), (0, 2), (1, 2)):
        similarity = len(set(sets[a]) & set(sets[b])) / len(set(sets[a]) | set(sets[b]))
        assert abs((signatures[a] == signatures[b]).mean() - similarity) < 0.1


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (7, "e f g h"), (9, "e f g h"), (None, "a b c d"), (8, "a b c d"), (None, None)], "doc_id long, text string")
    found = [tuple(r) for r in minhash.near_duplicate_sets(docs).collect()]
    assert sorted(found, key=str) == sorted([(7, 2, 7, True)] * 3 + [(9, 2, 7, False), (8, 2, 7, False), (None, 2, None, True), (None, 0, None, True)], key=str)
