"""The corpus operators against plain versions of the same rules, and held-out accuracy."""

import collections
import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from centrum.llm import decontamination, language, lines, nearest, packing, quality, repeats, sharding, simhash, tokens
from centrum.llm.suffixes import common_prefixes, suffix_array
from centrum.operators.components import components
from centrum.session import work_path
from tests.llm import rows

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_quality_on_unseen_documents(spark):
    rng = random.Random(3)
    texts, good = [], []
    for i in range(300):
        text, good_one = rows.prose(i, rng.randint(30, 80)), rng.random() < 0.7
        texts.append(text if good_one else text.replace(" ", "## "))
        good.append(int(good_one))
    labels = spark.createDataFrame(list(enumerate(good)), "doc_id long, quality int")
    scored = [r for r in quality.quality_scores(rows.frame(spark, texts), labels).collect() if r.held_out]
    assert len(scored) > 30
    assert np.mean([r.predicted == good[r.doc_id] for r in scored]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)


def test_language_on_unseen_documents(spark):
    frames = [rows.frame(spark, [rows.prose(k * 100 + i, 30, alphabet) for i in range(40)], lang) for k, (lang, alphabet) in enumerate([("aa", "abcdef"), ("bb", "efghijk"), ("cc", "éèklmn")])]
    docs = frames[0]
    for k, more in enumerate(frames[1:], 1):
        docs = docs.unionByName(more.withColumn("doc_id", more.doc_id + 100 * k))
    truth = {r.doc_id: r.lang for r in docs.collect()}
    found = [r for r in language.document_languages(docs).collect() if r.held_out]
    assert found and all(r.lang_pred == truth[r.doc_id] for r in found)


def test_profiles_decide_which_documents_stay(spark):
    known = [(i, rows.prose(i, 30), "aa" if i % 3 else None) for i in range(30)]
    others = [(30, "Ωμέγα άλφα βήτα γάμμα δέλτα", None), (31, "123 ?!", "aa"), (32, None, "aa"), (None, rows.prose(40, 30), None)]
    docs = spark.createDataFrame(known + others, "doc_id long, text string, lang string").withColumn("_found", F.lit("kept"))
    found = language.in_known_languages(docs)
    assert found.columns == docs.columns
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.lang) for r in found.collect()) == [(i, "aa") for i in range(-1, 30)]
    assert language.in_known_languages(docs, languages=("bb",)).count() == 0


def test_no_document_is_lost_without_labelled_ones(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "Ωμέγα", None), (3, "123", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.in_known_languages(docs).collect()) == [1, 2]


def plain_fingerprint(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = rows.prose(5, 300).split(" ")
    texts = [None, "", "One", "one", "ÉTÉ one two", "a\x0bb\x1fc d"]
    for i in range(60):
        changed = list(base)
        changed[i * 4 % 290] = f"new{i}"
        texts.append(" ".join(changed))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(rows.frame(spark, texts)).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert len(set(group)) < len(texts) - 5


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}


@pytest.mark.parametrize("lengths", [[], [40, 3, 17, 29]])
def test_components_of_chains_in_any_order(spark, lengths):
    rng = random.Random(4)
    chains = [[1, 4, 3, 5, 2]] + [rng.sample(range(100 * k, 100 * k + 50), n) for k, n in enumerate(lengths, 1)]
    links = [link for chain in chains for link in itertools.pairwise(chain)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted((node, min(chain)) for chain in chains for node in chain)


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_array_and_common_prefixes(letters):
    rng = np.random.default_rng(letters)
    for n in (1, 7, 8, 9, 60, 300):
        data = rng.integers(0, letters, n).astype(np.uint8)
        order, text = suffix_array(data), data.tobytes()
        assert list(order) == sorted(range(n), key=lambda i: text[i:])
        starts = np.unique([0, n // 3])
        lengths = np.maximum(1, np.diff(starts, append=n) * 2 // 3)
        order = order[np.isin(order, np.concatenate([np.arange(a, a + k) for a, k in zip(starts, lengths, strict=True)]))]
        shared = common_prefixes(data, order, starts, lengths, 25)
        for k in range(1, len(order)):
            assert shared[k] == min(25, len(os.path.commonprefix([text[order[k] :], text[order[k - 1] :]])))


@pytest.mark.parametrize("segments_a_shard", [2000, 2])
def test_passages_match_a_count_of_all_strings(spark, monkeypatch, segments_a_shard):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", segments_a_shard)
    passage, short = rows.prose(1, 20), rows.prose(2, 10)
    texts = [rows.prose(i, 30) + passage + rows.prose(i + 50, 20) + short for i in range(10, 18)] + ["ab" * 100, "é" * 90, None, "", passage * 2]
    length, counts, want = 60, collections.Counter(), {}
    data = [(t or "").encode() for t in texts]
    for text in data:
        counts.update(text[i : i + length] for i in range(len(text) - length + 1))
    for k, text in enumerate(data):
        gone = {j for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for j in range(i, i + length)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        want[k] = (len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    found = repeats.passage_report(rows.frame(spark, texts), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == want


def test_passages_of_a_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    data = {r.doc_id: (r.text or "").encode() for r in docs.select("doc_id", "text").collect()}
    length, seen, again = 400, set(), set()
    for text in data.values():
        for name in (hash(text[i : i + length]) for i in range(len(text) - length + 1)):
            (again if name in seen else seen).add(name)
    found = {r.doc_id: r for r in repeats.passage_report(docs).collect()}
    for k, text in data.items():
        gone = np.zeros(len(text) + 1, np.int64)
        for i in range(len(text) - length + 1):
            if hash(text[i : i + length]) in again:
                gone[i] += 1
                gone[i + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (found[k].n_bytes, found[k].n_removed, found[k].kept_sha256) == (len(text), gone.sum(), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("min_words", [1, 2, 5, 9])
def test_lines_match_a_plain_search(spark, min_words):
    rng = random.Random(min_words)
    kinds = ["", " ", "a", "b", "c d", "e f g", "one line of five words", "h"]
    texts = ["\n".join(rng.choices(kinds, k=rng.randint(0, 14))) for _ in range(60)] + [None, "", "a\n\n\nb"]
    texts += ["\n".join(rng.choices(["", "", " ", "i", "j"], k=rng.randint(1, 30))) for _ in range(30)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        found, gone = (text.split("\n") if text is not None else []), set()
        for k in range(len(found)):
            for end in range(k + 1, len(found) + 1):
                run = tuple(found[k:end])
                if run in seen and len(" ".join(run).split()) >= min_words:
                    gone.update(range(k, end))
                seen.add(run)
        want[i] = (None if text is None else "\n".join(x for k, x in enumerate(found) if k not in gone), len(found), len(gone))
    cut = lines.drop_repeated_lines(rows.frame(spark, texts), min_words).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in cut} == want


def test_short_lines_go_only_with_longer_runs(spark):
    notice = "this long notice stands in many texts"
    texts = [f"Yes.\n{notice}\nNo.\na\n\nb\nc d", f"Yes.\nfine\n{notice}", "Yes.\nNo.\na\n\nb\nc d\ne", "a\n\nc"]
    cut = lines.drop_repeated_lines(rows.frame(spark, texts)).collect()
    assert {r.doc_id: r.text for r in cut} == {0: texts[0], 1: "Yes.\nfine", 2: "Yes.\ne", 3: texts[3]}


def test_single_lines_are_repeated_runs(spark):
    texts = ["one\n\na notice\ntwo", "three\n\na notice\nfour", "\n", "\n"]
    cut = lines.drop_repeated_lines(rows.frame(spark, texts), min_words=1).collect()
    assert {r.doc_id: r.text for r in cut} == {0: texts[0], 1: "three\nfour", 2: "\n", 3: "\n"}


def test_lines_of_rows_without_an_id_or_with_the_same_one(spark):
    notice = "a notice of five words"
    texts = [(None, f"{notice}\nx"), (7, f"{notice}\ny"), (7, f"{notice}\ny"), (7, f"z\n{notice}"), (8, "z")]
    cut = lines.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in cut) == [(0, f"{notice}\nx"), (7, "y"), (7, "y"), (7, "z"), (8, "z")]


def test_language_samples_are_the_smallest_hashes(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "case when id % 7 = 0 then null when id % 3 = 0 then 'de' else 'en' end as lang", "xxhash64(id) as hash")
    want = set()
    for lang in ("de", "en"):
        want |= {r.doc_id for r in sorted((r for r in docs.collect() if r.lang == lang), key=lambda r: r.hash)[:40]}
    assert {r.doc_id for r in language.sample_ids(docs, 40).collect()} == want


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_are_even_and_whole(spark, shards):
    texts = [rows.prose(i, 5 + i % 40) for i in range(1500)] + ["a copied text"] * 900
    found = sharding.even_shards(rows.frame(spark, texts), shards).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in found:
        assert r.size == len(texts[r.doc_id].encode()) + 16
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    assert sorted(sizes) == list(range(shards)) and max(sizes.values()) - min(sizes.values()) < 700
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_can_be_written(spark, tmp_path):
    docs = rows.frame(spark, [rows.prose(i, 20) for i in range(50)])
    sharding.write_shards(docs, f"{tmp_path}/out", 4)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert {r.shard for r in back.select("shard").collect()} == set(range(4))
    assert sorted(r.text for r in back.collect()) == sorted(r.text for r in docs.collect())


def test_leaks_with_changed_values(spark):
    item = "Every morning Anna buys 12 apples and 30 km later Anna sells the 12 apples to her old neighbour."
    same = "Every morning Boris buys 7 apples and 44 km later Boris sells the 7 apples to her old neighbour."
    other = "Every morning Boris buys 7 apples and 44 km later Clara sells the 9 apples to her old neighbour."
    texts = [rows.prose(1, 30) + item, rows.prose(2, 30) + same + rows.prose(3, 30), rows.prose(4, 60), other, None]
    benchmark = spark.createDataFrame([(5, item), (6, rows.prose(9, 20))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed_values for r in decontamination.leaked_items(rows.frame(spark, texts), benchmark, 0.9).collect()}
    assert found == {(0, 5): 0, (1, 5): 3}


def test_leaks_with_one_deviating_value(spark):
    item = "We gave 12 apples to the old man who lives by the river and later sold 12 apples to a shop in town."
    two = "Take 3 red balls out of the box and put 5 blue balls back before you count them all again."
    texts = [item.replace("sold 12", "sold 13"), two.replace("3", "4").replace("5", "4")]
    benchmark = spark.createDataFrame([(1, item), (2, two)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.matched_words < r.item_words, r.changed_values) for r in decontamination.leaked_items(rows.frame(spark, texts), benchmark).collect()}
    assert found == {(0, 1): (True, 0), (1, 2): (False, 2)}


def test_exact_copies_of_any_item(spark):
    items = ["What is 345 + 678 - 12 * 9?", "What is the capital of France?", "Der Hund jagt die Katze durch den Garten hinter dem Haus.", "Name three primes."]
    texts = [f"So: {items[0]}", f'She asked, "{items[1]}"', items[2].lower(), f"Please, {items[3]}", "Name three rivers."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.leaked_items(rows.frame(spark, texts), benchmark, 1.0).collect()
    assert sorted((r.doc_id, r.item_id, r.changed_values) for r in found) == [(i, i, 0) for i in range(4)]


def test_excerpts_of_long_items(spark):
    found = rows.prose(1, 300).split(" ")
    texts = [" ".join(found[100:180]), " ".join(found[100:130])]
    benchmark = spark.createDataFrame([(1, " ".join(found))], "item_id long, text string")
    assert [r.doc_id for r in decontamination.leaked_items(rows.frame(spark, texts), benchmark).collect()] == [0]


def test_bucket_lengths_have_the_least_padding():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths, counts, k = np.unique(rng.integers(0, 40, 8)), rng.integers(1, 50, 8), int(rng.integers(1, 5))
        counts = counts[: len(lengths)]
        cost = lambda ends: sum(n * (min(e for e in ends if e >= x) - x) for x, n in zip(lengths, counts, strict=True))
        best = min(cost((*c, lengths[-1])) for c in itertools.combinations(lengths[:-1], min(k, len(lengths)) - 1))
        chosen = packing.bucket_lengths(lengths, counts, k)
        assert len(chosen) <= k and cost(chosen) == best


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")
def test_batches_are_full_and_whole(spark):
    texts = [" ".join(["w"] * (i % 90)) for i in range(700)]
    packed = packing.pack(rows.frame(spark, texts), max_tokens=50, buckets=4, batch_tokens=200, vocabulary=VOCABULARY).collect()
    total, batches = collections.Counter(), collections.defaultdict(list)
    for r in packed:
        assert r.n_tokens <= r.bucket_tokens <= 50
        total[r.doc_id] += r.n_tokens
        batches[r.bucket_tokens, r.batch].append(r.place)
    assert dict(total) == {i: i % 90 for i in range(700)}
    for bucket in {b for b, _ in batches}:
        sizes = [len(batches[bucket, n]) for n in range(sum(b == bucket for b, _ in batches))]
        assert all(s == max(1, 200 // bucket) for s in sizes[:-1]) and 0 < sizes[-1] <= max(1, 200 // bucket)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")
def test_totals_follow_signed_changes(spark):
    schema = "sign int, source string, lang string, text string"
    totals = tokens.TokenTotals(spark, work_path(spark, "totals"))
    first = [(1, "a", "en", "one two"), (1, "a", "en", "three"), (1, "b", None, "four"), (1, None, "en", None)]
    second = [(-1, "a", "en", "one two"), (1, "a", "en", "one two three four"), (-1, "b", None, "four")]
    length = lambda text: len(tokens.encoding(VOCABULARY).encode_ordinary(text))
    want = {("a", "en"): (2, length("one two three four") + length("three")), (None, "en"): (1, 0)}
    applied = [totals.commit(batch, spark.createDataFrame(changes, schema), VOCABULARY) for batch, changes in [("1", first), ("2", second)] * 2]
    assert applied == [True, True, False, False]
    assert {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in totals.read().collect()} == want
    totals.table.compact()
    totals.commit("3", spark.createDataFrame([(1, "c", "en", "five")], schema), VOCABULARY)
    assert {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in totals.read().collect()} == {**want, ("c", "en"): (1, length("five"))}


def test_nearest_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (700, 12)).astype(np.float32)
    vectors[300:420] = vectors[300]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (920, [float("inf")] * 12), (3, vectors[3].tolist())]
    found = nearest.top_k(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()
    whole = np.floor(vectors.astype(float) * 64)
    want = []
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(700), -scores)) if i != q][:20]
        want += [(q, n, i, int(scores[i])) for n, i in enumerate(best, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == want
