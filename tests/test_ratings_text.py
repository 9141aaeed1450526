"""Hand-sized cases for rating centring, feed parsing and text splitting."""

import pytest
from pyspark.sql import functions as F

from centrum.functions.text import body_lines, line_words
from centrum.operators import feed as FD
from centrum.operators import ratings as R
from centrum.operators import words as W

RATING_ROWS = [
    ("p1", "u1", 5.0), ("p2", "u1", 1.0), ("p3", "u1", 1.0),
    ("p2", "u2", 4.0), ("p3", "u2", 2.0),
    ("p4", "u3", 3.0),
    ("p5", "u4", 5.0), ("p5", "u4", 4.0), ("p6", "u4", 3.0),
    # unusable rows: no user, no rating
    ("p9", None, 5.0), ("p9", "u5", None),
]


@pytest.fixture(scope="module")
def toy_ratings(spark):
    return spark.createDataFrame(RATING_ROWS, "product_id string, user_id string, rating double")


def test_top_products_order_and_ties(toy_ratings):
    rows = R.top_products(toy_ratings, 10).collect()
    got = [(r["rank"], r["product_id"], round(r["max_norm_rating"], 6)) for r in rows]
    assert got == [(1, "p1", 2.666667), (2, "p2", 1.0), (3, "p5", 1.0), (4, "p4", 0.0), (5, "p3", -1.0), (6, "p6", -1.0)]
    assert [r["product_id"] for r in R.top_products(toy_ratings, 2).collect()] == ["p1", "p2"]


def test_products_with_only_unusable_rows_are_absent(toy_ratings):
    products = {r["product_id"] for r in R.max_normalized_rating(toy_ratings).collect()}
    assert "p9" not in products


def test_norms_sum_to_zero_and_shift_invariance(toy_ratings):
    norm = R.normalized_ratings(toy_ratings, keep=("product_id", "user_id"))
    sums = norm.groupBy("user_id").agg(F.sum("norm_rating").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-12 for r in sums)
    shifted = toy_ratings.withColumn(
        "rating", F.when(F.col("user_id") == "u1", F.col("rating") + 7.5).otherwise(F.col("rating"))
    )
    a = sorted((r[0], r[1], round(r[2], 9)) for r in norm.collect())
    b = sorted((r[0], r[1], round(r[2], 9)) for r in R.normalized_ratings(shifted, keep=("product_id", "user_id")).collect())
    assert a == b


def test_user_means_distinct_ids(spark):
    # 'Ax' and 'Ax ' are different users
    df = spark.createDataFrame([("p", "Ax", 1.0), ("p", "Ax ", 3.0), ("q", "Ax", 3.0)], "product_id string, user_id string, rating double")
    got = {r["user_id"]: (r["n_ratings"], r["mean_rating"], r["n_products"]) for r in R.user_rating_means(df).collect()}
    assert got == {"Ax": (2, 2.0, 2), "Ax ": (1, 3.0, 1)}


def test_invalid_ratings_reasons(toy_ratings):
    got = sorted((r["product_id"], r["reason"]) for r in R.invalid_ratings(toy_ratings).collect())
    assert got == [("p9", "null_rating"), ("p9", "null_user")]


def test_rank_top_rejects_non_positive(toy_ratings):
    with pytest.raises(ValueError):
        R.top_products(toy_ratings, 0)


FEED_LINES = [
    (1, "p1,u1,5.0,123", None, 5.0),
    (2, "p1,u1", "too_few_fields", None),
    (3, "p1,u1,x", "bad_rating", None),
    (4, "", "too_few_fields", None),
    (5, "﻿product_id,user_id,rating", "bad_rating", None),
    (6, "p2,u2, 4.5 \r", None, 4.5),
    (7, "p2,u2,4,5", None, 4.0),
    (8, '"p3","u3","4.0"', "bad_rating", None),
    (9, "p3,u3,NaN", "bad_rating", None),
    (10, "p3,u3,Infinity", "bad_rating", None),
    (11, "p3,u3,10", None, 10.0),
    (12, "p3,u3,-1", None, -1.0),
    (13, "p3,u3,.5e1", None, 5.0),
    (14, "p3,u3,", "bad_rating", None),
    (15, "p3,u3,N/A", "bad_rating", None),
    (16, "p3,u3,★★★", "bad_rating", None),
    (17, "p3,u3,+3", None, 3.0),
]


def test_feed_classification(spark):
    df = spark.createDataFrame(
        [(i, "feed/a.csv", i, line) for i, line, _, _ in FEED_LINES],
        "line_id long, file_name string, line_no int, line string",
    )
    got = {r["line_id"]: (r["reason"], r["rating"]) for r in FD.classify_feed_lines(df).collect()}
    assert got == {i: (reason, rating) for i, _, reason, rating in FEED_LINES}
    valid = {r["line_id"]: (r["product_id"], r["user_id"]) for r in FD.valid_feed_ratings(df).collect()}
    assert valid[1] == ("p1", "u1") and valid[6] == ("p2", "u2")


TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
]


def test_line_words(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TOKEN_CASES)], "i int, line string")
    got = {r["i"]: list(r["w"]) for r in df.select("i", line_words(F.col("line")).alias("w")).collect()}
    assert got == {i: words for i, (_, words) in enumerate(TOKEN_CASES)}


LINE_CASES = [
    ("a\nb", ["a", "b"]),
    ("a\r\nb\r\n", ["a", "b"]),
    ("a\rb", ["a", "b"]),
    ("a\n\nb", ["a", "", "b"]),
    ("", [""]),
    ("\n", [""]),
    ("a\n\r", ["a", ""]),
    ("x\n\n", ["x", ""]),
]


def test_body_lines(spark):
    df = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(LINE_CASES)], "i int, body string")
    got = {r["i"]: list(r["l"]) for r in df.select("i", body_lines(F.col("body")).alias("l")).collect()}
    assert got == {i: lines for i, (_, lines) in enumerate(LINE_CASES)}


@pytest.fixture(scope="module")
def odd_posts(spark):
    rows = [
        (1, "a a a a bbbb"),
        (2, "Ciao ciao\r\nCiao"),
        (2, "Ciao ciao\r\nCiao"),  # a repeated row
        (3, ""),
        (4, "   "),
        (5, None),
        (6, "café café \U0001F600"),
    ]
    return spark.createDataFrame(rows, "post_id long, body string")


def test_word_count_strategies_agree(odd_posts):
    expected = sorted(map(tuple, W.word_count(odd_posts).collect()))
    for strategy in ("salted", "random_buckets", "partition_local"):
        got = sorted(map(tuple, W.word_count(odd_posts, strategy=strategy, buckets=3, id_col="post_id", num_partitions=3).collect()))
        assert got == expected, strategy
    counts = dict(expected)
    assert counts["a"] == 4 and counts["Ciao"] == 4 and counts["ciao"] == 2 and counts[""] == 1
    assert counts["café"] == 1 and counts["café"] == 1


def test_corpus_summary_and_lengths(odd_posts):
    row = W.corpus_summary(odd_posts).first()
    # documents: 6 non-null bodies; lines: 1 + 2 + 2 + 1 + 1 + 1
    assert (row["n_documents"], row["n_lines"]) == (6, 8)
    words = {"a", "bbbb", "Ciao", "ciao", "", "café", "café", "\U0001F600"}
    total = sum(len(w) for w in words)
    assert row["n_distinct_words"] == len(words)
    assert row["avg_word_length"] == total // len(words)
    assert abs(row["avg_word_length_exact"] - total / len(words)) < 1e-12
    one = odd_posts.where("post_id = 1")
    avg = W.average_word_length(one).first()
    assert (avg["avg_word_length"], avg["avg_word_length_exact"]) == (2, 2.5)


def test_empty_corpus(spark):
    empty = spark.createDataFrame([], "post_id long, body string")
    row = W.corpus_summary(empty).first()
    assert (row["n_documents"], row["n_lines"], row["n_distinct_words"], row["avg_word_length"]) == (0, 0, 0, None)
    assert W.approx_vocabulary_size(empty).first()[0] == 0
    assert W.document_count(empty).first()[0] == 0


def test_term_counts_count_repeated_posts_once(odd_posts):
    got = {(r["post_id"], r["word"]): r["n"] for r in W.term_counts(odd_posts, "post_id").collect()}
    assert got[(2, "Ciao")] == 2 and got[(1, "a")] == 4


def test_tokens_positions(odd_posts):
    rows = W.tokens(odd_posts.where("post_id = 2").limit(1), "post_id").collect()
    assert [(r["line_no"], r["position"], r["word"]) for r in rows] == [(1, 1, "Ciao"), (1, 2, "ciao"), (2, 1, "Ciao")]


def test_top_words_ties_by_word(odd_posts):
    rows = W.top_words(odd_posts, 3).collect()
    assert [(r["rank"], r["word"], r["n"]) for r in rows] == [(1, "Ciao", 4), (2, "a", 4), (3, "ciao", 2)]
