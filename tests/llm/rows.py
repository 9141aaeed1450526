"""Small document tables for the operator tests.  All texts are made up."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, lang="en"):
    """Documents 0, 1, 2 ... with the given texts."""
    rows = [(i, t, lang, f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words, alphabet="abcdefghij"):
    """Random words, a few of them very frequent, with sentence ends and line breaks."""
    rng = random.Random(seed)
    common = ["the", "of", "and", "in"]
    out = [rng.choice(common) if rng.random() < 0.3 else "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(words)]
    return "".join(w + rng.choice([" ", " ", " ", " ", ". ", ".\n"]) for w in out)


def odd(spark):
    """Null and empty texts, a null id, symbols only, a very long text, repeated rows and clashing columns."""
    texts = [None, "", " \n\n ", "?!... 123", prose(1, 40), prose(1, 40), "Straße naïve 数据 " * 3, prose(2, 60_000), "a" * 5000, "x"]
    docs = frame(spark, texts).unionByName(frame(spark, texts).where("doc_id in (4, 8)"))
    docs = docs.unionByName(spark.createDataFrame([(None, "a text without an id", None, None, None)], SCHEMA))
    clashing = ("row", "name", "line", "runs", "first", "score", "shard", "size", "sign", "tokenizer", "n_tokens", "_block", "_n", "passages")
    return docs.withColumns({c: F.lit("taken") for c in clashing})
