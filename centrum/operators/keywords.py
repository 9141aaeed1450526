"""The words that set each text apart from the rest of its collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.operators.words import term_counts
from centrum.sources.sinks import stored


def keywords(df: DataFrame, n: int = 5, min_texts: int = 2, id_col: str = "post_id", body: str = "body") -> DataFrame:
    """Up to ``n`` words per text by tf-idf: id, rank, word, score, n and n_posts.

    The score is the word's occurrences in the text times the logarithm of all texts over
    those that hold the word, rounded to 6 decimals.  Words of fewer than ``min_texts``
    texts, the empty word and scores of 0 are left out; equal scores are ordered by word.
    Rows that share an id are one text.

    The counts per text are written once; the number of texts per word comes from them and
    is joined back on the word, so a word found in very many texts can be split over tasks.
    """
    if n < 1 or min_texts < 1:
        raise ValueError(f"n and min_texts must be positive, got {n} and {min_texts}")
    n_texts = df.where(F.col(body).isNotNull()).agg(F.count_distinct(id_col)).first()[0]
    counts = stored(term_counts(df, id_col, body).where("word != ''"), "text_words")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_posts")).where(F.col("n_posts").between(min_texts, n_texts - 1))
    score = F.round(F.col("n") * F.ln(F.lit(float(n_texts)) / F.col("n_posts")), 6)
    scored = counts.join(stored(spread, "word_texts"), "word").withColumn("score", score).where("score > 0")
    rank = F.row_number().over(Window.partitionBy(id_col).orderBy(F.desc("score"), "word")).cast("int")
    return scored.withColumn("rank", rank).where(F.col("rank") <= n).select(id_col, "rank", "word", "score", "n", "n_posts")
