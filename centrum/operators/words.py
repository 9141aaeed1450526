"""Word counts, corpus statistics and vocabulary estimates.

Lines and words follow ``centrum.functions.text``.  Counting is a grouped
aggregate with map-side partial aggregation, so a very frequent word is
combined inside each task before the shuffle; the salted, random-bucket and
partition-local strategies add an explicit first level of buckets for callers
who want to bound the size of any one reducer input, and give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.text import body_lines, line_words
from centrum.operators.ratings import rank_top

STRATEGIES = ("direct", "salted", "random_buckets", "partition_local")


def lines(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of every non-null body: ``keep`` columns, line_idx (0-based), line."""
    return df.where(F.col(body).isNotNull()).select(
        *keep, F.posexplode(body_lines(F.col(body))).alias("line_idx", "line")
    )


def words(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns and word."""
    return lines(df, body, keep).select(*keep, F.explode(line_words(F.col("line"))).alias("word"))


def tokens(df: DataFrame, id_col: str = "post_id", body: str = "body") -> DataFrame:
    """One row per word occurrence with its 1-based line and position.

    Columns: id, line_no, position, word.  Empty words keep their place.
    """
    per_line = lines(df, body, keep=(id_col,))
    exploded = per_line.select(
        id_col, "line_idx", F.posexplode(line_words(F.col("line"))).alias("word_idx", "word")
    )
    return exploded.select(
        id_col,
        (F.col("line_idx") + 1).cast("int").alias("line_no"),
        (F.col("word_idx") + 1).cast("int").alias("position"),
        "word",
    )


def term_counts(df: DataFrame, id_col: str = "post_id", body: str = "body") -> DataFrame:
    """Per (document, word): n, occurrences of the word in the document.

    Rows sharing a document id are copies of one document and count once: words
    are counted in each row, and of equal copies one count is taken.  Only words
    are shuffled, never bodies.
    """
    rows = df.select(id_col, body, F.monotonically_increasing_id().alias("_row"))
    per_row = words(rows, body, keep=(id_col, "_row")).groupBy(id_col, "_row", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(id_col, "word").agg(F.max("n").alias("n"))


def word_count(
    df: DataFrame,
    body: str = "body",
    strategy: str = "direct",
    buckets: int = 16,
    seed: int = 42,
    id_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """How often each word occurs: columns word, n.

    strategy:
      * 'direct': one grouped count.
      * 'salted': sum per (salt, word) with salt = hash(id, word) mod buckets,
        then per word.  Needs ``id_col``.
      * 'random_buckets': as 'salted' with the first-level key drawn by a hash
        of the seed, the line and the word's place, which a retried task repeats.
      * 'partition_local': sum within each input partition, then per word;
        ``num_partitions`` optionally spreads the input first.
    All strategies return the same table.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if buckets < 1:
        raise ValueError(f"buckets must be positive, got {buckets}")
    if num_partitions is not None:
        if num_partitions < 1:
            raise ValueError(f"num_partitions must be positive, got {num_partitions}")
        df = df.repartition(num_partitions)
    if strategy == "direct":
        return words(df, body).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    if strategy == "salted":
        if id_col is None:
            raise ValueError("the salted strategy needs id_col")
        occ = words(df, body, keep=(id_col,))
        salt = F.pmod(F.xxhash64(F.col(id_col), F.col("word")), F.lit(buckets))
    elif strategy == "random_buckets":
        drawn = F.xxhash64(F.lit(seed), F.col("line"), F.col("word_idx"))
        split = lines(df, body).select("line", F.posexplode(line_words(F.col("line"))).alias("word_idx", "word"))
        occ = split.select(F.pmod(drawn, F.lit(buckets)).alias("_drawn"), "word")
        salt = F.col("_drawn")
    else:
        occ = words(df, body)
        salt = F.spark_partition_id()
    first = occ.select(salt.alias("_bucket"), "word").groupBy("_bucket", "word").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return first.groupBy("word").agg(F.sum("_n").cast("long").alias("n"))


def document_count(df: DataFrame, body: str = "body") -> DataFrame:
    """n_documents: rows with a non-null body (0 for an empty table)."""
    return df.agg(F.count(F.col(body)).alias("n_documents"))


def vocabulary_size(df: DataFrame, body: str = "body") -> DataFrame:
    """n_distinct_words: exact number of distinct words, the empty word included."""
    return words(df, body).agg(F.count_distinct("word").alias("n_distinct_words"))


def approx_vocabulary_size(df: DataFrame, body: str = "body", rsd: float = 0.01) -> DataFrame:
    """approx_distinct_words: HyperLogLog++ estimate of the distinct word count.

    Depends only on which words occur, not on how often.  With ``rsd`` 0.01
    the estimate is within a few per cent; an empty corpus gives exactly 0.
    """
    return words(df, body).agg(
        F.approx_count_distinct("word", rsd=rsd).cast("long").alias("approx_distinct_words")
    )


def average_word_length(df: DataFrame, body: str = "body") -> DataFrame:
    """Average length in code points over the distinct words, truncated and exact."""
    distinct = words(df, body).select("word").distinct()
    stats = distinct.agg(
        F.sum(F.length("word")).cast("long").alias("_total"),
        F.count(F.lit(1)).alias("_count"),
    )
    return stats.select(
        (F.when(F.col("_count") > 0, F.floor(F.col("_total") / F.col("_count"))))
        .cast("long")
        .alias("avg_word_length"),
        (F.when(F.col("_count") > 0, F.col("_total") / F.col("_count")))
        .cast("double")
        .alias("avg_word_length_exact"),
    )


def corpus_word_marks(df: DataFrame, body: str = "body") -> DataFrame:
    """Per distinct word: _lines and _docs, the line and document markers it carries.

    Every line yields its words plus, on its first word row (or a null row for
    a line of spaces), a line marker and, for a body's first line, a document
    marker.  The table is mergeable: the union of two corpora's marks summed
    per word gives the marks of the whole.
    """
    per_line = lines(df, body)
    occ = per_line.select(
        "line_idx", F.posexplode_outer(line_words(F.col("line"))).alias("word_idx", "word")
    )
    first = F.col("word_idx").isNull() | (F.col("word_idx") == 0)
    marked = occ.select(
        "word",
        first.cast("long").alias("_line"),
        (first & (F.col("line_idx") == 0)).cast("long").alias("_doc"),
    )
    return marked.groupBy("word").agg(
        F.sum("_line").cast("long").alias("_lines"), F.sum("_doc").cast("long").alias("_docs")
    )


def summary_from_marks(marks: DataFrame) -> DataFrame:
    """The one-row corpus summary from per-word marks."""
    totals = marks.agg(
        F.coalesce(F.sum("_docs"), F.lit(0)).cast("long").alias("n_documents"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.count("word").alias("n_distinct_words"),
        F.coalesce(F.sum(F.length("word")), F.lit(0)).cast("long").alias("_total"),
    )
    n = F.col("n_distinct_words")
    return totals.select(
        "n_documents",
        "n_lines",
        "n_distinct_words",
        F.when(n > 0, F.floor(F.col("_total") / n)).cast("long").alias("avg_word_length"),
        F.when(n > 0, F.col("_total") / n).cast("double").alias("avg_word_length_exact"),
    )


def corpus_summary(df: DataFrame, body: str = "body") -> DataFrame:
    """One row: n_documents, n_lines, n_distinct_words, avg_word_length(_exact).

    One scan and one shuffle by word: the line and document markers ride on
    the word rows (a null group for lines of spaces is combined map-side like
    any frequent word), and a global aggregate finishes the row.
    """
    return summary_from_marks(corpus_word_marks(df, body))


def line_corpus_summary(df: DataFrame, text: str = "text") -> DataFrame:
    """Summary of a line collection, every row one document.

    One row: n_documents (rows), n_distinct_words, avg_word_length(_exact).
    """
    marked = df.select(F.posexplode_outer(line_words(F.col(text))).alias("word_idx", "word"))
    first = F.col("word_idx").isNull() | (F.col("word_idx") == 0)
    per_word = marked.select("word", first.cast("long").alias("_doc")).groupBy("word").agg(
        F.sum("_doc").alias("_docs")
    )
    totals = per_word.agg(
        F.coalesce(F.sum("_docs"), F.lit(0)).cast("long").alias("n_documents"),
        F.count("word").alias("n_distinct_words"),
        F.coalesce(F.sum(F.length("word")), F.lit(0)).cast("long").alias("_total"),
    )
    n = F.col("n_distinct_words")
    return totals.select(
        "n_documents",
        "n_distinct_words",
        F.when(n > 0, F.floor(F.col("_total") / n)).cast("long").alias("avg_word_length"),
        F.when(n > 0, F.col("_total") / n).cast("double").alias("avg_word_length_exact"),
    )


def top_words(df: DataFrame, n: int = 20, body: str = "body") -> DataFrame:
    """The ``n`` most frequent words, ties by word in code point order: rank, word, n."""
    counts = word_count(df, body)
    return rank_top(counts, n, [F.col("n").desc(), F.col("word").asc()], ["word", "n"])
