"""Batches of token sequences with the least padding.

Documents are cut into sequences of at most ``max_tokens``.  The histogram of the
sequence lengths, at most ``max_tokens`` + 1 numbers, decides by dynamic programming
which bucket lengths cost the fewest padding tokens in all.  Inside a bucket,
batches take as many sequences as the token budget holds at the bucket's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.storage import numbered, stored
from centrum.llm.tokens import default_vocabulary, token_numbers


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and the number of tokens of every text; null has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": token_numbers(batch.column("text"), vocabulary)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def sequences(counts: DataFrame, max_tokens: int) -> DataFrame:
    """Cut documents into sequences: doc_id, piece, first_token and n_tokens.

    Every document has at least one sequence, if need be an empty one.
    """
    pieces = F.greatest(F.lit(1), F.ceil(F.col("n_tokens") / max_tokens)).cast("int")
    return (
        counts.select("doc_id", F.col("n_tokens").alias("_all"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
        .withColumn("first_token", F.col("piece").cast("long") * max_tokens)
        .withColumn("n_tokens", F.least(F.lit(max_tokens), F.col("_all") - F.col("first_token")).cast("int"))
        .drop("_all")
    )


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` lengths, the longest included, that minimise the padding.

    A sequence is padded to the smallest chosen length that holds it.  With ``cost[j]``
    the least padding of the first j lengths, each further bucket ends at a length and
    starts after the best earlier end.
    """
    if not len(lengths):
        return []
    order = np.argsort(lengths)
    lengths, counts = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    rows, tokens = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * lengths)])
    size = len(lengths)
    cost = np.concatenate([[0], lengths * rows[1:] - tokens[1:]])
    ends = []
    for _ in range(min(buckets, size) - 1):
        new, start = cost.copy(), np.zeros(size + 1, np.int64)
        for j in range(1, size + 1):
            tried = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            start[j] = np.argmin(tried)
            new[j] = tried[start[j]]
        cost = new
        ends.append(start)
    chosen, j = [], size
    for start in [*reversed(ends), None]:
        if j:
            chosen.append(int(lengths[j - 1]))
            j = 0 if start is None else int(start[j])
    return sorted(chosen)


def pack(docs: DataFrame, max_tokens: int = 2048, buckets: int = 16, batch_tokens: int = 65536, vocabulary: str | None = None) -> DataFrame:
    """Assign every token sequence of every document to a batch.

    Returns doc_id, piece, first_token, n_tokens, bucket_tokens (the padded length),
    batch (from 0 in each bucket) and place (from 0 in each batch).  A batch holds
    ``batch_tokens`` // bucket_tokens sequences, at least one; only a bucket's last
    batch may hold fewer.  Tokens are those of the rank file ``vocabulary``, by default the
    multilingual one in the folder TOKENIZER_DIR.  Equal documents are packed one by one; an empty table
    gives no rows, and columns besides doc_id and text are ignored.
    """
    if min(max_tokens, buckets, batch_tokens) < 1:
        raise ValueError("max_tokens, buckets and batch_tokens must be at least 1")
    pieces = stored(sequences(token_counts(docs, vocabulary or default_vocabulary()), max_tokens), "sequences")
    histogram = pieces.groupBy("n_tokens").count().toPandas()
    ends = bucket_lengths(histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy(), buckets)
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= end, end) for end in ends], F.lit(max_tokens))
    rows = numbered(pieces.withColumn("bucket_tokens", bucket), ["bucket_tokens"], ["doc_id", "piece"], "_row", blocks=max(64, int(histogram["count"].sum() // 1_000_000)))
    held = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket_tokens", F.lit(1)))).cast("long")
    return rows.withColumns({"batch": F.floor(F.col("_row") / held), "place": (F.col("_row") % held).cast("int")}).drop("_row")
