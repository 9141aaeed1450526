"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A change is a document image with a sign: +1 enters it, -1 takes it out, and a
revision is both, the old image and the new one.  Counts are additive, so a batch of
changes becomes one small table of sums, and each batch counts once however often it
is delivered.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.sources.sums import BatchTotals

#: How the rank files split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
VALUES = {"n_docs": "sum", "n_tokens": "sum", "n_bytes": "sum"}
SCHEMA = T.StructType([*[T.StructField(k, T.StringType()) for k in KEYS], *[T.StructField(v, T.LongType()) for v in VALUES]])


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file, loaded once in each process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_vocabulary() -> str:
    """The multilingual rank file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_numbers(texts: pa.Array, vocabulary: str) -> np.ndarray:
    """The number of tokens of every whole text; a null text has none."""
    encode = encoding(vocabulary).encode_ordinary
    return np.fromiter((len(encode(text.as_py() or "")) for text in texts), np.int64, len(texts))


def counted(docs: DataFrame, vocabulary: str) -> DataFrame:
    """source, lang, sign, tokens and bytes of every row's whole text; a null text has neither.

    ``vocabulary`` is the path of a rank file that every executor can open.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in ("source", "lang", "sign", "n_bytes")}, "n_tokens": token_numbers(batch.column("text"), vocabulary)})

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    columns = [*[F.col(c).cast("string") for c in ("source", "lang")], F.col("sign").cast("long"), size.alias("n_bytes"), "text"]
    return docs.select(*columns).mapInArrow(count, "source string, lang string, sign long, n_bytes long, n_tokens long")


class TokenTotals:
    """The totals stored under ``root`` for one or more tokenizers."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTotals(spark, root, SCHEMA, KEYS, VALUES)

    def commit(self, batch: str, changes: DataFrame, vocabulary: str) -> bool:
        """Apply a batch of changes with the columns sign, source, lang and text.

        Null sources and languages are groups of their own.  Returns False, and counts
        nothing, for a batch and tokenizer already applied.
        """
        name = os.path.basename(vocabulary).rpartition(".")[0] or os.path.basename(vocabulary)
        if self.table.is_committed(f"{batch}/{name}"):
            return False
        signed = counted(changes, vocabulary).select(
            "source", "lang", F.lit(name).alias("tokenizer"), F.col("sign").alias("n_docs"),
            *[(F.col("sign") * F.col(c)).alias(c) for c in ("n_tokens", "n_bytes")],
        )
        return self.table.commit(f"{batch}/{name}", signed)

    def read(self) -> DataFrame:
        """source, lang, tokenizer, n_docs, n_tokens and n_bytes; groups left without documents are gone."""
        return self.table.totals().where("n_docs != 0 or n_tokens != 0 or n_bytes != 0")


def load_totals(docs: DataFrame, root: str, vocabulary: str | None = None) -> DataFrame:
    """Totals of a corpus after its first load, all documents entering as one batch.

    ``vocabulary`` defaults to the multilingual rank file in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or default_vocabulary()
    totals = TokenTotals(docs.sparkSession, root)
    totals.commit("first load", docs.select("source", "lang", "text", F.lit(1).alias("sign")), vocabulary)
    return totals.read()
