"""Language identification by rank-order character n-gram profiles.

A language is the list of its most frequent n-grams of one to three letters, in
order of frequency.  A document is ranked the same way, and the language whose
list moves the document's n-grams the least from their places is predicted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.llm.storage import held_out, stored

PROFILE_SIZE = 300
#: Texts in a known language score higher, even very short or garbled ones; those in another alphabet score 0.
LEAST_SCORE = 0.3
UNKNOWN = "und"
#: Pieces that the rows of one language are dealt into while its sample is chosen.
SAMPLE_PIECES = 256


@cache
def letter_codes() -> np.ndarray:
    """Code points of letters as they are, everything else as 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], np.int64)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text in ascending order, and how often each occurs.

    Letters are lower-cased and each run of other characters counts as one gap.
    """
    codes = letter_codes()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] != 0]
    grams = np.sort(np.concatenate([codes[codes != 0], pairs[pairs != 0], triples]))
    if not len(grams):
        return grams, grams
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(first, append=len(grams))


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first and ties by code."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


@dataclass
class Profiles:
    """All languages' lists: their n-grams in order, and each one's rank by language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 less its share of the largest possible distance.

        A text that is null or has no letter gives ``und`` and 0; ties go to the first language by name.
        """
        grams, counts = ngrams(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = ranked(grams, counts)
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], -1)
        moved = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(moved))
        return self.languages[best], float(1 - moved[best] / (PROFILE_SIZE * len(top)))


def sample_ids(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """doc_id of the ``rows_per_language`` rows of each non-null ``lang`` with the smallest hash of doc_id.

    They are chosen in pieces first and then among those of all pieces, so that however
    many tasks read ``docs``, one language never gathers more than a fixed number of rows.
    """
    chosen = docs.where("lang is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    chosen = chosen.withColumn("piece", F.pmod("hash", F.lit(SAMPLE_PIECES)))
    for group in (["lang", "piece"], ["lang"]):
        order = Window.partitionBy(*group).orderBy("hash", "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language).drop("place")
    return chosen.select("doc_id").distinct()


def fit_profiles(docs: DataFrame, rows_per_language: int = 500) -> Profiles:
    """Profiles from at most ``rows_per_language`` documents of each non-null ``lang``.

    The rows with the smallest hash of doc_id are taken, and their whole texts counted.
    The driver receives ``PROFILE_SIZE`` rows per language.
    """
    chosen = sample_ids(docs.where("text is not null"), rows_per_language)
    # The ids are written first: a table known to be small is sent to the texts, not the texts to it.
    chosen = stored(chosen, "language_sample_ids")
    sample = stored(docs.select("doc_id", "lang", "text").join(chosen, "doc_id", "left_semi"), "language_sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                grams, counts = ngrams(text)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    totals = (
        sample.where("lang is not null and text is not null").select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = totals.withColumn("place", rank).where(F.col("place") < PROFILE_SIZE).select("lang", "gram", "place").toPandas()
    languages, grams = sorted(top["lang"].unique()), np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(grams)), -1, np.int64)
    ranks[[languages.index(x) for x in top["lang"]], np.searchsorted(grams, top["gram"].to_numpy(np.int64))] = top["place"]
    return Profiles(languages, grams, ranks)


def predict_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """doc_id, lang_pred and score of every row; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64()),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(docs: DataFrame, rows_per_language: int = 500) -> DataFrame:
    """Predict every document's language with profiles that never saw the held-out quarter."""
    profiles = fit_profiles(docs.where(~held_out("doc_id", 4, 2)), rows_per_language)
    return predict_languages(docs, profiles).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def in_known_languages(docs: DataFrame, languages: tuple[str, ...] | None = None, least_score: float = LEAST_SCORE, rows_per_language: int = 500) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language, with a null ``lang`` filled in.

    Profiles are learnt from the rows with a ``lang``.  A row goes if its text has no letter,
    resembles no profile (a score below ``least_score``) or is in none of ``languages``, if
    given.  Without rows to learn from, all texts with a letter stay and ``lang`` is left as it is.
    """
    profiles = fit_profiles(docs, rows_per_language)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    once = predict.asNondeterministic()  # Or the optimizer predicts once for the filter and again for the rows kept.
    wanted = F.col("_found.lang") != UNKNOWN if languages is None else F.col("_found.lang").isin(*languages)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), once("text").alias("_found"))
    kept = rows.where(wanted & (F.col("_found.score") >= least_score))
    lang = F.coalesce("_row.lang", "_found.lang").alias("lang")
    return kept.select(*[lang if c == "lang" else F.col("_row").getField(c).alias(c) for c in docs.columns])
