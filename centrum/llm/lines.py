"""Removal of repeated runs of lines.

Documents are read as sequences of line ids.  Prefix doubling names the suffix at every
line by its first one, two, four ... lines; after each step only suffixes that share
their name with another one stay.  Two such names, one from each end, name a stretch of
any length, and stretches of one name are an interval of the suffix array whose longest
common prefix has at least that length.

A run counts by the words it has in total, not by its number of lines.  It is enough to
name, from every line forwards and backwards, the shortest stretch with that many words:
in each repeated run that has enough words these stretches cover every line, and no other
line.  The first copy in order of document and line stays; the lines of later copies go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centrum.llm.storage import stored

#: A document is an id and a text: rows that share an id but not the text are cut apart.
DOCUMENT = ["doc_id", "copy"]


def text_lines(text: str | Column) -> Column:
    return F.split(text, "\n", -1)


def wide_hash(*cols: str | Column) -> Column:
    """A name of 96 bits for the values of the columns."""
    return F.struct(F.xxhash64(*cols).alias("a"), F.hash(*cols).alias("b"))


def place(line: str | Column) -> Column:
    """A line of a document; places compare in order of document and line, a missing id first."""
    return F.struct(*DOCUMENT, F.col(line).alias("line") if isinstance(line, str) else line.alias("line"))


def shared_names(named: DataFrame, line: str) -> DataFrame:
    """The rows whose name occurs more than once, with the first place of that name.

    The names are counted into a table first, so that in the join a name with very
    many rows can be split over tasks.
    """
    repeated = stored(
        named.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min(place(line)).alias("first")).where("n > 1").select("name", "first"), "line_names"
    )
    return named.join(repeated, "name")


def shortest_stretches(found: DataFrame, min_words: int) -> DataFrame:
    """From every line forwards and backwards, the shortest stretch (from, to) with ``min_words`` words.

    Stretches don't reach over lines missing from ``found``.
    """
    unbroken = found.withColumn("part", F.col("line") - F.row_number().over(Window.partitionBy(*DOCUMENT).orderBy("line")))
    part = Window.partitionBy(*DOCUMENT, "part")
    counted = unbroken.withColumn("after", F.sum("words").over(part.orderBy("line").rowsBetween(Window.unboundedPreceding, 0))).withColumn("before", F.expr("after - words"))
    ahead, behind = part.orderBy("before").rangeBetween(0, min_words - 1), part.orderBy("after").rangeBetween(1 - min_words, 0)
    reached = counted.select(
        *DOCUMENT, "line",
        F.when(F.max("after").over(ahead) - F.col("before") >= min_words, F.max("line").over(ahead)).alias("to"),
        F.when(F.col("after") - F.min("before").over(behind) >= min_words, F.min("line").over(behind)).alias("from"),
    )
    both = F.explode(F.array(F.struct(F.col("line").alias("from"), "to"), F.struct("from", F.col("line").alias("to")))).alias("stretch")
    return reached.select(*DOCUMENT, both).select(*DOCUMENT, "stretch.*").where("`from` is not null and `to` is not null").distinct()


def doubled(named: DataFrame, span: int, min_words: int) -> DataFrame:
    """Names of the first ``2 * span`` lines from those of the first ``span``.

    Only suffixes that a shortest stretch can contain are kept: without its first or its
    last line, such a stretch has too few words.
    """
    ahead = Window.partitionBy(*DOCUMENT).orderBy("line").rangeBetween(span, span)
    pairs = named.withColumn("next", F.first(F.struct("name", "words", "last_words")).over(ahead)).where("next is not null")
    return pairs.select(
        *DOCUMENT, "line", wide_hash("name", "next.name").alias("name"), (F.col("words") + F.col("next.words")).alias("words"), "first_words", F.col("next.last_words").alias("last_words")
    ).where(F.col("words") - F.greatest("first_words", "last_words") < min_words)


def later_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Stretches (from, to) of lines with ``min_words`` words or more that also start at an earlier place."""
    n_words = F.size(F.array_remove(F.split("content", r"\s+"), ""))
    lines = stored(
        docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(text_lines("text")).alias("line", "content"))
        .select(*DOCUMENT, "line", wide_hash("content").alias("name"), n_words.alias("words")),
        "line_ids",
    )
    names = stored(shared_names(lines, "line").dropDuplicates([*DOCUMENT, "line"]), "shared_lines")
    later = [names.where(F.col("words") >= min_words).where(place("line") > F.col("first")).select(*DOCUMENT, F.col("line").alias("from"), F.col("line").alias("to"))]
    stretches = stored(shortest_stretches(names, min_words).withColumn("n", F.expr("`to` - `from` + 1")).where("n > 1"), "line_stretches")
    longest = stretches.agg(F.max("n")).first()[0] or 1
    names, span = names.select(*DOCUMENT, "line", "name", "words", F.col("words").alias("first_words"), F.col("words").alias("last_words")), 1
    while span < longest:
        starts = names.select(place("line").alias("start"), F.col("name").alias("head"))
        ends = names.select(place("line").alias("end"), F.col("name").alias("tail"))
        due = stretches.where(F.col("n").between(span + 1, 2 * span)).withColumns({"start": place("from"), "end": place(F.col("to") - span + 1)})
        named = due.join(starts, "start").join(ends, "end").select(*DOCUMENT, "from", "to", wide_hash("head", "tail", "n").alias("name"))
        later.append(shared_names(stored(named, "named_stretches"), "from").where(place("from") > F.col("first")).select(*DOCUMENT, "from", "to"))
        if 2 * span < longest:
            longer = stored(doubled(names, span, min_words), "line_suffixes")
            names = stored(shared_names(longer, "line").select(longer.columns), "shared_suffixes")
        span *= 2
    return reduce(DataFrame.unionByName, later)


def later_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """doc_id, copy and runs: the joined stretches (from, to) of lines that copy earlier ones."""
    order = Window.partitionBy(*DOCUMENT).orderBy("from", "to")
    reached = F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("from") > F.coalesce(reached, F.lit(-2)) + 1).cast("int")
    joined = (
        later_stretches(docs, min_words).withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
        .groupBy(*DOCUMENT, "run").agg(F.struct(F.min("from").alias("from"), F.max("to").alias("to")).alias("lines"))
    )
    return joined.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list("lines")).alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Every document with the lines that repeat earlier runs removed from ``text``.

    A line goes if it lies in a run of lines that has ``min_words`` words or more in total
    and also starts at an earlier place, in the same document or one of smaller id.  So a
    long line goes wherever it repeats, while short and blank lines, which often recur by
    chance, go only as part of a longer repeated run.

    Adds n_lines, n_removed and n_runs, replacing columns of these names; the others
    stay.  Rows that share both doc_id and text are one document and are cut alike; a
    missing doc_id comes before all others.  A null text stays null with no lines, an empty
    text is one empty line, and a text of which nothing is left becomes empty.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    added = ("n_lines", "n_removed", "n_runs")
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", *added)])
    key = F.struct("doc_id", "copy").alias("document")
    runs = stored(later_runs(docs, min_words).select(key, "runs"), "line_runs").hint("shuffle_hash")
    joined = docs.select(F.struct("doc_id", F.xxhash64("text").alias("copy")).alias("document"), "text", kept.alias("row")).join(runs, "document", "left")
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["to"] - r["from"] + 1)
    rest = F.filter(text_lines("text"), lambda _, i: ~F.exists("runs", lambda r: i.between(r["from"], r["to"])))
    columns = {
        "text": F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")),
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(text_lines("text"))),
        "n_removed": F.coalesce(removed, F.lit(0)), "n_runs": F.coalesce(F.size("runs"), F.lit(0)),
    }
    names = [c for c in docs.columns if c not in added]
    return joined.select(*[columns["text"].alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in names], *[columns[c].alias(c) for c in added])


def line_report(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """doc_id, n_lines, n_removed, n_runs and the SHA-256 of the text left, for every document."""
    left = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return drop_repeated_lines(docs.select("doc_id", "text"), min_words).select("doc_id", "n_lines", "n_removed", "n_runs", left.alias("kept_sha256"))
