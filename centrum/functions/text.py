"""Line and word splitting as Column expressions.

Lines: a body is cut at LF, CR LF or a lone CR; a break at the very end starts
no further line, and an empty body is one empty line.

Words: a line is cut at every single space U+0020; empty pieces at the end are
dropped, leading and inner empty pieces are kept.  An empty line gives one
empty word and a line of spaces only gives none.  Tabs, punctuation, case and
accents stay inside words and nothing is normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"
FINAL_LINE_BREAK = r"(\r\n|\r|\n)\z"


def body_lines(body: Column) -> Column:
    """The lines of a text body as ``ARRAY<STRING>``; null for a null body."""
    stripped = F.regexp_replace(body, FINAL_LINE_BREAK, "")
    return (
        F.when(body.isNull(), F.lit(None))
        .when(stripped == "", F.array(F.lit("")))
        .otherwise(F.split(stripped, LINE_BREAK, -1))
    )


def line_words(line: Column) -> Column:
    """The words of one line as ``ARRAY<STRING>``.

    ``rtrim`` removes trailing U+0020 only, which is exactly the set of empty
    trailing pieces a single-space cut would produce.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def body_words(body: Column) -> Column:
    """All words of a body over all its lines, in order, as ``ARRAY<STRING>``."""
    return F.flatten(F.transform(body_lines(body), line_words))
