"""Strict parsing of decimal numbers held in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional fraction or a
# fraction alone, then an optional exponent.  NaN, Infinity, hex and type
# suffixes are not accepted.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading and trailing characters at or below U+0020 (space, tab, CR, ...).
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def strip_control(text: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(text, EDGE_CONTROL, "")


def required_number(text: Column) -> Column:
    """The text as a double; anything but a decimal number or NaN fails the job, in any session mode."""
    known = text.rlike(DECIMAL_PATTERN) | (text == "NaN")
    return F.when(known, text.try_cast("double")).otherwise(F.raise_error(F.concat(F.lit("not a number: "), F.coalesce(text, F.lit("null")))))


def required_integer(text: Column, kind: str = "int") -> Column:
    """The text as an int, or another whole ``kind``; anything but a whole number of that range fails the job."""
    value = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(kind))
    return F.coalesce(value, F.raise_error(F.concat(F.lit("not a whole number: "), F.coalesce(text, F.lit("null")))).cast(kind))


def finite_decimal(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else null."""
    value = strip_control(text)
    parsed = F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))
    return F.when(~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))), parsed)
