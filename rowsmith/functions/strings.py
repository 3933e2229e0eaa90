"""String expressions shared by the cleaning operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed by ``strip``: space, tab, newline, carriage return, form feed and
# vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (Spark's ``trim`` only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Strip, and turn an empty result into null."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    s = strip(c)
    return s.isNull() | (s == "")


def stripped_or_empty(c: Column | str) -> Column:
    """Strip, with null read as the empty string (used for grouping keys)."""
    return F.coalesce(strip(c), F.lit(""))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a whole number, optionally signed."""
    return col_of(c).rlike(r"^[+-]?[0-9]+$")


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``12``, ``-3.5`` or ``.25``."""
    return col_of(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def is_number_text(c: Column | str) -> Column:
    """True when the text is a decimal number, with or without an exponent."""
    return col_of(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
