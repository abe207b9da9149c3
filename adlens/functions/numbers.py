"""Lenient number parsing as column expressions.

Ingest never fails on a bad field: a field that does not read as a number
becomes 0. The accepted grammar is that of the JVM's number parsers
(``Integer.parseInt`` and ``Double.parseDouble``), expressed with built-in
functions so the whole parse stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An int is an optional sign and ASCII digits, nothing else.
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A double is a padded decimal or exponent number with an optional type letter,
# or one of two special words. ``try_cast`` alone would also read 'inf' and
# hexadecimal numbers.
DOUBLE_PATTERN = (r"\A[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)"
                  r"[\x00-\x20]*\z")

# A coordinate must be a plain or exponent decimal, optionally padded.
DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def parse_int(field: Column) -> Column:
    """Value of ``field`` as a 32-bit int when it is a signed ASCII integer in range, else NULL."""
    return F.when(field.rlike(INT_PATTERN), field.try_cast("int"))


def parse_double(field: Column) -> Column:
    """Value of ``field`` as a double under the JVM grammar, else NULL."""
    return F.when(field.rlike(DOUBLE_PATTERN), field.try_cast("double"))


def lenient_int(field: Column) -> Column:
    """``parse_int`` with 0 for anything unreadable, NULL included."""
    return F.coalesce(parse_int(field), F.lit(0))


def lenient_double(field: Column) -> Column:
    """``parse_double`` with 0.0 for anything unreadable, NULL included."""
    return F.coalesce(parse_double(field), F.lit(0.0))


def decimal_value(field: Column) -> Column:
    """Value of a plain or exponent decimal text, NULL for anything else ('', 'null', 'x')."""
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
