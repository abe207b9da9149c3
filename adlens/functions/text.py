"""Text helpers expressed with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units (characters outside the basic plane count twice)."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / F.lit(2)).cast("int")


def split_keep_empty(s: Column, separator_regex: str) -> Column:
    """Split on every separator, keeping every empty piece, trailing ones included."""
    return F.split(s, separator_regex, -1)


def split_drop_trailing(s: Column, separator: str) -> Column:
    """Split on a one-character separator, dropping trailing empty pieces.

    An input that is empty after removing trailing separators gives no pieces.
    """
    import re

    esc = re.escape(separator)
    stripped = F.regexp_replace(s, f"(?:{esc})+\\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, esc, -1)
    )
