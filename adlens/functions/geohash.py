"""Geohash cells as pure column arithmetic, with no per-row library call.

A point is quantised to 20 bits of longitude and 20 bits of latitude. The
bits are interleaved longitude first into a 40-bit integer, which is written
as eight base-32 characters. The work is staged over a few projections so
every intermediate value is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_BITS = 20
_SCALE = float(1 << _BITS)
_MAX = (1 << _BITS) - 1

# Masks that spread 20 bits of a value onto the even bit positions of 40 bits.
_SPREAD_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def _quantise(value: Column, offset: float, span: float) -> Column:
    cell = F.floor((value + F.lit(offset)) / F.lit(span) * F.lit(_SCALE))
    return F.least(cell, F.lit(_MAX)).cast("long")


def _spread_step(bits: Column, shift: int, mask: int) -> Column:
    return F.shiftleft(bits, shift).bitwiseOR(bits).bitwiseAND(F.lit(mask))


def with_geohash(df: DataFrame, lon: str, lat: str, out: str = "geo_hash_code") -> DataFrame:
    """Add ``out``, the 8-character geohash of double columns ``lon`` and ``lat`` (NULL stays NULL)."""
    staged = df.withColumns({"_gh_x": _quantise(F.col(lon), 180.0, 360.0),
                             "_gh_y": _quantise(F.col(lat), 90.0, 180.0)})
    for shift, mask in _SPREAD_STEPS:
        staged = staged.withColumns({"_gh_x": _spread_step(F.col("_gh_x"), shift, mask),
                                     "_gh_y": _spread_step(F.col("_gh_y"), shift, mask)})
    staged = staged.withColumn("_gh_code", F.shiftleft(F.col("_gh_x"), 1).bitwiseOR(F.col("_gh_y")))
    chars = [
        F.substring(F.lit(GEOHASH_ALPHABET),
                    F.shiftright(F.col("_gh_code"), 35 - 5 * k).bitwiseAND(F.lit(31)).cast("int") + 1, 1)
        for k in range(8)
    ]
    return staged.withColumn(out, F.concat(*chars)).drop("_gh_x", "_gh_y", "_gh_code")


def with_cell_centre(df: DataFrame, code: str, lon: str, lat: str) -> DataFrame:
    """Add the centre of each cell in degrees; rows whose ``code`` is no 8-character geohash are left out."""
    # With the alphabet's letters changed to those of base 32 the code reads as a
    # number, whose 40 bits belong to longitude and latitude in turn.
    digits = F.translate(F.col(code), GEOHASH_ALPHABET, "0123456789abcdefghijklmnopqrstuv")
    valid = (F.length(code) == 8) & (F.translate(F.col(code), GEOHASH_ALPHABET, "") == "")
    staged = df.where(valid).withColumn("_gh_bits", F.lpad(F.conv(digits, 32, 2), 2 * _BITS, "0"))

    def centre(bits: str, span: int) -> Column:
        cell = F.conv(F.regexp_replace("_gh_bits", bits, "$1"), 2, 10).cast("double")
        return (cell + 0.5) / _SCALE * span - span / 2

    return staged.withColumns({lon: centre("(.).", 360), lat: centre(".(.)", 180)}).drop("_gh_bits")
