"""Row filters over the typed log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.identifiers import has_identity
from adlens.functions.numbers import decimal_value
from adlens.schema import BOX_LAT, BOX_LON


def _non_empty(name: str) -> Column:
    # Written as two simple predicates so the Parquet scan can push them down.
    return F.col(name).isNotNull() & (F.col(name) != F.lit(""))


def has_app() -> Column:
    """The event names an app by id or by name (NULL counts as empty, a space is a value)."""
    return _non_empty("appid") | _non_empty("appname")


def filter_has_app(log: DataFrame) -> DataFrame:
    return log.where(has_app())


def filter_has_identity(log: DataFrame) -> DataFrame:
    """Events carrying at least one device identifier."""
    return log.where(has_identity())


def with_coordinates(log: DataFrame) -> DataFrame:
    """Add ``lon_value`` and ``lat_value``: the coordinates read as decimals, NULL when unreadable."""
    return log.withColumns({"lon_value": decimal_value(F.col("long")), "lat_value": decimal_value(F.col("lat"))})


def in_box() -> Column:
    """Both coordinates readable and inside the service box, bounds included."""
    return F.coalesce(
        F.col("lon_value").between(*BOX_LON) & F.col("lat_value").between(*BOX_LAT), F.lit(False)
    )


def filter_in_box(log: DataFrame) -> DataFrame:
    """Events inside the service box, with their coordinates as numbers."""
    return with_coordinates(log).where(in_box())
