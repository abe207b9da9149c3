"""Raw comma-separated log lines to the typed 85-column ad log.

Lines are split on every comma with empty fields kept; quotes mean nothing.
Lines with fewer than 85 fields are rejected, extra fields are ignored, and
numeric fields that do not parse become 0, so the typed log holds no NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.numbers import lenient_double, lenient_int, parse_double, parse_int
from adlens.schema import AD_LOG_COLUMNS, AD_LOG_FIELD_COUNT, NUMERIC_COLUMNS

_FIELDS = "_fields"


def split_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Each line's fields as ``_fields``, keeping lines with at least 85 fields."""
    fields = F.split(F.col(value), ",", -1)
    return lines.select(fields.alias(_FIELDS)).where(F.size(_FIELDS) >= AD_LOG_FIELD_COUNT)


def _typed(field, kind: str):
    if kind == "int":
        return lenient_int(field)
    if kind == "double":
        return lenient_double(field)
    return field


def parse_log(fields: DataFrame) -> DataFrame:
    """Name and type the first 85 fields in one projection."""
    return fields.select(
        *[_typed(F.get(F.col(_FIELDS), i), kind).alias(name) for i, (name, kind) in enumerate(AD_LOG_COLUMNS)]
    )


def ingest(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed ad log from raw lines."""
    return parse_log(split_records(lines, value))


def rejected_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that ingest drops, with their field count (an empty line has one field)."""
    n = F.size(F.split(F.col(value), ",", -1)).cast("int")
    return lines.select(F.col(value).alias("value"), n.alias("n_fields")).where(
        F.col("n_fields") < AD_LOG_FIELD_COUNT
    )


def field_parse_failures(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per numeric column, how many kept lines hold a non-empty field that does not parse."""
    fields = split_records(lines, value)
    counts = []
    for name, kind in NUMERIC_COLUMNS:
        idx = [n for n, _ in AD_LOG_COLUMNS].index(name)
        raw = F.get(F.col(_FIELDS), idx)
        parsed = parse_int(raw) if kind == "int" else parse_double(raw)
        counts.append(F.count_if((raw != F.lit("")) & parsed.isNull()).alias(name))
    wide = fields.agg(*counts)
    stack = ", ".join(f"'{n}', `{n}`" for n, _ in NUMERIC_COLUMNS)
    return wide.selectExpr(f"stack({len(NUMERIC_COLUMNS)}, {stack}) as (column_name, failures)").select(
        "column_name", F.col("failures").cast("long")
    )
