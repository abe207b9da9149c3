"""Builders for small hand-made ad log rows used across the tests."""

from __future__ import annotations

from adlens.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA

_DEFAULT = {"string": "", "int": 0, "double": 0.0}


def log_row(**fields) -> tuple:
    """One typed ad log row: given fields, '' / 0 / 0.0 elsewhere."""
    unknown = set(fields) - {n for n, _ in AD_LOG_COLUMNS}
    assert not unknown, unknown
    return tuple(fields.get(n, _DEFAULT[k]) for n, k in AD_LOG_COLUMNS)


def log_df(spark, rows: list[dict]):
    return spark.createDataFrame([log_row(**r) for r in rows], AD_LOG_SCHEMA)


def raw_line(**fields) -> str:
    """One raw comma-separated log line with the given fields and empty text elsewhere."""
    return ",".join(str(fields.get(n, "")) for n, _ in AD_LOG_COLUMNS)
