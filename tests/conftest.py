"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from adlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="adlens-test-ckpt-")
    session = build_session("local[*]", app_name="adlens-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ckpt,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> list:
    """Rows as sorted tuples with floats rounded, for multiset comparison."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))
