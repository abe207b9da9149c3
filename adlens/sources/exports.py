"""Text exports of profiles: one line per key, entries sorted."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column ``value`` DataFrame as a text folder with the chosen save mode."""
    lines.select("value").write.mode(mode).text(path)
