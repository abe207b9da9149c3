"""SQL-facing helpers: a temporary SQL function and a view for analysts writing Spark SQL.

``value_if(cond, value)`` yields ``value`` when ``cond`` holds and 0 otherwise, also
for NULLs, so that summing it gives a conditional measure. Catalyst inlines it.
``app_name_view`` exposes the log with each event's app name resolved through the
published store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.apps import events_with_app_names


def register_functions(spark: SparkSession) -> None:
    """Register ``value_if`` for this session."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION value_if(cond BOOLEAN, value DOUBLE) RETURNS DOUBLE "
              "RETURN coalesce(if(cond, value, 0.0D), 0.0D)")


def app_name_view(log: DataFrame, store: DataFrame, view: str = "log_with_app_names") -> DataFrame:
    """Register the app-bearing events with ``resolved_name`` (published store only) as a SQL view."""
    named = events_with_app_names(log, store, strict=True)
    named.createOrReplaceTempView(view)
    return named
