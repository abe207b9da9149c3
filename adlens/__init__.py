"""adlens: batch and streaming analytics for mobile-advertising event logs on Spark.

Modules by layer:

- ``adlens.schema``: the typed log layout, identifier priority, measure names, service box.
- ``adlens.functions``: column expressions (number parsing, geohash, identifiers, KPI contributions) and SQL helpers.
- ``adlens.sources``: readers and writers (logs, dictionaries, report stores, keyed upserts, change logs, exports).
- ``adlens.operators``: DataFrame-to-DataFrame operators (ingest, apps, geo, tags, identity, graph, profiles,
  reports, estimates, models).
- ``adlens.plans``: jobs over a folder of Parquet tables, each ``job(spark, tables_dir) -> DataFrame``.
- ``adlens.streaming``: the same reports and profiles kept current with Structured Streaming.
"""
