"""Jobs: each reads a folder of Parquet tables and returns (and where needed stores) its result.

Every job takes ``(spark, tables_dir)``. Jobs whose purpose includes a store
(a report table, a new dictionary version, a text export) write it to a fresh
folder under the session's shared checkpoint folder unless told where, and
return what they read back.
"""
