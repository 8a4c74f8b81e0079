"""Named queries over a folder of Parquet tables.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` and returns a lazy result. Where a query's
result can be stated in plain SQL, the module holding it also holds that SQL
as a constant (``<NAME>_SQL``), written for DuckDB over the same tables, and
the tests compare the two.
"""
