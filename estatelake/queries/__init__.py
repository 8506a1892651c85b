"""Named queries over a folder of lake tables.

Each query is a function ``(spark, root) -> DataFrame`` where ``root`` is the folder holding the
tables as ``<name>.parquet``.  Queries that write (jobs, marts, streams) write into a fresh folder
below the session's work root (``spark.checkpoint.dir``) and return what they wrote, read back.
Beside each query, a ``<NAME>_SQL`` constant states in DuckDB's dialect what it returns, where
plain SQL can say it.
"""
