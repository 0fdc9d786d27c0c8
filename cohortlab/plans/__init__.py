"""Ready-made jobs over a folder of warehouse tables.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (``<tables_dir>/<table>.parquet``), runs
one report with the parameters its report task uses, and returns the result
lazily. Jobs that write files put them under the session's shared folder.
"""
