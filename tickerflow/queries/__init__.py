"""Built-in queries over a market data directory, each a function of ``(spark, data_dir)``.

The directory contains the ``schemas.DATASETS`` tables as ``<name>.parquet`` and is treated as
read-only. Queries that run a job write to a new directory under ``spark.checkpoint.dir``. Where a
query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB reference query, and
the tests compare the two results.
"""
