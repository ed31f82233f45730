"""Jobs that read input tables, compose operators and write the results.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns its main result.
Jobs that write output also take an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB SQL queries that the tests use as reference implementations.
"""
