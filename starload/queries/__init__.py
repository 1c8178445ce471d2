"""Entry points for all jobs and reports, each a function of ``(spark, data_dir)`` that returns its result.

``data_dir`` holds the input tables as ``<table>.parquet`` and is read-only: jobs that modify tables
run in a sandbox warehouse on shared scratch storage. The ``*_SQL`` constant next to a function is an
independent reference implementation in DuckDB SQL; the tests compare the two results.
"""
