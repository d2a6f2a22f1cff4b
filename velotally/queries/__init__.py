"""Predefined queries over a directory of source tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a
scratch directory that exists for the lifetime of the application; run the jobs in
``velotally.plans`` to persist the output.

Queries that can be expressed in plain SQL are followed by a ``*_SQL`` constant. These reference
statements use the DuckDB dialect and run against views named after the source tables. The tests
check that each query matches its reference SQL.
"""
