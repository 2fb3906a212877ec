"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame, where ``sf_dir`` contains the tables
defined in :mod:`tastemill.sources.tables`. Queries that run a full job write its outputs under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL for the tests.
"""
