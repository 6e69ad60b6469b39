"""Predefined queries over a directory of source tables.

Each query takes ``(spark, tables)`` and returns a DataFrame. Queries that run a job write to a new
directory under ``spark.checkpoint.dir`` and read the result back. Each module has a companion
``*_sql`` module with an independent DuckDB SQL reference implementation; the tests compare the two.
"""
