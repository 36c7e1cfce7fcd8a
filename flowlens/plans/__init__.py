"""Predefined reports on a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The `*_sql` modules provide DuckDB reference queries for many of them, which the tests compare against.
"""
