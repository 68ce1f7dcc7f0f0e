"""Predefined queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They compose the library's jobs using default parameters. Any output is written to a new directory
under ``spark.checkpoint.dir``. A constant ending in ``_SQL`` is a straightforward DuckDB reference
implementation of the query above it, and the tests check that both return the same result.
"""
