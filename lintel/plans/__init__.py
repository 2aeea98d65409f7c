"""Spark job entry points.

Each job takes a SparkSession and the directory containing the input tables, and returns a
DataFrame. Jobs that also write output accept an `output_dir`, which defaults to a new directory
under spark.checkpoint.dir. Modules ending in `_sql` contain equivalent DuckDB queries, which
the tests use as reference implementations.
"""
