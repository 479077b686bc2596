"""Predefined queries and jobs that run against a data directory.

Each takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also accept an `output_dir`,
which defaults to a new scratch directory. `sql/` reimplements the exact (non-approximate) queries in
DuckDB SQL, and the tests check that both implementations return the same results.
"""
