"""Predefined queries over a directory of Parquet tables, each called as ``query(spark, data_dir)``.

A query applies operators to a table with their default settings and returns money as doubles.
Where the result can be expressed in SQL, the adjacent constant holds the equivalent DuckDB query;
the tests check that both return the same result.
"""
