"""Predefined queries over a directory of tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that persist output
write to a new path in the shared directory and return the data read back from it. For custom sources and
sinks, call :mod:`stockcast.jobs` or the operators directly.

Companion ``*_sql`` modules provide DuckDB equivalents of the queries that can be expressed in SQL.
The tests compare the two implementations.
"""
