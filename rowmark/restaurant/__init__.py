"""Queries and jobs for a restaurant group, built on the library's operators.

Each query takes a SparkSession and the folder containing the raw tables (see ``tables``). Where a
query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, which
the tests use as the reference implementation.
"""
