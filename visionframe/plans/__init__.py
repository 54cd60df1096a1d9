"""Predefined queries over a directory of the standard tables.

Each query takes ``(spark, tables)`` and returns a DataFrame. If a query can be expressed in SQL, the corresponding
``*_sql`` module contains the equivalent DuckDB statement, and the tests compare the two results.
"""
