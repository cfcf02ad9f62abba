"""Predefined queries over a warehouse folder, each a function taking ``(spark, warehouse)``.

Queries that can be expressed in plain SQL have a DuckDB reference query next to the function. The
SQL is written for clarity rather than scale, and the tests compare the Spark result against it.
"""
