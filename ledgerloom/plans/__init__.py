"""Ready-to-run queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan wires sources, operators and jobs together for the dates in ``defaults``. Plans that write
data use a fresh scratch warehouse, so they never modify ``data_dir``. Each plan module has a
matching ``*_sql`` module with equivalent DuckDB SQL queries, used as a reference in tests.
"""
