"""Jobs for the standard study, ready to run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``; without one, the tables last only for the lifetime of the application. Each module has a
companion ``_sql`` module with a DuckDB SQL reference implementation of its deterministic results, used in tests.
"""
