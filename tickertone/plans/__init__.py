"""Predefined jobs and reports over a directory of input tables.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept a
``warehouse_dir``, which defaults to a new directory in the shared scratch space. The ``*_sql`` modules provide
equivalent DuckDB SQL queries to validate the results independently.
"""
