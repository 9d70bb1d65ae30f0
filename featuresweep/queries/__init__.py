"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data also take ``output``, which defaults to a new directory under the shared checkpoint
directory. The ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
