"""Predefined queries, each a function that takes ``(spark, data_dir)``.

``data_dir`` is treated as read-only. A query that writes data uses its own temporary warehouse
in the session's scratch directory. Each ``*_sql`` module reimplements the corresponding module's
queries in DuckDB SQL, which the tests use as the reference.
"""
