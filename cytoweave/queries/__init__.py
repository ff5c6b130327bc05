"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write tables take an
optional ``output`` directory and otherwise write under ``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB SQL
reference implementations for the matching query module, which the tests compare results against.
"""
