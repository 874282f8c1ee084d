"""Predefined queries over a directory of the shop's Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be expressed
in SQL, the function is followed by an equivalent DuckDB reference query, written for clarity
rather than scale. The tests compare the two results.
"""
