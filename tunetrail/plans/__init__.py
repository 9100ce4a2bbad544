"""Runnable queries: each takes (spark, tables_dir) and returns a DataFrame.

Modules keep DuckDB SQL of the expected results beside the queries as
*_SQL constants; the tests compare the two.
"""
