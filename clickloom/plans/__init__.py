"""Named queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Most modules have a companion ``*_sql`` module with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests compare the Spark results against these references.
"""
