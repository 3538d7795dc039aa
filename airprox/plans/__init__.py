"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that wrap a batch or streaming job write to a new directory under `spark.checkpoint.dir` and return the
output table. To persist these tables to a location of your choice, use `airprox.jobs` and `airprox.streaming`.

The `sql` directory holds brute-force reference implementations of the queries in DuckDB SQL: see `brute_force`.
"""
