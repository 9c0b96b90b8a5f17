"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output take an optional `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules provide equivalent DuckDB SQL for the tests.
"""
