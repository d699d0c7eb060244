"""Predefined queries and jobs over a data directory. Each takes ``(spark, data_dir)``.

Plans combine sources, operators and sinks, and return a DataFrame. Plans that write output accept
a ``location``, which defaults to a new directory under ``spark.checkpoint.dir``.
The adjacent ``sql`` directory holds DuckDB SQL reference implementations of most plans, which the
tests use to verify the results.
"""
