"""Queries and batch jobs over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame with amounts as doubles. Jobs that write
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Unless documented otherwise, all rows are included, even duplicates, and are grouped by the year and
month supplied by the source. Queries on *current days* instead use the date in ``datum`` and keep
only the latest line per outlet and day. Sums ignore null amounts and are rounded once, at the end.

The ``sql`` directory contains independent DuckDB SQL reference implementations used by the tests.
"""
