"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows can arrive months late and duplicates at any time, and both must be handled correctly, so no
watermark could safely evict state. State with one row per outlet lives in Spark's state store.
Unbounded state is kept in Parquet tables instead, where a micro-batch looks up only its own
periods and keys and rewrites only the files that contain them. Batches are also pre-aggregated
before the shuffle, which the state store's deduplication and session windows don't do for hot keys.

Each job processes the files that have arrived since its last run with the same ``output_dir``,
stops, and returns its stored result. Given an ``interval``, it keeps running instead. The ``sql``
directory holds independent DuckDB reference queries that the tests check final results against.
"""
