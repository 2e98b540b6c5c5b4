"""Operators that prepare a text corpus and its embeddings for language model training.

Spark handles partitioning, shuffles and joins; NumPy and Arrow process bytes and vectors within
each task. Intermediate tables are written to ``spark.checkpoint.dir``, so results survive executor
loss. No other part of the library imports this package.
"""
