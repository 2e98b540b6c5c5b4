"""Daily pharmacy sales analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame
transformations, ``sources`` reads and writes tables, and ``plans`` and ``streaming`` compose these
into the queries and jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
