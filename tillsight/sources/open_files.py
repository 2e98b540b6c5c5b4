"""Use concurrent file writers to avoid sorting in partitioned writes.

By default, each task sorts its rows by the partition columns so that only one file is open at a
time. The sort buffers rows uncompressed in memory or spills them to disk. With one open file per
output partition, rows are written directly.
"""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tillsight.session import unless_set

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 128


def concurrent_file_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent file writers within the block, unless the session already sets a limit."""
    return unless_set(spark, OPEN_FILES_SETTING, MAX_OPEN_FILES)
