"""Temporary staging tables for multi-step operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.storage import staged

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    The staging tables are deleted on exit. Losing an executor only affects the running step, so
    Spark is configured to clean up each step's shuffle files as soon as its table is written.
    """
    with ExitStack() as cleanup:
        cleanup.callback(
            spark.conf.set,
            _SHUFFLE_CLEANUP_SETTING,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        yield lambda df: cleanup.enter_context(staged(df, purpose))
