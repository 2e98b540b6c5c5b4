"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_lock = Lock()
_active_block_counts: Counter[str] = Counter()
_modified_sessions: defaultdict[str, list[SparkSession]] = defaultdict(list)


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to the cluster configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            # Recording the Python call site of every column makes plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Cache the generated classes of an entire job so that later batches can reuse them.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it.

    The value must not change while another thread is running an action, so it is only unset when
    the last active block for that setting exits.
    """
    with _lock:
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
            _modified_sessions[setting].append(spark)
        _active_block_counts[setting] += 1
    try:
        yield
    finally:
        with _lock:
            _active_block_counts[setting] -= 1
            while _modified_sessions[setting] and not _active_block_counts[setting]:
                _modified_sessions[setting].pop().conf.unset(setting)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle.

    Waits for all actions and returns their results in order, or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
