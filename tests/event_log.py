"""Collect a query's task I/O and shuffle metrics from the Spark event log."""

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class QueryMetrics:
    """Input and output row counts, plus the shuffle records read per task in each stage.

    ``plans`` holds the physical plans of all SQL executions as text. ``most_sent`` is the maximum
    number of shuffle records written by a single task.
    """

    rows_read: int
    rows_written: int
    stages: list[list[int]]
    plans: str
    most_sent: int

    @property
    def rows_shuffled(self) -> int:
        return sum(map(sum, self.stages))


def event_log_config(log_dir: Path) -> dict[str, str]:
    """Return the Spark config that enables the event log read by :func:`measure_query`."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }


def measure_query(spark: SparkSession, query: Callable[[], DataFrame]) -> QueryMetrics:
    """Build and fully execute a query, then return its metrics."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    start = _wait_for_log_offset(spark, log_path)
    query().write.format("noop").mode("overwrite").save()
    end = _wait_for_log_offset(spark, log_path)
    rows_read = 0
    rows_written = 0
    stages = defaultdict(list)
    plans = []
    max_shuffle_write = 0
    for line in _read_from_offset(log_path, start)[: end - start].splitlines()[:-1]:
        if b"SparkListenerSQLExecutionStart" in line[:100]:
            plans.append(json.loads(line)["physicalPlanDescription"])
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
            task = json.loads(line)
            metrics = task.get("Task Metrics")
            if metrics:
                rows_read += metrics["Input Metrics"]["Records Read"]
                rows_written += metrics["Output Metrics"]["Records Written"]
                shuffle_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
                stages[task["Stage ID"]].append(shuffle_read)
                shuffle_write = metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                max_shuffle_write = max(max_shuffle_write, shuffle_write)
    return QueryMetrics(
        rows_read,
        rows_written,
        list(stages.values()),
        "\n".join(plans),
        max_shuffle_write,
    )


def _wait_for_log_offset(spark: SparkSession, log_path: Path) -> int:
    """Return an offset past all prior events. Logging is asynchronous, so wait for a marker job."""
    offset = log_path.stat().st_size
    marker = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(marker)
    spark.sql("SELECT rand()").collect()
    spark.sparkContext.setJobDescription(None)
    deadline = time.monotonic() + _TIMEOUT_SECONDS
    while (
        marker_index := _read_from_offset(log_path, offset).find(marker.encode())
    ) < 0:
        assert time.monotonic() < deadline, "The event log has stalled"
        time.sleep(0.02)
    return offset + marker_index


def _read_from_offset(log_path: Path, offset: int) -> bytes:
    with log_path.open("rb") as log_file:
        log_file.seek(offset)
        return log_file.read()
