"""Data skew handling: hot key detection, salted joins and partition sizing.

Adaptive query execution (AQE) doesn't split a skewed window, nor a skewed join whose other side is
an aggregate on the join key or whose partitioning is reused downstream. Joining an outlet's mean
back to its rows hits both join limitations, so this module detects and salts hot keys explicitly.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import unless_set
from tillsight.sources.storage import input_bytes

# Row count above which a key is hot. At one row per day, an outlet takes over a century to reach it.
HOT_KEY_ROWS_SETTING = "spark.tillsight.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Caps the hot key broadcast at a few megabytes. Any key beyond the cap holds at most 1/100,000 of
# the rows and is processed unsalted, like a regular key.
MAX_HOT_KEYS = 100_000
# Minimum salt buckets (slices) per hot key, and the rows per bucket above which more are added.
MIN_SLICES = 16
MAX_SLICE_ROWS = 2_000_000
# Target on-disk input size per sort task. The rows are roughly 50 times larger in memory.
SORT_INPUT_BYTES_SETTING = "spark.tillsight.sortInputBytes"
DEFAULT_SORT_INPUT_BYTES = 4 * 1024 * 1024
# Input size of a scan task that feeds a shuffle, as a multiple of the sort task input size.
_SORT_INPUTS_PER_SCAN = 8
SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class Split(NamedTuple):
    """Rows split between regular keys, which each fit in one task, and hot keys."""

    ordinary: DataFrame
    hot: DataFrame


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys above the hot key threshold, each with its salt bucket count (``slices``).

    The result is broadcast in joins. If it is empty at runtime, Spark prunes dependent branches.
    """
    return find_hot_keys_from_counts(rows.groupBy(*keys).count(), keys, "count")


def find_hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], row_count: str
) -> DataFrame:
    """Like :func:`find_hot_keys`, given one row per key with its count in column ``row_count``."""
    return _broadcast_top_keys(_with_slice_count(counts_df, row_count), keys, row_count)


def split_by_hot_keys(rows: DataFrame, hot: DataFrame) -> Split:
    """Split ``rows`` into regular and hot-key rows, given the result of :func:`find_hot_keys`."""
    keys = [column for column in hot.columns if column != "slices"]
    return Split(rows.join(hot, keys, "anti"), rows.join(hot, keys, "semi"))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: str | None = None,
    hot: DataFrame | None = None,
    stored: bool = False,
    min_partitions: int = 0,
) -> DataFrame:
    """Compute ``rows.join(lookup_df, keys, how)`` with salting, for a lookup with few rows per key.

    Only hot keys are salted, and only their lookup rows are replicated. The salt is derived from
    the input partition ID, which spreads identical rows and is stable across task retries. If the
    lookup is small at runtime, Spark broadcasts it instead of shuffling ``rows``. Set ``stored``
    for rows read directly from a table: their order is deterministic, so they are salted by row
    position. This gives even salt buckets regardless of how a hot key is distributed across files.

    Detecting hot keys takes an extra scan of the key columns, unless the lookup has exactly one
    row for every key in ``rows`` and ``row_count`` names its column of per-key row counts.
    Otherwise, passing ``hot`` from :func:`find_hot_keys_from_counts` also avoids the scan.

    A non-broadcast join sorts ``rows`` in at least ``min_partitions`` partitions.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how} join would repeat the facts of hot keys")
    keys = list(keys)
    if row_count:
        # Spark would infer these null filters on the join branch only and compute the lookup twice.
        for key in keys:
            lookup_df = lookup_df.filter(F.isnotnull(key))
        with_slices_df = _with_slice_count(lookup_df, row_count)
        hot = _broadcast_top_keys(with_slices_df, keys, row_count)
    else:
        hot = find_hot_keys(rows, keys) if hot is None else hot
        with_slices_df = lookup_df.join(hot, keys, "left")
    num_slices = F.coalesce("slices", F.lit(1))
    salt_source = F.spark_partition_id()
    if stored:
        salt_source += F.monotonically_increasing_id()
    salted_df = rows.join(hot, keys, "left").withColumn(
        "salt", (salt_source % num_slices).cast("int")
    )
    replicated_df = with_slices_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    if min_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        # ``rows`` follows the lookup's partitioning, and isn't shuffled if the lookup is broadcast.
        replicated_df = replicated_df.repartition(min_partitions, *keys, "salt")
    return salted_df.join(replicated_df.drop("slices"), [*keys, "salt"], how).drop(
        "salt", "slices"
    )


def repartition_without_coalescing(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count to prevent AQE coalescing.

    AQE coalesces partitions by byte size, and millions of duplicates compress to almost nothing.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_sort_partitions(*dfs: DataFrame) -> int:
    """Estimate how many partitions the inputs need for each partition to be sorted in memory.

    AQE never exceeds the session's initial partition count, and sizes partitions by compressed
    bytes. This estimate scales with the input to keep the data per task bounded.
    """
    spark = dfs[0].sparkSession
    bytes_per_task = _sort_input_bytes(spark)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)
    total_bytes = sum(map(input_bytes, dfs))
    return (
        max(math.ceil(total_bytes / bytes_per_task), min_partitions)
        if total_bytes
        else shuffle_partitions
    )


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Keep map and reduce tasks small for the shuffles that run inside this context.

    A map task writing to many partitions buffers all of its rows uncompressed, so files are read
    in smaller splits. Aggregations start with at least :func:`estimate_sort_partitions` partitions,
    which AQE coalesces up to its advisory size. Explicit session settings override either value.
    """
    spark = rows.sparkSession
    num_partitions = estimate_sort_partitions(rows)
    needs_more_partitions = num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    with (
        unless_set(
            spark, SCAN_BYTES_SETTING, _SORT_INPUTS_PER_SCAN * _sort_input_bytes(spark)
        ),
        (
            unless_set(spark, INITIAL_PARTITIONS_SETTING, num_partitions)
            if needs_more_partitions
            else nullcontext()
        ),
    ):
        yield


def repartition_for_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan by a unique key to parallelize expensive per-row work.

    A few row groups of compressed CSV text are expensive to parse but yield only a few tasks. A
    scan with at least two partitions or files per core is already balanced and isn't shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = max(rows.rdd.getNumPartitions(), len(rows.inputFiles()))
    return rows.repartition(num_cores, key) if num_splits < 2 * num_cores else rows


def _sort_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SORT_INPUT_BYTES_SETTING, str(DEFAULT_SORT_INPUT_BYTES)))


def _with_slice_count(counts_df: DataFrame, row_count: str) -> DataFrame:
    threshold = int(
        counts_df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    num_rows = F.col(row_count)
    num_slices = F.greatest(
        F.ceil(num_rows / MAX_SLICE_ROWS).cast("int"), F.lit(MIN_SLICES)
    )
    return counts_df.withColumn(
        "slices", F.when(num_rows > threshold, num_slices).otherwise(1)
    )


def _broadcast_top_keys(
    counts_df: DataFrame, keys: Sequence[str], row_count: str
) -> DataFrame:
    # Sorting on all columns prevents column pruning, so a lookup that is also joined is computed
    # only once, and Spark knows its size before shuffling the other side of the join.
    sorted_df = counts_df.filter("slices > 1").orderBy(
        F.desc(row_count), *counts_df.columns
    )
    return F.broadcast(sorted_df.limit(MAX_HOT_KEYS).select(*keys, "slices"))
