"""Best-fit bin packing in bulk-synchronous rounds.

Each round sorts the pending items and the gaps (remaining capacity of open bins) by descending
size, then partitions them into equal ranges. A sweep in that order matches each item to its
successor: the smallest gap that fits it and is not assigned to a larger item. Equal-sized items
compete for the same gap, so ties are broken by rank. The gaps are then updated, and unmatched items
carry over to the next round, which opens new bins only if they are provably needed.

The sweep acts as a stack: gaps push and items pop. It can run in parallel because the stack height
is a prefix sum, and each item matches the gap most recently pushed at its height. Only the item and
gap counts per size are collected to the driver.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.arrays import lengths_to_offsets
from tillsight.llm.workspace import Stage

_GAP, _ITEM = 0, 1
_RANGES_PER_PARTITION = 4
_MAX_RANGES = 200_000


def pack_best_fit(items_df: DataFrame, capacity: int, stage: Stage) -> DataFrame:
    """Assign each item a ``bin`` and an ``offset``, filling each bin contiguously from 0.

    ``items_df`` must be a materialised table with a unique long ``id``, a ``size`` from 1 to
    ``capacity`` and a hash column ``lot`` that breaks ties between equal-sized items.
    """
    spark = items_df.sparkSession
    null_bin = F.lit(None).cast("long").alias("bin")
    size = F.col("size").cast("long")
    state_df = items_df.select(F.lit(_ITEM).alias("kind"), "id", size, "lot", null_bin)
    assigned_dfs, n_bins = [state_df.limit(0)], 0
    while (counts := _count_by_size(state_df, capacity))[_ITEM].any():
        n_new_bins = min_additional_bins(counts[_ITEM], counts[_GAP])
        new_bins_df = spark.range(n_bins, n_bins + n_new_bins).select(
            F.lit(_GAP), "id", F.lit(capacity), F.xxhash64("id"), null_bin
        )
        counts[_GAP, capacity] += n_new_bins
        n_bins += n_new_bins
        updated_df = stage(
            _update_packing_state(
                _match_items_to_slots(
                    _range_partition_events(state_df.union(new_bins_df), counts)
                )
            )
        )
        assigned_dfs.append(updated_df.filter("bin IS NOT NULL"))
        state_df = updated_df.filter("bin IS NULL")

    bin_window = Window.partitionBy("bin").orderBy(F.desc("size"), "lot", "id")
    offset = F.sum("size").over(
        bin_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    return reduce(DataFrame.union, assigned_dfs).select(
        "id", "bin", offset.alias("offset")
    )


def min_additional_bins(item_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new bins needed for the larger pending items.

    Both arguments are indexed by size. For each size, all items at least that large must fit both
    by volume and by count. Items up to half the largest size are excluded because, as in best-fit
    decreasing, they first fill the gaps left by larger items.
    """
    capacity = len(item_counts) - 1
    sizes = np.arange(len(item_counts))
    pending_sizes = np.flatnonzero(item_counts)
    min_bins = 0
    for size in pending_sizes[2 * pending_sizes > pending_sizes[-1]]:
        excess_volume = (item_counts[size:] - gap_counts[size:]) @ sizes[size:]
        excess_items = item_counts[size:].sum() - gap_counts @ (sizes // size)
        min_bins = max(
            min_bins,
            -(-excess_volume // capacity),
            -(-excess_items // (capacity // size)),
        )
    return int(min_bins)


def slots_per_gap(item_counts: np.ndarray, gap_counts: np.ndarray) -> np.ndarray:
    """Return the number of items a gap of each size can accept in one round.

    Slots are sized for the largest pending item that fits the gap, so it cannot overflow. Without
    multiple slots, small items would need one round each. The slot count is capped by the number
    of items available to fill them.
    """
    sizes = np.arange(len(item_counts))
    max_item_size = np.maximum.accumulate(np.where(item_counts > 0, sizes, 1))
    cumulative_gaps = np.maximum(np.cumsum(gap_counts[::-1])[::-1], 1)
    return np.minimum(
        sizes // max_item_size, -(-np.cumsum(item_counts) // cumulative_gaps)
    )


def _count_by_size(state_df: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros((2, capacity + 1), np.int64)
    size = F.when(F.col("size").between(1, capacity), F.col("size"))
    for kind, size, count in state_df.groupBy("kind", size).count().collect():
        if size is None:
            raise ValueError(f"{count} items don't have a size from 1 to {capacity}")
        counts[kind, size] = count
    return counts


def _range_partition_events(state_df: DataFrame, counts: np.ndarray) -> DataFrame:
    """Return one row per item and per gap slot, with its sweep ``position`` and ``range``.

    Each (kind, size) group gets an interval of positions as long as its row count, and its rows are
    distributed over it by the ``lot`` hash. This avoids skew even if most items have the same size.
    """
    spark = state_df.sparkSession
    slots = np.stack(
        [slots_per_gap(counts[_ITEM], counts[_GAP]), np.ones_like(counts[_ITEM])]
    )
    kinds, sizes = np.nonzero(counts * slots)
    order = np.lexsort((kinds, -sizes))
    kinds, sizes = kinds[order], sizes[order]
    offsets = lengths_to_offsets((counts * slots)[kinds, sizes])
    columns = [kinds, sizes, slots[kinds, sizes], offsets[:-1], np.diff(offsets)]
    intervals_df = spark.createDataFrame(
        pa.table(columns, ["kind", "size", "slots", "first", "rows"])
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_range = -(
        -int(offsets[-1]) // min(_RANGES_PER_PARTITION * n_partitions, _MAX_RANGES)
    )
    return (
        state_df.join(F.broadcast(intervals_df), ["kind", "size"])
        .withColumn("slot", F.explode(F.sequence(F.lit(1), "slots")))
        .withColumn("position", F.col("first") + F.pmod("lot", "rows"))
        .select("kind", "id", "size", "lot", "position")
        .withColumn("range", F.floor(F.col("position") / rows_per_range))
    )


def _match_items_to_slots(events_df: DataFrame) -> DataFrame:
    """Add the assigned ``bin`` to each item and the matched item size (``taken``) to each slot."""
    is_gap = F.col("kind") == _GAP
    sort_cols = ["position", "lot", "id"]
    delta = F.when(is_gap, 1).otherwise(-1)
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets_df = (
        events_df.groupBy("range")
        .agg(F.sum(delta).alias("rise"))
        .select(
            "range", F.zeroifnull(F.sum("rise").over(preceding_ranges)).alias("carried")
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = (
        F.col("carried")
        + F.sum(delta).over(running_window)
        + F.when(is_gap, 0).otherwise(1)
    )
    # At a given stack height, gaps and items alternate and each size appears at most twice.
    height_window = Window.partitionBy("height").orderBy(sort_cols)
    return (
        events_df.join(F.broadcast(range_offsets_df), "range")
        .withColumn("height", height)
        .withColumns(
            {
                "bin": F.when(~is_gap, F.lag("id").over(height_window)),
                "taken": F.when(is_gap, F.lead("size").over(height_window)),
            }
        )
    )


def _update_packing_state(matched_df: DataFrame) -> DataFrame:
    """Return one row per item and one per bin with remaining capacity."""
    size = F.col("size") - F.zeroifnull("taken")
    return (
        matched_df.groupBy("kind", "id", "size", "lot", "bin")
        .agg(F.sum("taken").alias("taken"))
        .select("kind", "id", size.alias("size"), "lot", "bin")
        .filter("size > 0")
    )
