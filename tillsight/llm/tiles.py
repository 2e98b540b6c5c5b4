"""Tiled vector search for when neither the vectors nor the queries fit on one machine.

Vectors are hash-partitioned into shards and queries into blocks. Each task handles a tile: it
indexes one shard and runs one query block against it. The results are then merged across shards.
Nothing is broadcast.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import prepare_executors

# With more tiles than this, tasks process multiple tiles sequentially.
_MAX_TASKS = 100_000


class Vectors(NamedTuple):
    """Vector ids in ascending order, and a matrix with one row per id."""

    ids: np.ndarray
    matrix: np.ndarray


# Runs a query block against a shard. Returns equal-length arrays of query ids, vector ids and scores.
TileSearch = Callable[[Vectors, Vectors], tuple[np.ndarray, np.ndarray, np.ndarray]]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows with null or non-finite values in either."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = df.filter(F.isnotnull("vec_id") & is_finite)
    return valid_df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def search_in_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    search: TileSearch,
    score_type: str,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Run ``search`` on every tile and return its ``query_id``, ``vec_id`` and ``score`` results.

    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded to the length of the longest.
    """
    prepare_executors(vectors.sparkSession)
    n_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    shards = _replicate_across_tiles(vectors, n_shards, n_blocks).withColumns(
        {"tile": F.col("own") * n_blocks + F.col("other"), "is_query": F.lit(False)}
    )
    blocks = _replicate_across_tiles(queries, n_blocks, n_shards).withColumns(
        {"tile": F.col("other") * n_blocks + F.col("own"), "is_query": F.lit(True)}
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        matrix = _to_padded_matrix(tile["embedding"].combine_chunks())
        is_query = tile["is_query"].to_numpy()
        matches = search(
            *(Vectors(ids[mask], matrix[mask]) for mask in (~is_query, is_query))
        )
        return pa.table(list(matches), names=["query_id", "vec_id", "score"])

    # Tiles are small but compute-heavy, so use one task per tile instead of coalescing by size.
    n_tasks = min(n_shards * n_blocks, _MAX_TASKS)
    tiles = shards.union(blocks).drop("own", "other")
    return (
        tiles.withColumn("task", (F.col("tile") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(
            search_tile, f"query_id BIGINT, vec_id BIGINT, score {score_type}"
        )
    )


def merge_shard_results(matches: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` matches per query with a 1-based ``rank``, breaking ties by smaller id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _replicate_across_tiles(
    df: DataFrame, n_partitions: int, n_replicas: int
) -> DataFrame:
    """Hash each vector to its ``own`` partition and replicate it per partition of the ``other`` side."""
    return (
        df.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)))
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1)))
        )
    )


def _to_padded_matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy()
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(column), max(lengths.max(), 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
