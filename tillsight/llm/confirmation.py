"""Exact verification of candidate clusters on full shingle sets, in tasks of bounded size.

Nearly every cluster fits in one block and is compared in a single task. In a larger cluster, each
node's centre is the most central node it shares a bucket with. Large groups with the same centre are
hash-partitioned into blocks, and the centre is replicated to each block. Nodes that connect to the
centre form its core. A core is already connected, so even a very large group of near duplicates
needs no further internal comparisons.

The remaining comparisons run on pairs of blocks that share a bucket. Each task returns a spanning
forest of the edges it finds rather than every matching pair.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import Ragged
from tillsight.llm.components import local_connected_components
from tillsight.llm.shingles import find_similar_pairs
from tillsight.llm.workspace import Stage
from tillsight.operators.skew import find_hot_keys_from_counts, salted_join

BLOCK_SHINGLES = 1 << 17
# Added to each node's shingle count to bound the number of nodes per block.
_NODE_OVERHEAD = 256


def verify_candidates(
    candidates: DataFrame, threshold: Fraction, block_shingles: int, stage: Stage
) -> DataFrame:
    """Return staged edges (``node``, ``other``) connecting all similar nodes that share a bucket.

    ``candidates`` is a materialised table of ``node``, ``cluster``, ``company``, ``bands``,
    ``n_shingles`` and ``shingles``. Node and cluster ids must be non-negative.
    """
    large_clusters = stage(
        _count_required_blocks(candidates, "cluster", block_shingles).filter(
            "n_blocks > 1"
        )
    )
    small_cluster_nodes = salted_join(
        candidates, large_clusters, ["cluster"], "anti", row_count="size"
    )
    edges = stage(
        _compare_within_tasks(
            small_cluster_nodes.withColumn("task", F.col("cluster")), threshold
        )
    )
    if large_clusters.isEmpty():
        return edges

    nodes = stage(
        salted_join(candidates, large_clusters, ["cluster"], "semi", row_count="size")
    )
    shingles = nodes.select("node", "shingles")
    centre_blocks = stage(
        _assign_blocks(_with_centres(nodes), "centre", block_shingles).filter(
            "n_blocks > 1"
        )
    )
    centre_edges = stage(
        _compare_within_tasks(
            _build_centre_tasks(centre_blocks).join(shingles, "node"), threshold
        )
    )
    node_blocks = stage(
        _assign_blocks(
            _with_comparison_groups(nodes, centre_blocks, centre_edges),
            "side",
            block_shingles,
        )
    )
    block_pair_edges = stage(
        _compare_within_tasks(
            _build_block_pair_tasks(node_blocks, stage).join(shingles, "node"),
            threshold,
        )
    )
    return edges.union(centre_edges).union(block_pair_edges)


def _count_required_blocks(
    nodes: DataFrame, group_col: str, block_shingles: int
) -> DataFrame:
    required_blocks = F.ceil(
        F.sum(F.col("n_shingles") + _NODE_OVERHEAD) / block_shingles
    )
    size = F.count("*")
    return nodes.groupBy(group_col).agg(
        size.alias("size"), F.least(required_blocks, size).alias("n_blocks")
    )


def _assign_blocks(nodes: DataFrame, group_col: str, block_shingles: int) -> DataFrame:
    """Hash each node to a ``block`` among the ``n_blocks`` its group requires."""
    block_counts = _count_required_blocks(nodes, group_col, block_shingles)
    joined = salted_join(nodes, block_counts, [group_col], row_count="size")
    return joined.withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")))


def _with_centres(nodes: DataFrame) -> DataFrame:
    """Assign each node a ``centre``: the node in its buckets with the highest ``company`` score."""
    members = nodes.select(
        "node", "n_shingles", "company", F.explode("bands").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("best"), F.count("*").alias("size")
    )
    return (
        salted_join(members, buckets, ["bucket"], row_count="size")
        .groupBy("node", "n_shingles")
        .agg(F.max("best")["node"].alias("centre"))
    )


def _build_centre_tasks(centre_blocks: DataFrame) -> DataFrame:
    """Build one ``task`` per block of a centre's nodes, replicating the centre to each."""
    node_and_centre = F.explode(F.array("node", "centre")).alias("node")
    tasks = centre_blocks.select(
        F.struct("centre", "block").alias("task"), node_and_centre
    )
    return tasks.distinct().withColumn(
        "is_centre", F.col("node") == F.col("task.centre")
    )


def _with_comparison_groups(
    nodes: DataFrame, centre_blocks: DataFrame, edges: DataFrame
) -> DataFrame:
    """Set ``side`` to the centre for core nodes, and to a negative per-cluster id otherwise."""
    cores = centre_blocks.join(
        edges.withColumnRenamed("other", "centre"), ["node", "centre"], "semi"
    )
    cores = cores.union(centre_blocks.filter("node = centre")).select("node", "centre")
    group_id = F.coalesce("centre", -1 - F.col("cluster")).alias("side")
    return nodes.join(cores, "node", "left").select(
        "node", "n_shingles", "bands", group_id
    )


def _build_block_pair_tasks(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Assign each ``node`` to every ``task`` pairing its block with one it shares a bucket with.

    Blocks of the same core are not paired. Each bucket's blocks are encoded as 64-bit bitmaps, so
    a bucket spanning many blocks still produces few rows. One pass over the bands computes the
    bucket aggregates, and a second joins them back to the nodes.
    """
    members = nodes.select("node", "side", "block", F.explode("bands").alias("bucket"))
    join_keys = ["bucket", "side"]
    bitmap_words = stage(
        members.groupBy(*join_keys, F.shiftright("block", 6).alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, int(block & 63)))").alias("bits"),
            F.count("*").alias("size"),
        )
    )
    bitmaps = bitmap_words.select(
        "bucket", F.col("side").alias("other_side"), "word", "bits"
    )
    key_counts = bitmap_words.groupBy(join_keys).agg(F.sum("size").alias("size"))
    candidate_bitmaps = key_counts.join(bitmaps, "bucket").filter(
        "side != other_side OR (side < 0 AND size > 1)"
    )
    node_bitmaps = (
        salted_join(
            members,
            candidate_bitmaps,
            join_keys,
            hot=find_hot_keys_from_counts(key_counts, join_keys, "size"),
        )
        .groupBy("node", "side", "block", "other_side", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.bit_get("bits", bit) == 1
    )
    own_block = F.array("side", "block")
    other_block = F.array("other_side", 64 * F.col("word") + F.col("bit"))
    task = F.concat(F.least(own_block, other_block), F.greatest(own_block, other_block))
    return node_bitmaps.withColumn("bit", F.explode(set_bits)).select(
        "node", task.alias("task")
    )


def _compare_within_tasks(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Per ``task``, link nodes to their component root ``other``: the centre or lowest node id."""

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_centre", "descending"), ("node", "ascending")])
        sets = Ragged.from_arrow(table["shingles"].combine_chunks(), np.uint64)
        labels = local_connected_components(
            len(sets), *find_similar_pairs(sets, threshold)
        )
        node_ids = table["node"].to_numpy()
        is_child = labels != np.arange(len(sets))
        return pa.table(
            {"node": node_ids[is_child], "other": node_ids[labels[is_child]]}
        )

    is_centre = F.col("is_centre") if "is_centre" in nodes.columns else F.lit(False)
    tasks = nodes.select(
        "task", "node", "shingles", is_centre.alias("is_centre")
    ).groupBy("task")
    return tasks.applyInArrow(build_spanning_forest, "node BIGINT, other BIGINT")
