"""Connected components for graphs of any size, using randomised contraction.

Each round merges every node into the neighbour (or itself) with the lowest random priority, which
shrinks any graph by a constant factor on average (Bögeholz, Brand and Todor, 2020). Once at most
``max_local_links`` edges remain, they are resolved in a single task.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import prepare_executors
from tillsight.llm.workspace import Stage
from tillsight.operators.skew import salted_join

# One million edges take 16 MB.
MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, stage: Stage, max_local_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return the ``component`` of every ``node``, identified by the id of one of its members.

    ``edges`` must be materialised and have the long columns ``node`` and ``other``.
    """
    prepare_executors(edges.sparkSession)
    edges = edges.select("node", "other")
    round_groups = []
    for seed in count():
        if edges.count() <= max_local_links:
            break
        round_groups.append(stage(_group_neighbours(edges, seed)))
        edges = stage(_contract_edges(edges, round_groups[-1]))

    labels = stage(
        edges.coalesce(1).mapInArrow(
            _resolve_components_locally, "node BIGINT, component BIGINT"
        )
    )
    for groups in reversed(round_groups):
        group_labels = labels.withColumnRenamed("node", "group")
        joined = salted_join(groups, group_labels, ["group"], "left")
        labels = stage(
            joined.select("node", F.coalesce("component", "group").alias("component"))
        )
    return labels


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each zero-indexed node with the smallest node index in its component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _group_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its contraction ``group`` and its ``degree``."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    candidates = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("priority"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    )
    return symmetric_edges.groupBy("node").agg(
        F.min(F.least(*candidates))["name"].alias("group"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each endpoint with its group, dropping self-loops and duplicate edges."""
    for _ in ("node", "other"):
        joined = salted_join(edges, groups, ["node"], row_count="degree")
        edges = joined.select(
            F.col("other").alias("node"), F.col("group").alias("other")
        )
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter("node != other").select(*endpoints).distinct()


def _resolve_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["node"], batch["other"]]) for batch in batches]
    if edges:
        nodes, indices = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        labels = local_connected_components(len(nodes), indices[::2], indices[1::2])
        yield pa.record_batch([nodes, nodes[labels]], names=["node", "component"])
