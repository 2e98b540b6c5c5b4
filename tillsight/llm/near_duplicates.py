"""Near-duplicate document detection using min-max hashing and exact verification.

1. Documents with identical shingle sets collapse into one node, so duplicates add no further cost.
2. Nodes with a matching signature band share an LSH bucket. Each node is linked only to the
   bucket's lowest node id, and these edges partition the nodes into candidate clusters.
3. Edges within a cluster are verified on the full sets (:mod:`tillsight.llm.confirmation`).
4. The connected components of the verified edges are the near-duplicate groups.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import Ragged
from tillsight.llm.batches import map_slices
from tillsight.llm.components import connected_components
from tillsight.llm.confirmation import BLOCK_SHINGLES, verify_candidates
from tillsight.llm.documents import (
    DOC_KEY,
    with_doc_key,
    select_keyed_texts,
    split_by_bloom_filter,
    with_text,
)
from tillsight.llm.shingles import band_keys, required_band_count, shingle_sets
from tillsight.llm.workspace import Stage, workspace
from tillsight.operators.skew import salted_join
from tillsight.sources.storage import materialise

_SIGNATURE_SCHEMA = """
    doc BIGINT, version BIGINT, doc_id BIGINT,
    n_shingles BIGINT, set_digest BINARY, bands ARRAY<BIGINT>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents match if their shingles of ``shingle_words`` words have a Jaccard similarity of at
    least ``threshold``. Each band has ``band_size`` entries, and the band count is chosen to give a
    false negative rate of ``miss_rate`` at the threshold; the rate is far lower for more similar
    pairs. Each task compares blocks of about ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 6
    miss_rate: float = 1e-6
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("The threshold and the miss rate must lie between 0 and 1")
        if min(self.shingle_words, self.band_size, self.block_shingles) < 1:
            raise ValueError("Shingles, bands and blocks can't be empty")


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    when that is the document's own id. Full texts are compared and other columns are ignored. Null
    or empty texts have no shingles and match nothing. Duplicate rows get the same result, and
    different texts with the same id are evaluated independently. Null ids sort last.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate group, preserving all columns.

    Documents with no words are deduplicated only on exact id and text.
    """
    groups = _assign_groups(docs, similarity)
    is_representative = (F.col("doc") == F.col("leader.doc")) & (
        F.col("version") == F.col("leader.version")
    )
    keys_to_drop = groups.filter(~is_representative).select(DOC_KEY)
    duplicate_keys = groups.groupBy(DOC_KEY).count().filter("count > 1").select(DOC_KEY)
    candidates, unaffected = split_by_bloom_filter(
        with_doc_key(docs), keys_to_drop.union(duplicate_keys)
    )
    return (
        candidates.dropDuplicates(DOC_KEY)
        .join(keys_to_drop, DOC_KEY, "anti")
        .union(unaffected)
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles`` and group representative (``leader``)."""
    texts = select_keyed_texts(docs)
    doc_ref = F.struct(*DOC_KEY, "doc_id")
    with workspace(docs.sparkSession, "near-duplicates") as stage:
        signatures = stage(
            map_slices(
                texts,
                partial(_compute_signatures, similarity=similarity),
                _SIGNATURE_SCHEMA,
            )
        )
        distinct_sets = (
            signatures.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(
                F.count("*").alias("copies"),
                F.min(doc_ref).alias("first"),
                F.first("bands").alias("bands"),
            )
        )
        nodes = stage(distinct_sets.withColumn("node", F.monotonically_increasing_id()))
        candidates = stage(
            _with_shingles(stage(_find_candidates(nodes, stage)), docs, similarity)
        )
        threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)
        edges = verify_candidates(
            candidates, threshold, similarity.block_shingles, stage
        )
        representatives = stage(
            _select_representatives(nodes, connected_components(edges, stage), stage)
        )

        joined = salted_join(
            signatures, representatives, ["set_digest"], "left", row_count="copies"
        )
        representative = F.coalesce("leader", doc_ref).alias("leader")
        return materialise(
            joined.select(*DOC_KEY, "doc_id", "n_shingles", representative),
            "near-duplicates",
        )


def _compute_signatures(batch: pa.RecordBatch, similarity: SimilarityConfig) -> list:
    sets = shingle_sets(Ragged.from_arrow(batch["text"]), similarity.shingle_words)
    n_bands = required_band_count(
        similarity.threshold, similarity.band_size, similarity.miss_rate
    )
    keys = band_keys(sets, n_bands, similarity.band_size)
    bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1) * n_bands, keys.ravel())
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return [
        batch["doc"],
        batch["version"],
        batch["doc_id"],
        sets.lengths,
        digests,
        bands,
    ]


def _find_candidates(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their ``cluster`` and a document key.

    ``company`` is a centrality score: the sum of a node's bucket sizes, highest at a cluster centre.
    """
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("other"), F.count("*").alias("size")
    )
    collisions = salted_join(
        members, stage(buckets.filter("size > 1")), ["bucket"], row_count="size"
    )
    candidate_edges = stage(
        collisions.groupBy("node", "other").agg(F.sum("size").alias("company"))
    )
    clusters = connected_components(candidate_edges, stage).withColumnRenamed(
        "component", "cluster"
    )
    centrality = candidate_edges.groupBy("node").agg(F.sum("company").alias("company"))
    return nodes.select("node", "first.doc", "first.version", "bands").join(
        clusters.join(centrality, "node"), "node"
    )


def _with_shingles(
    candidates: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingles for candidates, since storing all sets would exceed the corpus size."""
    passthrough_cols = ["node", "cluster", "company", "bands"]

    def compute_shingles(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(Ragged.from_arrow(batch["text"]), similarity.shingle_words)
        return [*batch.select(passthrough_cols).columns, sets.lengths, sets.to_arrow()]

    schema = (
        candidates.select(passthrough_cols)
        .schema.add("n_shingles", "long")
        .add("shingles", "binary")
    )
    return map_slices(with_text(candidates, docs), compute_shingles, schema)


def _select_representatives(
    nodes: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Select the representative (``leader``) of each shingle set with exact or near duplicates."""
    labelled = nodes.drop("bands").join(components, "node", "left")
    duplicate_nodes = stage(
        labelled.filter("copies > 1 OR component IS NOT NULL").select(
            "set_digest",
            "copies",
            "first",
            F.coalesce("component", "node").alias("component"),
        )
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("size")
    )
    joined = salted_join(
        duplicate_nodes, representatives, ["component"], row_count="size"
    )
    return joined.select("set_digest", "copies", "leader")
