"""Approximate nearest neighbour search using query-aware LSH with collision counting.

The index projects every vector onto many random lines and stores each projection as a sorted
array (Huang, Feng, Zhang, Fang and Ng, 2015). A vector collides with a query on a line if it falls
within a window centred on the query's projection. Widening the windows is equivalent to rehashing
with larger buckets. Exact distances are computed only for vectors with enough collisions.
"""

import math
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tiles import (
    Vectors,
    filter_finite_vectors,
    merge_shard_results,
    search_in_tiles,
)

# Collision probability for a vector one radius away, given a window of one radius on each side.
_COLLISION_RATE = 2 * NormalDist().cdf(1) - 1
_RADIUS_GROWTH = 1.25


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    n_lines: int = 128,
    recall: float = 0.98,
    shard_rows: int = 8192,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    double-precision Euclidean distance, with ties broken by the smaller id. Each true neighbour is
    found with a probability of about ``recall`` or more; raising ``n_lines`` prunes more candidates.

    Every vector is indexed, but a query never matches its own id. If there are fewer than ``k``
    candidates, all are returned. Null ids are skipped, as are vectors that are null, all zero or
    contain a null or non-finite value. Rows are deduplicated by id, keeping the smallest vector,
    and shorter vectors are zero-padded.
    """
    if k < 1 or n_lines < 1 or not 0 < recall < 1:
        raise ValueError("k and n_lines must be positive, and recall between 0 and 1")
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    vectors, queries = (
        filter_finite_vectors(df).filter(is_nonzero) for df in (vectors, queries)
    )
    search = partial(_search_shard, k=k, n_lines=n_lines, recall=recall, seed=seed)
    shard_results = search_in_tiles(
        vectors, queries, search, "DOUBLE", shard_rows, block_rows
    )
    return merge_shard_results(shard_results, F.asc("score"), k)


def collision_threshold(n_lines: int, recall: float) -> int:
    """Return the collision count a vector within the radius reaches with probability ``recall``."""
    mean = n_lines * _COLLISION_RATE
    distribution = NormalDist(mean, math.sqrt(mean * (1 - _COLLISION_RATE)))
    return min(max(math.floor(distribution.inv_cdf(1 - recall)), 1), n_lines)


class CollisionIndex:
    """An index of the sorted random projections of one shard's vectors."""

    def __init__(
        self, matrix: np.ndarray, n_lines: int, recall: float, seed: int
    ) -> None:
        self._matrix = matrix.astype(np.float64)
        self._threshold = collision_threshold(n_lines, recall)
        self._lines = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], n_lines)
        )
        projections = self._lines.T @ self._matrix.T
        order = np.argsort(projections, axis=1)
        self._rows = order.astype(np.min_scalar_type(len(matrix))).ravel()
        self._keys = _projection_keys(
            np.take_along_axis(projections, order, axis=1)
        ).ravel()

    def candidates(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the radius until it covers ``k`` rows; return all verified rows and distances."""
        centres = query.astype(np.float64) @ self._lines
        low = high = self._positions(centres, "left")
        collisions = np.zeros(len(self._matrix), np.int64)
        unverified = ~excluded
        rows = np.zeros(0, np.int64)
        distances = np.zeros(0)
        radius = self._first_radius(centres, low)
        while unverified.any():
            new_low = self._positions(centres - radius, "left")
            new_high = self._positions(centres + radius, "right")
            new_ranges = zip(
                np.append(new_low, high).tolist(), np.append(low, new_high).tolist()
            )
            colliding_rows = np.concatenate(
                [self._rows[start:end] for start, end in new_ranges]
            )
            collisions += np.bincount(colliding_rows, minlength=len(collisions))
            low, high = new_low, new_high

            # Values near the maximum double can overflow the radius; if so, verify every row.
            is_candidate = (collisions >= self._threshold) | (not math.isfinite(radius))
            new_candidates = np.flatnonzero(unverified & is_candidate)
            unverified[new_candidates] = False
            rows = np.append(rows, new_candidates)
            distances = np.append(
                distances, np.linalg.norm(self._matrix[new_candidates] - query, axis=1)
            )
            kth_distance = (
                np.partition(distances, k - 1)[k - 1]
                if len(distances) >= k
                else math.inf
            )
            if kth_distance <= radius:
                break
            # Collisions grow no faster than the radius, so skip radii that can't yield k candidates.
            kth_collision_count = np.sort(collisions[~excluded])[-k:][0]
            radius = min(
                radius
                * max(_RADIUS_GROWTH, self._threshold / max(kth_collision_count, 1)),
                kth_distance,
            )
        return rows, distances

    def _positions(self, values: np.ndarray, side: str) -> np.ndarray:
        return np.searchsorted(
            self._keys, _projection_keys(values[:, None]).ravel(), side
        )

    def _first_radius(self, centres: np.ndarray, positions: np.ndarray) -> float:
        """Return the median gap to neighbouring projections, clamped well above rounding error."""
        gaps = np.abs(self._keys.take(positions + 1, mode="clip").imag - centres)
        return max(
            np.median(gaps), 1e-9 * np.abs(centres).max(), np.finfo(np.float64).tiny
        )


def _projection_keys(values: np.ndarray) -> np.ndarray:
    """Encode (line index, value) pairs as complex numbers so all lines can be searched at once."""
    keys = np.empty(values.shape, np.complex128)
    keys.real, keys.imag = np.arange(len(values))[:, None], values
    return keys


def _search_shard(
    shard: Vectors, queries: Vectors, k: int, n_lines: int, recall: float, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    results = [(queries.ids[:0], shard.ids[:0], np.zeros(0))]
    if len(shard.ids) and len(queries.ids):
        index = CollisionIndex(shard.matrix, n_lines, recall, seed)
        for query_id, query in zip(*queries):
            rows, distances = index.candidates(query, k, excluded=shard.ids == query_id)
            top_k = np.lexsort((rows, distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    shard.ids[rows[top_k]],
                    distances[top_k],
                )
            )
    return tuple(np.concatenate(column) for column in zip(*results))
