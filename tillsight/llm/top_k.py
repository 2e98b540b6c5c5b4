"""Exact top-k search by integer inner product, with the MaxScore method (Turtle and Flood, 1995).

Each dimension is a term, and a vector has a posting for every term with a non-zero weight. A term's
maximum and minimum weights bound its contribution to a query's score. Terms whose combined upper
bounds can't exceed the query's current k-th score are non-essential: only the posting lists of
essential terms are traversed, and non-essential terms are probed for a vector only while it can
still reach the top k.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillsight.llm.arrays import lengths_to_offsets
from tillsight.llm.tiles import (
    Vectors,
    filter_finite_vectors,
    merge_shard_results,
    search_in_tiles,
)

# A shard is searched in segments, updating the thresholds and essential terms after each one.
# These sizes keep the scores for one segment and query batch in the CPU cache.
_MAX_SEGMENT_ROWS = 2048
_QUERY_BATCH_SIZE = 128
_LONG = np.iinfo(np.int64)


def quantise(vectors: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, quantising each component ``x`` to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return filter_finite_vectors(vectors).withColumn("embedding", weights)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    shard_rows: int = 16_384,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``embedding``; other columns are ignored. Weights
    and scores may be negative or zero, and ties go to the smaller id. Self-matches (same id) are
    excluded. If there are fewer than ``k`` candidates, all are returned.

    Null ids, null vectors and vectors with a null weight are dropped. Rows are deduplicated by id,
    keeping the smallest vector, and shorter vectors are zero-padded. Scores are clamped to the
    range of a long.
    """
    if k < 1:
        raise ValueError("k must be positive")
    for df in (vectors, queries):
        if not isinstance(df.schema["embedding"].dataType.elementType, IntegralType):
            raise TypeError("Weights must be integers; see quantise")
    vectors = filter_finite_vectors(vectors)
    queries = filter_finite_vectors(queries)
    search = partial(search_shard, k=k)
    shard_results = search_in_tiles(
        vectors, queries, search, "BIGINT", shard_rows, block_rows
    )
    return merge_shard_results(shard_results, F.desc("score"), k)


class Postings:
    """The posting lists of a segment of vectors, one per term.

    Lists support random access by row. Traversal visits only the non-zero rows of a sparse list,
    and scans every row of a dense one, as in dense embeddings.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self.weights = np.ascontiguousarray(matrix.T)
        self._highest = matrix.max(axis=0)
        self._lowest = matrix.min(axis=0)
        self._rows = [np.flatnonzero(weights) for weights in self.weights]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return the score upper bound per query and term. A missing posting contributes zero."""
        return np.maximum(
            np.maximum(queries * self._highest, queries * self._lowest), 0
        )

    def traverse(self, queries: np.ndarray, essential: np.ndarray) -> np.ndarray:
        """Compute the partial score per query and row from the query's essential terms."""
        scores = np.zeros((len(queries), self.weights.shape[1]), self.weights.dtype)
        for term in np.flatnonzero(essential.any(axis=0)):
            query_idx = np.flatnonzero(essential[:, term])
            rows = self._rows[term]
            query_weights = queries[query_idx, term, None]
            if 8 * len(rows) > scores.shape[1]:
                scores[query_idx] += query_weights * self.weights[term]
            else:
                scores[np.ix_(query_idx, rows)] += (
                    query_weights * self.weights[term, rows]
                )
        return scores

    def above(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row and score of every pair above the query's threshold."""
        bounds = self.bounds(queries)
        terms = np.argsort(bounds, axis=1, kind="stable")
        # Column n holds the sum of a query's n smallest term upper bounds.
        cum_bounds = np.zeros((len(queries), terms.shape[1] + 1), bounds.dtype)
        cum_bounds[:, 1:] = np.cumsum(np.take_along_axis(bounds, terms, axis=1), axis=1)
        n_nonessential = (cum_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)
        essential = (np.argsort(terms, axis=1) >= n_nonessential[:, None]) & (
            queries != 0
        )

        partial_scores = self.traverse(queries, essential)
        cutoffs = thresholds[:, None] - cum_bounds
        initial_cutoffs = np.take_along_axis(cutoffs, n_nonessential[:, None], axis=1)
        query_idx, rows = np.nonzero(partial_scores > initial_cutoffs)
        # A candidate's cursor is the flat index of its next term in these per-query tables.
        width = cutoffs.shape[1]
        terms = np.insert(terms, 0, 0, axis=1)
        query_weights = np.take_along_axis(queries, terms, 1)
        list_starts = terms * self.weights.shape[1]
        cursors = query_idx * width + n_nonessential[query_idx]
        scores = partial_scores[query_idx, rows]
        is_end = np.arange(cutoffs.size) % width == 0
        results = []
        while True:
            done = is_end.take(cursors)
            results.append((cursors[done] // width, rows[done], scores[done]))
            if done.all():
                return tuple(np.concatenate(column) for column in zip(*results))
            probed_weights = self.weights.take(list_starts.take(cursors) + rows)
            scores = scores + query_weights.take(cursors) * probed_weights
            cursors = cursors - 1
            active = np.flatnonzero(~done & (scores > cutoffs.take(cursors)))
            cursors = cursors.take(active)
            rows = rows.take(active)
            scores = scores.take(active)


def search_shard(
    shard: Vectors, queries: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` matches in one shard, as query ids, vector ids and scores."""
    score_bound = _score_upper_bound(shard.matrix, queries.matrix)
    # Use the narrowest dtype that fits a score, a bound or their difference, or else Python ints.
    dtype = next(
        (
            t
            for t in (np.int16, np.int32, np.int64)
            if 2 * score_bound < np.iinfo(t).max
        ),
        object,
    )
    segments, start = [], 0
    while start < len(shard.ids):
        end = start + min(max(start, 4 * k), _MAX_SEGMENT_ROWS)
        segments.append(
            (shard.ids[start:end], Postings(shard.matrix[start:end].astype(dtype)))
        )
        start = end

    results = [(np.zeros(0, np.int64),) * 3]
    for batch_start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        query_ids = queries.ids[batch]
        query_weights = queries.matrix[batch].astype(dtype)
        thresholds = np.full(len(query_ids), -score_bound - 1, dtype)
        top_k = results[0]
        for ids, postings in segments:
            # Ids are sorted ascending, so a later vector that equals the k-th score loses the tie.
            query_idx, rows, scores = postings.above(query_weights, thresholds)
            if dtype is object:
                scores = scores.clip(_LONG.min, _LONG.max)
            not_self = ids[rows] != query_ids[query_idx]
            candidates = (
                query_idx[not_self],
                ids[rows[not_self]],
                scores[not_self].astype(np.int64),
            )
            top_k, ranks = _select_top_k(*map(np.append, top_k, candidates), k=k)
            thresholds[top_k[0][ranks == k]] = top_k[2][ranks == k]
        results.append((query_ids[top_k[0]], top_k[1], top_k[2]))
    return tuple(np.concatenate(column) for column in zip(*results))


def _score_upper_bound(vectors: np.ndarray, queries: np.ndarray) -> int:
    """Return an upper bound on the magnitude of any weight or sum of weight products."""
    max_weights = np.abs(vectors.astype(np.float64)).max(axis=0, initial=1)
    query_bounds = np.abs(queries.astype(np.float64)) @ max_weights
    return int(1.001 * max(query_bounds.max(initial=0), max_weights.max())) + 1


def _select_top_k(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Return the top ``k`` entries per query and their 1-based ranks."""
    order = np.lexsort((ids, ~scores, query_idx))
    ranks = (
        np.arange(1, len(order) + 1)
        - lengths_to_offsets(np.bincount(query_idx))[query_idx[order]]
    )
    order = order[ranks <= k]
    return (query_idx[order], ids[order], scores[order]), ranks[ranks <= k]
