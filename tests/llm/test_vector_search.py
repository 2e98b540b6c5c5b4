"""Test nearest-neighbour and top-k inner product search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import table_to_rows, run_sql
from tests.llm.texts import table
from tillsight.llm import queries
from tillsight.llm.expected_results import HIGHEST_INNER_PRODUCTS_SQL
from tillsight.llm.neighbours import CollisionIndex, nearest_neighbours
from tillsight.llm.tiles import Vectors
from tillsight.llm.top_k import Postings, quantise, search_shard, top_inner_products

INVALID_VECTORS = [
    (90, None),
    (91, [None, 1]),
    (92, [math.nan, 1]),
    (93, [1, -math.inf]),
    (None, [1, 1]),
]


def make_embeddings_df(spark, rows):
    vectors_df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    clashing_names = "tile task own other is_query query_id rank score".split()
    return vectors_df.withColumns(dict.fromkeys(clashing_names, F.lit("extra")))


def brute_force_top_k(
    vectors: dict, query_ids, k: int, score_fn, sign: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scored = [
            (sign * score_fn(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        results += [
            (query_id, rank, i, sign * s)
            for rank, (s, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def inner_product(a, b) -> int:
    return sum(int(x) * int(y) for x, y in zip(a, b))


def assert_recall(actual: list[tuple], vectors: dict, query_ids) -> None:
    expected = brute_force_top_k(vectors, query_ids, 10, math.dist, 1)
    assert [row[:2] for row in sorted(actual)] == [row[:2] for row in expected]
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        s == pytest.approx(math.dist(vectors[q], vectors[i]), 1e-14)
        for q, _, i, s in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_neighbour_recall_across_distance_scales(spark):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=32) + rng.normal(0, scale, (600, 32))
        for scale in (1e-3, 1, 1e3)
    ]
    vectors = dict(enumerate(np.concatenate(clusters).astype(np.float32).tolist()))
    vectors_df = make_embeddings_df(spark, vectors.items())
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), shard_rows=1000, block_rows=20
    )
    assert_recall(table_to_rows(result_df.toArrow()), vectors, range(0, 1800, 50))


def test_neighbour_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vectors = dict(table_to_rows(embeddings))
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_recall(
        table_to_rows(result_df.toArrow()),
        vectors,
        [i for i in vectors if i % 100 == 0],
    )


def test_only_frequently_colliding_vectors_are_candidates():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100, 64)).repeat(40, axis=0) + rng.normal(
        0, 0.3, (4000, 64)
    )
    candidates, _ = CollisionIndex(matrix, 128, 0.98, 0).candidates(
        matrix[0], 10, np.arange(4000) == 0
    )
    assert 10 <= len(candidates) and candidates.max() < 40


def test_nearest_neighbours_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [3, 4]),
        (0, [3, 4]),
        (1, [3]),
        (2, [9, 9]),
        (2, [3, 5]),
        (3, [3, 3]),
    ]
    vectors_df = make_embeddings_df(
        spark, [*valid_rows, *INVALID_VECTORS, (4, [0, 0]), (5, [])]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2, 3)"), shard_rows=1
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 4.0),
    ]


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    vectors_df = make_embeddings_df(
        spark, [(n, [0.5, 0.25] if n % 3 else [-n, 1]) for n in range(300)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), k=3, shard_rows=100
    )
    assert sorted(neighbours_df.collect()) == [
        (2, 1, 1, 0.0),
        (2, 2, 4, 0.0),
        (2, 3, 5, 0.0),
    ]
    quantised_df = quantise(vectors_df, 4)
    top_k_df = top_inner_products(
        quantised_df, quantised_df.filter("vec_id = 2"), k=3, shard_rows=100
    )
    assert sorted(top_k_df.collect()) == [(2, 1, 1, 5), (2, 2, 4, 5), (2, 3, 5, 5)]


def test_empty_input_returns_no_rows(spark):
    non_empty_df = make_embeddings_df(spark, [(1, [1, 2])])
    empty_df = make_embeddings_df(spark, [])
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (non_empty_df, empty_df),
        (empty_df, non_empty_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df).collect() == []
        assert (
            top_inner_products(
                quantise(vectors_df, 1), quantise(queries_df, 1)
            ).collect()
            == []
        )


@pytest.mark.parametrize(
    "low, high, density",
    [
        (-30, 30, 1),
        (0, 9, 0.05),
        (-1, 2, 0.3),
        (-9, 0, 1),
        (-(10**8), 10**8, 1),
        (0, 1, 1),
    ],
)
def test_pruning_preserves_exact_top_k(low, high, density):
    rng = np.random.default_rng(0)
    matrix = rng.integers(low, high, (700, 24)) * (rng.random((700, 24)) < density)
    ids = np.arange(700)
    actual = search_shard(Vectors(ids, matrix), Vectors(ids[::50], matrix[::50]), k=5)
    expected = brute_force_top_k(
        dict(enumerate(matrix.tolist())), range(0, 700, 50), 5, inner_product, -1
    )
    assert list(zip(*actual)) == [
        (query_id, i, score) for query_id, _, i, score in expected
    ]


def test_non_essential_terms_are_probed_but_not_traversed(monkeypatch):
    postings = Postings(np.array([[9, 1, 0], [0, 2, 2], [8, 0, 1], [1, 1, 1]]))
    traversed = []
    traverse = postings.traverse
    monkeypatch.setattr(
        postings,
        "traverse",
        lambda q, mask: traversed.append(mask) or traverse(q, mask),
    )
    _, rows, scores = postings.above(np.array([[1, 1, 1]]), thresholds=np.array([9]))
    assert traversed[0].tolist() == [[True, False, False]]
    assert (rows.tolist(), scores.tolist()) == ([0], [10])


def test_top_inner_products_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.9, -0.1]),
        (1, [0, 0]),
        (2, [-3]),
        (2, [-3]),
        (3, []),
        (4, [1e30, -1e30]),
    ]
    quantised_df = quantise(make_embeddings_df(spark, valid_rows + INVALID_VECTORS), 1)
    result_df = top_inner_products(
        quantised_df, quantised_df.filter("vec_id = 0 OR vec_id > 4"), shard_rows=2
    )
    expected = [(0, 1, 4, 2**63 - 1), (0, 2, 1, 0), (0, 3, 3, 0), (0, 4, 2, -3)]
    assert sorted(result_df.collect()) == expected


def test_top_inner_products_match_sql_on_sample_embeddings(spark, sample_dir):
    expected = run_sql(sample_dir, HIGHEST_INNER_PRODUCTS_SQL)
    quantised_df = quantise(
        queries.read_corpus_table(spark, sample_dir, "embeddings"), 64
    )
    tiled_df = top_inner_products(
        quantised_df,
        quantised_df.filter("vec_id % 20 = 0"),
        shard_rows=150,
        block_rows=10,
    )
    for result in (
        queries.highest_inner_products(spark, sample_dir).toArrow(),
        tiled_df.toArrow(),
    ):
        assert result.schema.types == expected.schema.types
        assert sorted(table_to_rows(result)) == sorted(table_to_rows(expected))
