"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.comparing import table_to_rows, run_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_intact,
    make_documents_df,
    replace_words,
    generate_text,
    make_ragged,
    table,
)
from tillsight.llm import queries
from tillsight.llm.components import connected_components
from tillsight.llm.confirmation import _build_block_pair_tasks
from tillsight.llm.expected_results import NEAR_DUPLICATE_GROUPS_SQL
from tillsight.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillsight.llm.shingles import band_keys, min_max_signatures, shingle_sets
from tillsight.llm.workspace import workspace


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(texts: list, shingle_size: int, threshold: str) -> list[tuple]:
    doc_shingles = [shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if a & b and Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    component_ids = reference_components(range(len(texts)), edges)
    return [
        (i, len(doc_shingles[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.mark.parametrize(
    "block_shingles", [1 << 17, 800], ids=["one block", "many blocks"]
)
def test_groups_match_brute_force(spark, as_on_a_cluster, block_shingles):
    base_text = generate_text("base", 150)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        *(replace_words(base_text, n % 9, n) for n in range(150)),
        *(
            replace_words(replace_words(base_text, 8, n), 1, -n)
            for n in range(8, 150, 9)
        ),
        *(make_numbered_words(5 * step, 5 * step + 100) for step in range(25)),
        *(generate_text(n, 40) for n in range(20)),
        *(make_numbered_words(0, 102, "at"), make_numbered_words(0, 87, "at")),
        *(make_numbered_words(0, 102, "below"), make_numbered_words(0, 86, "below")),
        *(long_text, replace_words(long_text, 50, 0).upper().lower()),
    ]
    random.Random(0).shuffle(texts)
    config = SimilarityConfig(3, 0.85, block_shingles=block_shingles)
    result = group_near_duplicates(make_documents_df(spark, enumerate(texts)), config)
    assert sorted(table_to_rows(result.toArrow())) == brute_force_groups(
        texts, 3, "0.85"
    )


def test_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 200) for seed in "abcd")
    expected = [
        (1, a),
        (2, b),
        (None, c),
        (3, d),
        (4, None),
        (5, None),
        (6, ""),
        (None, None),
    ]
    duplicates = [
        (1, a),
        (2, replace_words(a, 2, 0)),
        (None, b),
        (None, c),
        (7, replace_words(d, 1, 0)),
        (6, ""),
    ]
    result = drop_near_duplicates(
        make_documents_df(spark, expected + duplicates)
    ).toArrow()
    assert Counter(table_to_rows(result.select(["doc_id", "text"]))) == Counter(
        expected
    )
    assert_extra_columns_intact(result)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_groups(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, NEAR_DUPLICATE_GROUPS_SQL)
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert sorted(table_to_rows(result)) == sorted(table_to_rows(expected))


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_hashing_preserves_intersection_sizes(size):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\0 a",
        "abcdefgh12345678 12345678abcdefgh",
        "É é A a",
        "a b a b a b a",
    ]
    hashed_shingles = [
        set(row.tolist()) for row in shingle_sets(make_ragged(texts), size)
    ]
    raw_shingles = [shingles(text, size) for text in texts]
    expected_sizes = [len(a & b) for a in raw_shingles for b in raw_shingles]
    assert [
        len(a & b) for a in hashed_shingles for b in hashed_shingles
    ] == expected_sizes


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    texts = [
        make_numbered_words(start, start + 5, f"{n}-")
        for n in range(4000)
        for start in (0, 2)
    ]
    signatures = min_max_signatures(
        shingle_sets(make_ragged(texts), 1), n_permutations=32
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = 3 / 7
    assert estimates.mean() == pytest.approx(jaccard, abs=0.004)
    assert estimates.var() < 0.92 * jaccard * (1 - jaccard) / 64


def test_lsh_band_collision_rate_matches_theory():
    texts = [
        make_numbered_words(start, start + 90, f"{n}-")
        for n in range(1000)
        for start in (0, 10)
    ]
    keys = band_keys(shingle_sets(make_ragged(texts), 1), n_bands=46, band_size=6)
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    assert (
        collisions.mean() == pytest.approx(46 * 0.8**6, rel=0.03)
        and collisions.min() > 0
    )


def test_contracts_graph_exceeding_local_edge_limit(spark, as_on_a_cluster):
    chain = [(n, n + 1) for n in range(120)]
    star = [(500, 501 + n) for n in range(200)]
    edges = [*chain, *star, *((n, -n) for n in range(1000, 1050)), (2000, 2000), (0, 1)]
    with workspace(spark, "test") as checkpoint:
        edges_df = checkpoint(table(spark, edges, node=pa.int64(), other=pa.int64()))
        labels = dict(
            connected_components(edges_df, checkpoint, max_local_links=30).collect()
        )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_block_pairing_scans_bands_twice(spark, as_on_a_cluster):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_nodes(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    nodes = spark.range(200).selectExpr(
        "id AS node", "id % 2 AS side", "id % 3 AS block", "array(-1L, id) AS bands"
    )
    with workspace(spark, "test") as checkpoint:
        tasks = _build_block_pair_tasks(
            nodes.mapInArrow(count_nodes, nodes.schema), checkpoint
        ).collect()
    assert Counter(row.node for row in tasks) == dict.fromkeys(range(200), 3)
    assert rows_scanned.value == 2 * 200
