"""Test for task skew when a third of the corpus is exact duplicates, near duplicates or one row."""

import pytest

from tests import event_log
from tests.llm.texts import make_documents_df, generate_text
from tillsight.llm import queries
from tillsight.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tillsight.operators.skew import HOT_KEY_ROWS_SETTING

HOT_GROUP_SIZE = 2_000


def in_small_blocks(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(block_shingles=20_000))


def in_small_shards(spark, data_dir):
    return queries.document_shards(spark, data_dir, max_bytes=100_000)


@pytest.fixture(scope="module")
def spark(start_session, tmp_path_factory):
    start_session().stop()
    session = start_session(
        event_log.event_log_config(tmp_path_factory.mktemp("events"))
    )
    yield session
    session.stop()


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    def make_text(n):
        # The two near-duplicate groups are similar enough to share LSH buckets, but not to merge.
        near_duplicate = (
            f"{generate_text('template', 50)} {generate_text(('group', n % 2), 10)} {n}"
        )
        return [generate_text("copy", 60), near_duplicate, generate_text(n, 60)][n % 3]

    data_dir = tmp_path_factory.mktemp("skewed")
    docs = make_documents_df(
        spark, ((n, make_text(n)) for n in range(3 * HOT_GROUP_SIZE))
    ).select("doc_id", "text")
    docs.repartition(16).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def repeated_dir(spark, tmp_path_factory):
    """Write a corpus where a third of the rows share one id and an earlier document's text."""
    duplicate_text = generate_text("copy", 60)
    rows = [
        (n, generate_text(n, 60)) if n % 3 else (3, duplicate_text)
        for n in range(3 * HOT_GROUP_SIZE)
    ]
    data_dir = tmp_path_factory.mktemp("repeated")
    docs = make_documents_df(spark, [(0, duplicate_text), *rows]).select(
        "doc_id", "text"
    )
    docs.repartition(16).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["skewed_dir", "repeated_dir"])
@pytest.mark.parametrize(
    "query",
    [
        in_small_blocks,
        in_small_shards,
        queries.deduplicated_passages,
        queries.bpe_round_trip,
        queries.document_token_counts,
        queries.packed_pieces,
    ],
)
def test_hot_groups_do_not_cause_shuffle_skew(
    spark, request, as_on_a_cluster, configure, query, corpus
):
    data_dir = request.getfixturevalue(corpus)
    configure(
        {
            HOT_KEY_ROWS_SETTING: 500,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.files.minPartitionNum": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    metrics = event_log.measure_query(spark, lambda: query(spark, data_dir))
    large_stages = [
        task_rows for task_rows in metrics.stages if sum(task_rows) >= HOT_GROUP_SIZE
    ]
    assert max(max(task_rows) / sum(task_rows) for task_rows in large_stages) < 0.3
    # An all-pairs join of the near duplicates would produce two million rows.
    assert metrics.rows_shuffled < 150 * 3 * HOT_GROUP_SIZE
