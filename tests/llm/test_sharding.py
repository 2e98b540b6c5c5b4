"""Test sharding against a reference that splits oversized buckets one hash bit at a time."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparing import table_to_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_intact,
    make_documents_df,
    generate_text,
)
from tillsight.llm import queries, sharding
from tillsight.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_directory,
    write_shards,
)


def split(
    hash_sizes: list[tuple[int, int]], max_bytes: int, shard_id: int = 1
) -> dict[int, int]:
    """Map each hash to its shard ID, given (hash, size in bytes) pairs."""
    if (
        sum(size for _, size in hash_sizes) <= max_bytes
        or len({h for h, _ in hash_sizes}) == 1
    ):
        return {h: shard_id for h, _ in hash_sizes}
    buckets = [], []
    for pair in hash_sizes:
        buckets[pair[0] >> (HASH_BITS - shard_id.bit_length()) & 1].append(pair)
    return split(buckets[0], max_bytes, 2 * shard_id) | split(
        buckets[1], max_bytes, 2 * shard_id + 1
    )


@pytest.mark.parametrize(
    "limit, broadcast", [(10**9, True), (20_000, True), (300, False)]
)
def test_only_oversized_buckets_are_split(
    spark, as_on_a_cluster, monkeypatch, limit, broadcast
):
    if not broadcast:
        monkeypatch.setattr(sharding, "_MAX_BROADCAST_ENTRIES", 0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("very long", 9_000),
        *(generate_text(n % 400, 30) for n in range(600)),
    ]
    duplicate_rows = [(7, "x" * 200), (None, "no id"), (None, None)] * 3
    docs_df = make_documents_df(spark, [*enumerate(texts), *duplicate_rows])
    directory_df = build_directory(docs_df, limit)
    assigned_df = assign_shards(
        docs_df.withColumn("shard_id", F.lit("stale")), directory_df
    )
    rows = assigned_df[
        sharding.document_hash(), sharding.document_bytes(), "shard_id"
    ].collect()

    assert len(rows) == docs_df.count()
    assert {h: shard_id for h, _, shard_id in rows} == split(
        [row[:2] for row in rows], limit
    )
    for shard in directory_df.collect():
        shard_rows = [row for row in rows if row.shard_id == shard.shard_id]
        assert (shard.n_documents, shard.n_bytes) == (
            len(shard_rows),
            sum(row[1] for row in shard_rows),
        )
        assert shard.oversized == (shard.n_bytes > limit)
        assert not shard.oversized or len({row[0] for row in shard_rows}) == 1


def test_adding_documents_only_splits_existing_shards(spark):
    small_df, large_df = (
        make_documents_df(spark, ((n, generate_text(n, 20)) for n in range(n)))
        for n in (200, 330)
    )
    before, after = (
        dict(
            assign_shards(docs_df, build_directory(docs_df, 3000))[
                "doc_id", "shard_id"
            ].collect()
        )
        for docs_df in (small_df, large_df)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )


def test_writes_one_file_per_shard_with_all_columns(spark, tmp_path):
    rows = [(n, generate_text(n, 20)) for n in range(100)]
    written = write_shards(
        make_documents_df(spark, rows), str(tmp_path), 4000
    ).toArrow()
    assert sorted(table_to_rows(written.select(["doc_id", "text"]))) == rows
    assert_extra_columns_intact(written)
    file_counts = Counter(
        file.parents[1].name for file in tmp_path.glob("shards/*/*/*.parquet")
    )
    directory_rows = spark.read.parquet(str(tmp_path / "directory")).collect()
    assert (
        file_counts == {f"shard_id={shard.shard_id}": 1 for shard in directory_rows}
        and len(file_counts) > 3
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(make_documents_df(spark, rows), str(tmp_path))


@pytest.mark.parametrize("broadcast", [True, False])
def test_duplicate_rows_fill_overflow_pages(
    spark, tmp_path, as_on_a_cluster, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(sharding, "_MAX_BROADCAST_ENTRIES", 0)
    rows = (
        [(1, "x" * 300)] * 20 + [(2, "y" * 1500)] * 2 + [(3, "")] * 5 + [(4, None)] * 5
    )
    rows += [(n, generate_text(n, 20)) for n in range(5, 30)]
    docs_df = (
        make_documents_df(spark, rows).repartition(4).withColumn("page", F.lit("stale"))
    )
    written_df = write_shards(docs_df, str(tmp_path), 1000)
    assert Counter(map(tuple, written_df["doc_id", "text"].collect())) == Counter(rows)
    assert_extra_columns_intact(written_df.toArrow())
    files = written_df.groupBy("shard_id", "page", F.col("_metadata.file_path")).agg(
        F.collect_list("doc_id").alias("ids"),
        F.sum(sharding.document_bytes()).alias("n_bytes"),
    )
    files = sorted(files.collect())
    assert [file.ids for file in files if 1 in file.ids] == [[1] * 3] * 6 + [[1] * 2]
    assert [file.ids for file in files if file.n_bytes > 1000] == [[2], [2]]
    page_counts = spark.read.parquet(str(tmp_path / "directory"))[
        "shard_id", "n_pages"
    ].collect()
    assert Counter(file.shard_id for file in files) == dict(page_counts)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(make_documents_df(spark, []), str(tmp_path)).collect() == []


def test_sample_corpus_shards_are_within_size_limit(spark, sample_dir):
    assigned_df = queries.document_shards(spark, sample_dir, max_bytes=200_000)
    shards = (
        assigned_df.groupBy("hash_prefix").agg(F.sum("n_bytes"), F.count("*")).collect()
    )
    assert max(shard[1] for shard in shards) <= 200_000
    assert sum(shard[2] for shard in shards) == 1000
    assert sum(2 ** -len(shard.hash_prefix) for shard in shards) == 1
