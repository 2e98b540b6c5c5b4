"""Test that hot keys are distributed across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsight.operators.ranks import medians, with_rank
from tillsight.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    salted_join,
    split_by_hot_keys,
)
from tillsight.operators.versions import line_history, mark_latest
from tillsight.sources.storage import materialise


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows are duplicates with key 0."""
    return spark.range(9000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, as_on_a_cluster, how):
    lookup_df = spark.range(700).selectExpr("id % 500 AS key", "id AS fact")
    salted_df = salted_join(rows, lookup_df, ["key"], how)
    unsalted_df = rows.join(lookup_df, "key", how)
    assert sorted(salted_df.collect(), key=repr) == sorted(
        unsalted_df.collect(), key=repr
    )


def test_salted_join_distributes_duplicate_rows_across_tasks(
    rows, as_on_a_cluster, configure
):
    configure(
        {
            HOT_KEY_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    joined_df = salted_join(rows, rows.groupBy("key").count(), ["key"])
    task_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0))
        .collect()
    )
    assert max(hot_rows for _, hot_rows in task_counts) < 1000


def test_salted_join_distributes_hot_key_from_single_file(
    rows, as_on_a_cluster, configure
):
    configure(
        {
            HOT_KEY_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    stored_df = materialise(rows.coalesce(1), "test")
    joined_df = salted_join(
        stored_df, stored_df.groupBy("key").count(), ["key"], stored=True
    )
    task_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0))
        .collect()
    )
    assert (
        sum(hot_rows for _, hot_rows in task_counts)
        == stored_df.filter("key = 0").count()
    )
    assert max(hot_rows for _, hot_rows in task_counts) < 1000


def test_salted_join_rejects_join_type_that_would_duplicate_right_rows(rows):
    with pytest.raises(ValueError):
        salted_join(rows, rows, ["key"], "full")


@pytest.fixture
def restated_days(spark, as_on_a_cluster, configure):
    """Build single-day data where outlet 0 has a third of the rows: six copies of 500 lines."""
    configure({HOT_KEY_ROWS_SETTING: 100})
    daily_df = spark.range(9000, numPartitions=30).selectExpr(
        "id % 1500 AS line_id",
        "if(id % 3 = 0, 0, id % 500 + 1) AS outlet_id",
        # All rows have the same date. Avoid a literal, which Spark would plan differently.
        "DATE '2023-01-01' + int(id DIV 9000) AS day",
        "id % 5 AS loaded_at",
        "id DIV 1500 AS first_load",
        "id DIV 1500 AS last_load",
    )
    return split_by_hot_keys(daily_df, find_hot_keys(daily_df, ["outlet_id"]))


def get_latest_line_ids(records):
    sorted_records = sorted(records, key=lambda row: (row.loaded_at, row.line_id))
    return sorted({row.outlet_id: row.line_id for row in sorted_records}.values())


def test_mark_latest_preserves_rows_and_distributes_hot_key(restated_days):
    marked_df = mark_latest(restated_days, ["outlet_id", "day"])
    records = marked_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(records) == 9000
    assert sorted(
        row.line_id for row in records if row.is_latest
    ) == get_latest_line_ids(records)
    assert (
        max(Counter(row.task for row in records if row.outlet_id == 0).values()) < 1000
    )


def test_line_history_deduplicates_lines_and_counts_versions_per_day(restated_days):
    records = line_history(restated_days).collect()
    assert sorted(row.line_id for row in records) == list(range(1500))
    latest_records = [row for row in records if row.is_latest]
    assert sorted(row.line_id for row in latest_records) == get_latest_line_ids(records)
    lines_per_day = Counter(row.outlet_id for row in records)
    assert {row.outlet_id: row.versions for row in latest_records} == lines_per_day
    assert {(row.first_load, row.last_load) for row in latest_records} == {(0, 5)}


@pytest.fixture
def amounts(spark):
    """Return odd- and even-sized groups with ties across several positive and negative buckets."""
    return spark.range(600).selectExpr(
        "int(log2(id + 1) * 1.5) AS key",
        "CAST(hash(id) % 40 * 12.5 AS DECIMAL(12,3)) AS amount",
    )


def test_with_rank_matches_window_rank(amounts):
    window = Window.partitionBy("key")
    rank = F.rank().over(window.orderBy(F.desc("amount")))
    expected = amounts.select("*", rank, F.count("*").over(window))
    assert sorted(with_rank(amounts, ["key"], "amount").collect()) == sorted(
        expected.collect()
    )


def test_medians_match_builtin_median(amounts):
    expected = amounts.groupBy("key").agg(F.count("*"), F.median("amount"))
    assert sorted(medians(amounts, ["key"], "amount").collect()) == sorted(
        expected.collect()
    )
