"""Tests that sketch and sample estimates are within their error bounds of the exact results."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import select
from tillsight.operators.estimates import reporting_outlets
from tillsight.plans import estimates
from tillsight.plans.inputs import read_raw_rows


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    expected_groups = select(
        data_dir,
        "SELECT chain_id, year, list(total / 1000 ORDER BY total) FROM sales "
        "WHERE total IS NOT NULL GROUP BY ALL",
    )
    rows = estimates.approx_daily_sales_quantiles(spark, data_dir).collect()
    rows_by_key = {row[:2]: row for row in rows}
    assert len(rows_by_key) == len(expected_groups)
    for chain_id, year, totals in expected_groups:
        _, _, day_count, *quantiles = rows_by_key[chain_id, year]
        assert day_count == len(totals) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(totals, value) + 1
            max_rank = bisect.bisect_right(totals, value)
            tolerance = 0.01 * day_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * day_count
                <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected_groups = select(
        data_dir,
        """SELECT year, month, count(*),
                  count(DISTINCT outlet_id), count(DISTINCT (outlet_id, datum))
           FROM sales WHERE datum IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
           GROUP BY ROLLUP (year, month) HAVING count(*) > 0""",
    )
    rows = estimates.approx_reporting_outlets(spark, data_dir).collect()
    rows_by_key = {row[:2]: row for row in rows}
    assert len(rows_by_key) == len(expected_groups)
    for year, month, rows, *distinct_counts in expected_groups:
        assert rows_by_key[year, month].row_count == rows
        assert list(rows_by_key[year, month][3:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_distinct_counts_ignore_duplicates_and_row_order(spark, sample_dir):
    raw_df = read_raw_rows(spark, sample_dir).withColumn("sale_month", F.lit(1))
    expected_df = reporting_outlets(raw_df.coalesce(1)).drop("row_count")
    actual_df = reporting_outlets(raw_df.union(raw_df).repartition(5)).drop("row_count")
    assert set(expected_df.collect()) == set(actual_df.collect())


def test_sampling_is_deterministic_and_within_error_bounds(spark, data_dir, tmp_path):
    expected_groups = select(
        data_dir,
        """SELECT year, therapy, count(*), coalesce(sum(amount / 1000), 0),
                  coalesce(sum((amount / 1000) ^ 2), 0)
           FROM (SELECT DISTINCT * FROM area_sales) WHERE year IS NOT NULL GROUP BY ALL""",
    )
    rows = estimates.sampled_revenue_share(spark, data_dir, str(tmp_path)).collect()
    rows_by_key = {row[:2]: row for row in rows}
    assert len(rows) == len(expected_groups)
    for year, therapy, line_count, revenue, sum_of_squares in expected_groups:
        row = rows_by_key[year, therapy]
        assert row.lines == line_count
        assert abs(row.sampled_lines - line_count / 10) <= 2 * math.sqrt(line_count) + 1
        assert abs(row.estimated_revenue - revenue) <= 18 * math.sqrt(sum_of_squares)
        year_total = sum(
            other.estimated_revenue for other in rows if other.year == year
        )
        expected_share = (
            100 * row.estimated_revenue / year_total if year_total else None
        )
        assert row.share_pct == pytest.approx(expected_share)
    sample_size = spark.read.parquet(str(tmp_path / "sample")).count()
    assert 4 * sample_size == sum(row.sampled_lines for row in rows)
    assert set(estimates.sampled_revenue_share(spark, data_dir).collect()) == set(rows)
