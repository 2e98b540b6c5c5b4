"""Tests that jobs return the same results for CSV input and the equivalent table input."""

import os
import random
from datetime import date

import pytest

from tests.building import HEADER, date_range, make_sale, write_tables
from tests.comparing import assert_same_rows
from tillsight.config import PRODUCT_CODES
from tillsight.jobs import JOBS


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Write two years of synthetic sales as tables and as a CSV file with an extra column."""
    base_dir = tmp_path_factory.mktemp("inputs")
    rng = random.Random(3)
    rows = [
        make_sale(
            day,
            chain_id=None,
            **{code: rng.randrange(9000) / 1000 for code in PRODUCT_CODES},
        )
        for day in date_range(date(2022, 1, 2), 730)
    ]
    columns = ("datum", *PRODUCT_CODES, "sale_year", "sale_month", "weekday_name")
    records = (",".join(str(row[column]) for column in columns) + ",3" for row in rows)
    csv_path = base_dir / "Outlet 1" / "sales.csv"
    csv_path.parent.mkdir()
    csv_path.write_text("\n".join([f"{HEADER},Till", *records]))
    os.utime(csv_path, (rows[-1]["loaded_at"].timestamp(),) * 2)
    return write_tables(base_dir / "tables", daily_sales=rows), str(csv_path)


@pytest.mark.parametrize(
    "name",
    [
        "business_reports_job",
        "dashboard_refresh_job",
        "executive_summary_text",
        "incremental_monthly_refresh",
        "trailing_baseline_flags",
        "weekend_premium",
    ],
)
def test_csv_input_matches_table_input(spark, inputs, name):
    table_rows, csv_rows = (JOBS[name](spark, path).collect() for path in inputs)
    assert table_rows
    assert_same_rows(csv_rows, table_rows)


def test_etl_on_single_csv_preserves_extra_columns(spark, inputs, tmp_path):
    tables_dir, csv_path = inputs
    report = JOBS["daily_etl_job"](spark, csv_path, str(tmp_path)).collect()
    assert report == JOBS["daily_etl_job"](spark, tables_dir).collect()
    enriched_rows = spark.read.parquet(str(tmp_path / "daily_enriched")).collect()
    assert len({row.line_id for row in enriched_rows}) == 730
    assert {row.extra_columns for row in enriched_rows} == {'{"till":"3"}'}


def test_deduplication_keeps_last_record_per_date(spark, tmp_path):
    records = [f"1/1/2023,{amount},0,0,0,0,0,0,0,2023,1,Sunday" for amount in (9, 5, 7)]
    (tmp_path / "4.csv").write_text("\n".join([HEADER, *records]))
    (row,) = JOBS["trailing_baseline_flags"](spark, str(tmp_path)).collect()
    assert (row.outlet_id, row.total_daily_sales) == (4, 7)
