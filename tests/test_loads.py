"""Tests for incremental loads: idempotency, failure recovery and preserving unaffected files."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import messy
from tests.building import (
    make_arrow_table,
    make_sales_csv,
    get_file_mtimes,
    history,
    make_sale,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tillsight.plans import loads

DAY = date(2023, 3, 4)
STORED_TABLES = {
    loads.latest_day_upsert: "current_days",
    loads.incremental_monthly_refresh: "outlet_months",
}


@pytest.fixture
def load(spark):
    return lambda *rows: spark.createDataFrame(
        make_arrow_table("daily_sales", list(rows))
    )


def test_upsert_keeps_latest_row_despite_replays_duplicates_and_stale_rows(
    load, tmp_path
):
    def upsert(load_id, *rows):
        current_df = loads.upsert_days(load(*rows), load_id, str(tmp_path))
        return current_df.select("line_id", "m01ab", "versions").collect()

    original = make_sale(DAY, 5)
    updated = make_sale(DAY, None, datum="03/04/2023", loaded_at=datetime(2024, 2, 1))
    stale = make_sale(DAY, 7, loaded_at=datetime(2023, 6, 1))
    assert upsert("first", original, original) == [(original["line_id"], 5, 1)]
    assert upsert("second", updated, original) == [(updated["line_id"], None, 2)]
    assert upsert("first", original, original) == [(updated["line_id"], None, 2)]
    assert upsert("third", stale, updated) == [(updated["line_id"], None, 3)]


def test_interrupted_upsert_leaves_previous_version_readable(
    spark, load, tmp_path, stop_before_commit
):
    committed_rows = loads.upsert_days(
        load(make_sale(DAY, 5)), "first", str(tmp_path)
    ).collect()
    updates_df = load(make_sale(DAY, 6))
    stop_before_commit("current_days")
    with pytest.raises(InterruptedError):
        loads.upsert_days(updates_df, "second", str(tmp_path))
    assert loads.read_current_days(spark, str(tmp_path)).collect() == committed_rows
    result_df = loads.upsert_days(updates_df, "second", str(tmp_path))
    assert result_df.select("m01ab", "versions").collect() == [(6, 2)]


def test_refresh_rounds_once_and_recomputes_growth_for_unchanged_months(load, tmp_path):
    def refresh(load_id, *rows):
        monthly_df = loads.refresh_months(load(*rows), load_id, str(tmp_path))
        return sorted(
            monthly_df.select("month", "monthly_sales", "prev_month_sales").collect()
        )

    first_batch = (make_sale(date(2023, 1, 1), "1.004"), make_sale(date(2023, 3, 1), 4))
    second_batch = (
        make_sale(date(2023, 1, 2), "1.004"),
        make_sale(date(2023, 2, 1), 3),
    )
    assert refresh("first", *first_batch) == [(1, 1, None), (3, 4, 1)]
    expected = [(1, Decimal("2.01"), None), (2, 3, Decimal("2.01")), (3, 4, 3)]
    assert refresh("second", *second_batch) == expected
    assert refresh("second", *second_batch) == expected


def test_backfill_is_idempotent_and_overwrites_only_target_partition(
    spark, load, tmp_path
):
    late_loaded_at = datetime(2024, 6, 1)
    rows = history(20, first=date(2022, 12, 22)) + [make_sale(DAY, sale_year=None)]
    rows += [
        make_sale(DAY, loaded_at=late_loaded_at),
        make_sale(date(2022, 1, 1), loaded_at=late_loaded_at),
    ]
    data_dir = write_tables(tmp_path / "data", daily_sales=rows)
    table_dir = tmp_path / "daily_by_year"
    expected = {(1, None, 1, 1, 10), (1, 2022, 10, 10, 100), (1, 2023, 10, 11, 110)}
    assert (
        set(loads.year_backfill(spark, data_dir, str(tmp_path)).collect()) == expected
    )

    other_year_mtimes = get_file_mtimes(table_dir / "sale_year=2022")
    assert (
        set(loads.year_backfill(spark, data_dir, str(tmp_path)).collect()) == expected
    )
    assert loads.backfill_year(load(), 2023, str(table_dir)).count() == 11
    assert get_file_mtimes(table_dir / "sale_year=2022") == other_year_mtimes


@pytest.mark.parametrize("job, table", STORED_TABLES.items())
def test_incremental_run_ingests_new_files_regardless_of_loaded_at(
    spark, tmp_path, stop_before_commit, job, table
):
    data_dir = tmp_path / "sales data"
    output_dir = tmp_path / "output"
    rows = messy.tables()["daily_sales"]
    write_tables(data_dir, daily_sales=rows[0::2])
    job(spark, str(data_dir), str(output_dir))

    # These rows predate, share a timestamp with, or duplicate rows already ingested.
    write_tables(data_dir, daily_sales=rows[1::4] + rows[:100])
    stop_before_commit(f"{table}/versions")
    with pytest.raises(InterruptedError):
        job(spark, str(data_dir), str(output_dir))
    write_tables(data_dir, daily_sales=rows[3::4])
    assert_matches_sql(
        job(spark, str(data_dir), str(output_dir)), job.__name__, data_dir
    )
    mtimes_before = get_file_mtimes(output_dir)
    job(spark, str(data_dir), str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize("job", STORED_TABLES)
def test_overwritten_input_file_is_not_double_counted(spark, tmp_path, job):
    data_dir = write_tables(tmp_path / "data", daily_sales=history(9))
    output_dir = str(tmp_path / "output")
    job(spark, data_dir, output_dir)
    (parquet_path,) = get_file_mtimes(data_dir)
    pq.write_table(make_arrow_table("daily_sales", history(5, 3)), parquet_path)
    assert_matches_sql(job(spark, data_dir, output_dir), job.__name__, data_dir)


def test_reuploaded_csv_updates_monthly_summary(spark, tmp_path):
    def upload_and_refresh(content):
        (tmp_path / "4.csv").write_text(content)
        job = loads.incremental_monthly_refresh
        return (
            job(spark, str(tmp_path / "4.csv"), str(tmp_path / "output"))
            .first()
            .monthly_sales
        )

    assert [
        upload_and_refresh(make_sales_csv(3)),
        upload_and_refresh(make_sales_csv(4)),
    ] == [30, 40]
