"""Tests for ETL job outputs, quality gates and overwrite behaviour."""

import os
from datetime import date, datetime

import pytest

from tests.building import (
    make_sales_csv,
    get_file_mtimes,
    history,
    message,
    make_event_record,
    make_sale,
    write_tables,
)
from tillsight.plans import etl, uploads
from tillsight.plans.audits import bad_row_quarantine
from tillsight.sources.tables import read_table

PROCESSED_TABLES = ("daily_enriched", "monthly_summary", "mom_trends")
LATER_DATE = date(2024, 1, 1)
NO_DATE = make_sale(LATER_DATE, datum=None)
NEGATIVE = make_sale(LATER_DATE, -1)
REPEAT = make_sale(date(2023, 1, 1))


def stored(spark, *path_parts):
    return spark.read.parquet(os.path.join(*path_parts))


@pytest.mark.parametrize(
    "faults, outcome",
    [
        ([NO_DATE, NEGATIVE, REPEAT], "null_dates"),
        ([NEGATIVE, REPEAT], "negative_sales"),
        ([REPEAT], "duplicate_dates"),
        ([], "too_few_records"),
    ],
)
def test_quality_gate_writes_report_and_returns_first_failure(
    spark, tmp_path, faults, outcome
):
    data_dir = write_tables(tmp_path / "data", daily_sales=history(50) + faults)
    report = etl.daily_etl_job(spark, data_dir, str(tmp_path)).collect()
    assert {row.outcome for row in report} == {outcome}
    assert stored(spark, tmp_path, "quality_reports").count() == 9
    assert not any((tmp_path / table).exists() for table in PROCESSED_TABLES)


def test_failed_run_overwrites_report_but_not_processed_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", daily_sales=history(50) + history(50, 20, outlet_id=2)
    )
    assert etl.daily_etl_job(spark, data_dir, str(tmp_path)).first().outcome == "passed"
    daily_df = stored(spark, tmp_path, "daily_enriched")
    assert set(daily_df.columns) > set(
        read_table(spark, data_dir, "daily_sales").columns
    )
    flags = daily_df.select("outlet_id", "performance_flag").distinct().collect()
    assert set(flags) == {(1, "Underperforming"), (2, "On Track")}
    trends_df = stored(spark, tmp_path, "mom_trends").select(
        "month", "monthly_sales", "mom_trend"
    )
    assert sorted(trends_df.collect()) == [(1, 930, "Stable"), (2, 570, "Declining")]

    mtimes_before = [get_file_mtimes(tmp_path / table) for table in PROCESSED_TABLES]
    write_tables(tmp_path / "data", daily_sales=[NEGATIVE])
    etl.daily_etl_job(spark, data_dir, str(tmp_path))
    assert (
        stored(spark, tmp_path, "quality_reports").filter("status = 'FAIL'").count()
        == 1
    )
    assert [
        get_file_mtimes(tmp_path / table) for table in PROCESSED_TABLES
    ] == mtimes_before


def test_rerun_drops_newly_failing_outlets_under_dynamic_partition_overwrite(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    rows = history(100) + history(100, 1000, date(2020, 1, 1), outlet_id=2)
    data_dir = write_tables(tmp_path / "data", daily_sales=rows)

    def run_and_collect_flags():
        etl.catalog_registration_job(
            spark, data_dir, str(tmp_path / "it's out"), database="rerun"
        )
        flags_df = spark.sql(
            "SELECT outlet_id, performance_flag FROM rerun.daily_enriched"
        )
        return set(flags_df.collect())

    assert run_and_collect_flags() == {(1, "On Track"), (2, "On Track")}
    write_tables(
        tmp_path / "data", daily_sales=[make_sale(LATER_DATE, -1, outlet_id=2)]
    )
    assert run_and_collect_flags() == {(1, "On Track")}
    outcomes_df = stored(spark, tmp_path / "it's out", "run_outcomes").select(
        "outlet_id", "outcome"
    )
    assert set(outcomes_df.collect()) == {(1, "passed"), (2, "negative_sales")}
    assert spark.table("rerun.quality_reports").count() == 18


def test_csv_job_reads_latest_file_per_outlet_and_preserves_extra_columns(
    spark, tmp_path
):
    csv_with_note = (
        make_sales_csv(100)
        .replace("Name\n", "Name,Note\n")
        .replace("day\n", 'day,"a, b"\n')
    )
    file_contents = {
        "A 1/old.csv": make_sales_csv(200),
        "A 1/new.csv": csv_with_note,
        "B 2/old.csv": csv_with_note,
        "B 2/new.csv": "\n",
    }
    for mtime, (name, content) in enumerate(file_contents.items(), start=1_700_000_000):
        csv_path = tmp_path / "raw" / name
        csv_path.parent.mkdir(parents=True, exist_ok=True)
        csv_path.write_text(content)
        os.utime(csv_path, (mtime, mtime))
    result_df = uploads.csv_etl_job(spark, str(tmp_path / "raw"), str(tmp_path)).drop(
        "file_id"
    )
    assert set(result_df.collect()) == {
        (1, 100, "passed", 100, 1000),
        (2, 0, "too_few_records", 0, None),
    }
    assert stored(spark, tmp_path, "daily_enriched").first().extra_columns == {
        "note": "a, b"
    }
    assert stored(spark, tmp_path, "quality_reports").count() == 18


def test_csv_job_raises_on_empty_input_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        uploads.csv_etl_job(spark, str(tmp_path), str(tmp_path / "output"))


def test_upload_trigger_is_idempotent_per_message(spark, tmp_path):
    def run_trigger(*keys):
        messages = [
            message([make_event_record(key, datetime(2024, 1, 1))]) for key in keys
        ]
        data_dir = write_tables(tmp_path / "data", upload_events=messages)
        uploads.upload_trigger_job(spark, data_dir, str(tmp_path))
        return stored(spark, tmp_path, "run_requests").collect()

    initial_requests = run_trigger("raw/a+b.csv", "processed/c.csv")
    assert [request.file_key for request in initial_requests] == ["raw/a b.csv"]
    all_requests = run_trigger("raw/a+b.csv")
    assert len({request.run_id for request in all_requests}) == len(all_requests) == 2
    assert set(initial_requests) < set(all_requests)
    assert sorted(run_trigger()) == sorted(all_requests)


def test_quarantine_partitions_input_and_clean_rows_pass_quality_checks(
    spark, messy_dir, tmp_path, as_on_a_cluster
):
    bad_row_quarantine(spark, messy_dir, str(tmp_path))
    input_df = read_table(spark, messy_dir, "daily_sales")
    clean_df, quarantined_df = (
        stored(spark, tmp_path, "screened", f"verdict={verdict}").select(
            *input_df.columns
        )
        for verdict in ("clean", "quarantined")
    )
    combined_df = clean_df.union(quarantined_df)
    assert (
        combined_df.count() == input_df.count()
        and combined_df.exceptAll(input_df).isEmpty()
    )
    clean_df.write.parquet(str(tmp_path / "again" / "daily_sales.parquet"))
    assert (
        etl.quality_status_counts(spark, str(tmp_path / "again"))
        .filter("failed > 0")
        .isEmpty()
    )

    bad_row_quarantine(spark, str(tmp_path / "again"), str(tmp_path))
    assert stored(spark, tmp_path, "screened", "verdict=quarantined").isEmpty()
