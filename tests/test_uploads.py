"""Test the upload pipeline from notification to SQL tables, on small inputs with known results.

All files and messages are synthetic.
"""

import json
import os
import random
from datetime import date, datetime, timedelta
from fractions import Fraction
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from tests.building import (
    HEADER,
    make_sales_csv,
    history,
    message,
    make_event_record,
    make_sale,
    make_upload,
    write_tables,
)
from tillsight.functions.long_decimals import exact_sum
from tillsight.plans import uploads
from tillsight.plans.combined import combined_sources_job
from tillsight.sources import storage
from tillsight.streaming.uploads import reupload_to_sql_job, upload_triggered_etl_stream

HUGE, TINY = "1" + "0" * 45, "0." + "0" * 45 + "1"


def make_csv_with_extra_day(*amounts: str) -> str:
    """Build a valid CSV of 100 days with sales of 10 each, plus one day with the given amounts."""
    fields = [*amounts, *["0"] * (8 - len(amounts))]
    return make_sales_csv(100) + f"1/1/2024,{','.join(fields)},2024,1,Monday\n"


def announcement(file: dict, **columns) -> dict:
    return message(
        [make_event_record(quote_plus(file["object_key"], "/"), file["uploaded_at"])],
        **columns,
    )


def test_quality_gate_and_sales_include_arbitrary_precision_amounts(spark, tmp_path):
    negative_cases = [
        ["-1000000000000000000"],
        ["-0.0000000000001"],
        [HUGE, f"-{HUGE}", f"-{TINY}"],
        ["0.3", "-0.30000000000000004"],
    ]
    passing_cases = {
        1e45: [HUGE],
        1007: [f"-{HUGE}", HUGE, "7"],
        1000: [TINY, f"-{TINY}"],
    }
    files = [
        make_upload(n, n, make_csv_with_extra_day(*amounts))
        for n, amounts in enumerate([*negative_cases, *passing_cases.values()])
    ]
    data_dir = write_tables(
        tmp_path, sales_files=files, upload_events=list(map(announcement, files))
    )

    expected = [("negative_sales", None)] * 4 + [
        ("passed", sales) for sales in passing_cases
    ]
    batch_rows = sorted(uploads.csv_etl_job(spark, data_dir).collect())
    assert [(row.outcome, row.published_sales) for row in batch_rows] == expected
    stream_rows = sorted(upload_triggered_etl_stream(spark, data_dir).collect())
    assert [row.published_sales for row in stream_rows] == [
        sales for _, sales in expected
    ]
    yearly_rows = sorted(uploads.upload_to_dashboard_job(spark, data_dir).collect())
    assert yearly_rows == [(2023, 3, 300, 3000), (2024, 3, 3, 1e45)]


def test_long_decimal_sums_match_exact_arithmetic(spark):
    rng = random.Random(0)

    def make_random_decimal() -> str:
        whole, fraction = (
            "".join(rng.choices("009", k=rng.randint(1, 40))) for _ in "ab"
        )
        return rng.choice(["", "-"]) + whole + rng.choice(["", f".{fraction}"])

    cases = [[make_random_decimal() for _ in range(3)] for _ in range(200)]
    cases += [[*numbers, f"-{numbers[0]}".removeprefix("--")] for numbers in cases]
    df = spark.createDataFrame(
        [(numbers,) for numbers in cases], "numbers ARRAY<STRING>"
    )
    for numbers, total in df.select("numbers", exact_sum(F.col("numbers"))).collect():
        expected = sum(map(Fraction, numbers))
        assert abs(Fraction(total) - expected) <= abs(expected) / 10**25


def test_restatement_diff_compares_amounts_numerically_at_any_precision(
    spark, tmp_path
):
    unchanged = [("1.50", "01.5"), ("-0.0", "0"), ("n/a", ""), ("100", "100.00")]
    changed = [
        ("0.3", "0.30000000000000004"),
        (HUGE, f"{HUGE}0"),
        ("0", ""),
        ("10", "1"),
    ]

    def make_file(version: int, unmatched_date: str) -> dict:
        lines = [
            f"1/{day}/2023,{pair[version]}"
            for day, pair in enumerate(unchanged + changed, 1)
        ]
        return make_upload(
            version,
            1,
            "\n".join([HEADER, "1/1/2023,99", *lines, f"{unmatched_date},1", ",5"]),
        )

    data_dir = write_tables(
        tmp_path, sales_files=[make_file(0, "2/1/2023"), make_file(1, "02/01/2023")]
    )
    assert uploads.file_restatement_diff(spark, data_dir).collect() == [
        (1, 1, 0, 1, 1, 4, 4)
    ]


def test_empty_file_produces_failed_run(spark, tmp_path):
    file_contents = {
        "A+ 1/old.csv": make_sales_csv(100),
        "A+ 1/new 50%.csv": "",
        "B 2/only.csv": "",
    }
    for mtime, (name, text) in enumerate(file_contents.items(), start=1_700_000_000):
        file = tmp_path / "raw" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        os.utime(file, (mtime, mtime))
    result_df = uploads.csv_etl_job(spark, str(tmp_path / "raw")).drop("file_id")
    assert sorted(result_df.collect()) == [
        (n, 0, "too_few_records", 0, None) for n in (1, 2)
    ]


@pytest.mark.parametrize("stage", ["run_outcomes", "daily_enriched", "mom_trends"])
def test_restart_after_any_stage_is_idempotent(spark, tmp_path, monkeypatch, stage):
    valid_csv = make_sales_csv(100)
    newer_csv = make_sales_csv(101, "2.005")
    short_csv = make_sales_csv(99)
    files = [
        make_upload(1, 1, valid_csv),
        make_upload(2, 1, newer_csv),
        make_upload(3, 1, short_csv),
        make_upload(4, 2, valid_csv),
    ]
    events = [announcement(file) for file in (*files[:3], files[1])]
    data_dir = write_tables(tmp_path / "data", sales_files=files, upload_events=events)
    original_write_table = storage.write_table

    def write_and_interrupt(df, path, *args):
        result = original_write_table(df, path, *args)
        if path.endswith(stage):
            raise InterruptedError("stopped by the test")
        return result

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_table", write_and_interrupt)
        uploads.upload_to_dashboard_job(spark, data_dir, str(tmp_path))
    yearly_df = uploads.upload_to_dashboard_job(spark, data_dir, str(tmp_path))
    assert yearly_df.collect() == [(2023, 1, 101, 202.51)]
    expected_counts = {
        "quality_reports": 27,
        "daily_enriched": 101,
        "monthly_summary": 4,
        "mom_trends": 4,
    }
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts


def test_reupload_with_notification_replaces_rows_in_sql_tables(spark, tmp_path):
    bucket = tmp_path / "the bucket"
    file = bucket / "raw" / "Corner Chemist+ 42" / "history.csv"
    events_dir = bucket / "events"
    for directory in (file.parent, events_dir):
        directory.mkdir(parents=True)

    def upload_and_query(
        offset_seconds: int,
        text: str,
        key: str = "raw/Corner+Chemist%2B+42/history.csv",
    ):
        file.write_text(text)
        put_event = {"eventName": "ObjectCreated:Put", "s3": {"object": {"key": key}}}
        (events_dir / f"{offset_seconds}.json").write_text(
            json.dumps({"Records": [put_event]})
        )
        os.utime(
            events_dir / f"{offset_seconds}.json", (1_700_000_000 + offset_seconds,) * 2
        )
        runs_df = reupload_to_sql_job(
            spark, str(bucket), str(tmp_path / "it's out"), database="live"
        )
        totals_df = spark.sql(
            "SELECT count(*), sum(total_daily_sales) FROM live.daily_enriched"
        )
        report_df = spark.table("live.quality_reports").filter(
            "check_name = 'total_records'"
        )
        outcomes = sorted(runs_df["outcome", "live_rows"].collect())
        return *totals_df.first(), [row.result for row in report_df.collect()], outcomes

    assert upload_and_query(1, make_sales_csv(120)) == (
        120,
        1200,
        ["120"],
        [("passed", 120)],
    )
    reupload_outcomes = [("passed", 0), ("passed", 100)]
    assert upload_and_query(2, make_sales_csv(100, 2)) == (
        100,
        200,
        ["100"],
        reupload_outcomes,
    )
    assert upload_and_query(3, "") == (
        100,
        200,
        ["0"],
        [*reupload_outcomes, ("too_few_records", 0)],
    )
    assert upload_and_query(4, make_sales_csv(100), "raw/other.csv")[:3] == (
        100,
        200,
        ["0"],
    )


def test_notification_processes_file_version_as_of_received_time(spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    minute = timedelta(minutes=1)
    files = [
        make_upload(1, 1, make_sales_csv(100, 1), noon),
        make_upload(2, 1, make_sales_csv(100, 2), noon),
        make_upload(3, 1, make_sales_csv(5), noon + 90 * minute),
    ]
    events = [
        announcement(files[0], received_at=noon + n * minute)
        for n in (-1, 0, 89, 90, 999)
    ]
    data_dir = write_tables(tmp_path, sales_files=files, upload_events=events)
    runs_df = reupload_to_sql_job(spark, data_dir)
    assert [run[1:] for run in sorted(runs_df.collect())] == [
        (None, "no_file", 0, None),
        (2, "passed", 0, None),
        (2, "passed", 100, 200),
        (3, "too_few_records", 0, None),
        (3, "too_few_records", 0, None),
    ]


def test_loaded_rows_override_file_rows_and_rejects_are_saved_with_reason(
    spark, tmp_path
):
    text = make_sales_csv(100, 1) + "01/03/2023,5,0,0,0,0,0,0,0\nsoon,1,0,0,0,0,0,0,0\n"
    files = [make_upload(1, 1, text), make_upload(2, 1, make_sales_csv(3))]
    restated = make_sale(date(2023, 1, 1), 30, loaded_at=datetime(2023, 6, 1))
    rows = [
        *history(1, 20),
        restated,
        make_sale(date(2023, 1, 2), -4),
        *history(2, 7, outlet_id=2),
    ]
    data_dir = write_tables(tmp_path / "data", daily_sales=rows, sales_files=files)
    assert sorted(combined_sources_job(spark, data_dir, str(tmp_path)).collect()) == [
        ("file", 2023, 1, 1, 30, 34),
        ("file", 2023, 2, 1, 28, 28),
        ("file", 2023, 3, 1, 31, 31),
        ("file", 2023, 4, 1, 10, 10),
        ("rows", 2023, 1, 2, 3, 44),
    ]

    def read_distinct_rows(table, *columns):
        return sorted(
            spark.read.parquet(str(tmp_path / table))[columns].distinct().collect()
        )

    expected_rejects = [("file", "unreadable_date"), ("rows", "negative_sales")]
    assert read_distinct_rows("rejected_rows", "source", "reason") == expected_rejects
    assert read_distinct_rows("failed_files", "file_id", "reason") == [
        (2, "too_few_records")
    ]
    # Mean daily sales are 1.33 for outlet 1 and 7 for outlet 2.
    expected_flags = [
        (1, "Underperforming"),
        (5, "On Track"),
        (7, "On Track"),
        (30, "On Track"),
    ]
    assert (
        read_distinct_rows("daily_enriched", "total_daily_sales", "performance_flag")
        == expected_flags
    )
