"""Test that arrival order, mid-batch failures and reruns don't affect multi-batch stream results."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import messy
from tests.building import (
    make_sales_csv,
    get_file_mtimes,
    history,
    message,
    make_event_record,
    make_upload,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tillsight.jobs import JOBS
from tillsight.sources.catalog import discover_tables
from tillsight.sources.published import (
    PUBLISHED_TABLES,
    compact_published,
    read_published,
)
from tillsight.sources.versioned import VersionedTable
from tillsight.streaming.notifications import stream_arrival_dedup, stream_upload_bursts
from tillsight.streaming.sales import (
    stream_silent_outlets,
    stream_underperformance_alerts,
)
from tillsight.streaming.uploads import upload_triggered_etl_stream

# (stream name, input table, last table committed in each batch)
STREAMS = [
    ("stream_monthly_summary", "daily_sales", "chain_months"),
    ("stream_quality_monitor", "daily_sales", "load_quality"),
    ("stream_underperformance_alerts", "daily_sales", "open_alerts"),
    ("stream_silent_outlets", "daily_sales", "outlet_silence"),
    ("stream_arrival_dedup", "upload_events", "arrivals"),
    ("stream_upload_bursts", "upload_events", "bursts"),
    ("upload_triggered_etl_stream", "sales_files", "outlet_runs"),
    ("reupload_to_sql_job", "upload_events", "outlet_runs"),
]


@pytest.mark.parametrize("name, table, last_commit", STREAMS)
def test_stream_recovers_from_mid_batch_failure_and_reruns_are_idempotent(
    spark, tmp_path, stop_before_commit, name, table, last_commit
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    rows = messy.tables()[table]

    def run_stream():
        return JOBS[name](spark, str(data_dir), str(output_dir))

    write_tables(
        data_dir, **{"sales_files": messy.tables()["sales_files"], table: rows[0::3]}
    )
    assert_matches_sql(run_stream(), name, data_dir)

    write_tables(data_dir, **{table: rows[1::3]})
    stop_before_commit(last_commit)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    write_tables(data_dir, **{table: rows[2::3]})
    assert_matches_sql(run_stream(), name, data_dir)

    mtimes_before = get_file_mtimes(output_dir)
    assert_matches_sql(run_stream(), name, data_dir)
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize("name", ["stream_quality_monitor", "stream_silent_outlets"])
def test_replaying_committed_batch_is_idempotent(
    spark, tmp_path, stop_after_commit, name
):
    rows = messy.tables()["daily_sales"]
    output_dir = str(tmp_path / "output")
    data_dir = write_tables(tmp_path / "data", daily_sales=rows[0::2])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        JOBS[name](spark, data_dir, output_dir)
    write_tables(tmp_path / "data", daily_sales=rows[1::2])
    assert_matches_sql(JOBS[name](spark, data_dir, output_dir), name, data_dir)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    arrivals = VersionedTable(spark, str(tmp_path / "output" / "arrivals"))

    def publish_event(key):
        messages = [message([make_event_record(key, datetime(2024, 1, 5))])]
        (file,) = get_file_mtimes(write_tables(tmp_path / key, upload_events=messages))
        file.rename(tmp_path / "data" / "upload_events.parquet" / file.name)

    def await_arrivals(count):
        deadline = time.monotonic() + 120
        while not (arrivals.version() and arrivals.read().count() == count):
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.2)

    data_dir = write_tables(tmp_path / "data", upload_events=[])
    output_dir = str(tmp_path / "output")
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            stream_arrival_dedup, spark, data_dir, output_dir, interval="1 second"
        )
        try:
            for count, key in enumerate(["raw/a/x", "raw/a/y"], start=1):
                publish_event(key)
                await_arrivals(count)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert job.result().count() == 2


def test_late_baseline_raises_alert_and_restatement_retracts_it(spark, tmp_path):
    def ingest_and_get_alerts(rows):
        data_dir = write_tables(tmp_path / "data", daily_sales=rows)
        alerts_df = stream_underperformance_alerts(
            spark, data_dir, str(tmp_path / "output")
        )
        return {(row.outlet_id, row.alert_day) for row in alerts_df.collect()}

    def make_two_outlet_sales(num_days, total, start_date):
        return [
            row
            for outlet in (1, 2)
            for row in history(num_days, total, start_date, outlet_id=outlet)
        ]

    alert_day = date(2023, 2, 15)
    assert (
        ingest_and_get_alerts(make_two_outlet_sales(46, 5, date(2023, 1, 1))) == set()
    )
    assert ingest_and_get_alerts(make_two_outlet_sales(3, 10, date(2022, 6, 1))) == {
        (1, alert_day),
        (2, alert_day),
    }
    assert ingest_and_get_alerts(history(1, 8, loaded_at=datetime(2024, 1, 1))) == {
        (2, alert_day)
    }
    assert ingest_and_get_alerts(history(5, 1, date(2024, 1, 1), outlet_id=2)) == {
        (2, alert_day)
    }
    assert ingest_and_get_alerts(history(30, 1, date(2022, 1, 1), outlet_id=2)) == set()


def test_late_row_for_old_date_does_not_change_silent_outlets(spark, tmp_path):
    def ingest_and_get_status(rows):
        data_dir = write_tables(tmp_path / "data", daily_sales=rows)
        outlets_df = stream_silent_outlets(spark, data_dir, str(tmp_path / "output"))
        return sorted(outlets_df["outlet_id", "silent_days", "is_silent"].collect())

    expected = [(1, 0, False), (2, 7, False), (3, 8, True)]
    rows = history(20) + history(13, outlet_id=2) + history(12, outlet_id=3)
    assert ingest_and_get_status(rows) == expected
    assert (
        ingest_and_get_status(history(1, outlet_id=3, loaded_at=datetime(2023, 9, 1)))
        == expected
    )


def test_late_uploads_merge_and_extend_bursts_across_quarter_boundary(spark, tmp_path):
    midnight = datetime(2024, 4, 1)
    minute = timedelta(minutes=1)

    def ingest_and_get_bursts(*minute_offsets):
        messages = [
            message([make_event_record("raw/a/x", midnight + m * minute)])
            for m in minute_offsets
        ]
        data_dir = write_tables(tmp_path / "data", upload_events=messages)
        bursts = stream_upload_bursts(
            spark, data_dir, str(tmp_path / "output")
        ).collect()
        return {
            ((row.first_upload - midnight) // minute, row.uploads) for row in bursts
        }

    assert ingest_and_get_bursts(-100, -15, -8, 12) == {(-100, 1), (-15, 2), (12, 1)}
    assert ingest_and_get_bursts(2) == {(-100, 1), (-15, 4)}
    assert ingest_and_get_bursts(22, 33) == {(-100, 1), (-15, 5), (33, 1)}
    assert ingest_and_get_bursts() == {(-100, 1), (-15, 5), (33, 1)}
    assert ingest_and_get_bursts(-25, 2) == {(-100, 1), (-25, 6), (33, 1)}


def test_batch_does_not_rewrite_other_quarter_partitions(spark, tmp_path):
    def ingest_and_get_files(event_time):
        messages = [message([make_event_record("raw/a/x", event_time)])]
        data_dir = write_tables(tmp_path / "data", upload_events=messages)
        return set(
            stream_arrival_dedup(spark, data_dir, str(tmp_path / "output")).inputFiles()
        )

    assert ingest_and_get_files(datetime(2024, 1, 5)) < ingest_and_get_files(
        datetime(2024, 7, 5)
    )


def test_new_file_with_old_mtime_is_processed(spark, tmp_path):
    def ingest_and_count_arrivals(key, modified_at):
        existing_files = get_file_mtimes(tmp_path / "data")
        messages = [message([make_event_record(key, datetime(2024, 1, 5))])]
        data_dir = write_tables(tmp_path / "data", upload_events=messages)
        (file,) = get_file_mtimes(tmp_path / "data").keys() - existing_files.keys()
        os.utime(file, (modified_at.timestamp(),) * 2)
        return stream_arrival_dedup(spark, data_dir, str(tmp_path / "output")).count()

    assert ingest_and_count_arrivals("raw/a/x", datetime(2024, 6, 1)) == 1
    assert ingest_and_count_arrivals("raw/a/y", datetime(2024, 1, 5)) == 2


def test_only_newer_valid_file_replaces_published_rows(spark, tmp_path):
    output_dir = str(tmp_path / "output")

    def get_published_file_ids():
        tables = {
            name: read_published(spark, output_dir, name) for name in PUBLISHED_TABLES
        }
        return {
            name: {row.file_id for row in table.collect()}
            for name, table in tables.items()
        }

    def ingest_and_get_file_ids(*uploads):
        data_dir = write_tables(tmp_path / "data", sales_files=list(uploads))
        upload_triggered_etl_stream(spark, data_dir, output_dir)
        return get_published_file_ids()

    def make_expected(report_ids, published_ids):
        return dict.fromkeys(PUBLISHED_TABLES, published_ids) | {
            "quality_reports": report_ids
        }

    valid_csv = make_sales_csv(100)
    too_short_csv = make_sales_csv(99)
    assert ingest_and_get_file_ids(
        make_upload(5, 1, valid_csv), make_upload(6, 2, valid_csv)
    ) == make_expected({5, 6}, {5, 6})
    second_batch = (
        make_upload(4, 1, valid_csv),
        make_upload(7, 1, too_short_csv),
        make_upload(8, 2, valid_csv),
    )
    assert ingest_and_get_file_ids(*second_batch) == make_expected({7, 8}, {5, 8})
    compact_published(spark, output_dir)
    assert get_published_file_ids() == make_expected({7, 8}, {5, 8})
    assert read_published(spark, output_dir, "daily_enriched").count() == 200
    assert discover_tables(spark, output_dir) == list(PUBLISHED_TABLES)
    assert spark.sql("SELECT sum(monthly_sales) FROM mom_trends").first()[0] == 2000


def test_stream_ingests_new_files_from_csv_folder(spark, tmp_path):
    folder = tmp_path / "raw" / "Corner Chemist+ 42"
    folder.mkdir(parents=True)

    def run_stream():
        outlets_df = upload_triggered_etl_stream(
            spark, str(folder.parent), str(tmp_path / "output")
        )
        return outlets_df.collect()

    assert run_stream() == []
    for mtime, text in enumerate(
        [make_sales_csv(100, 2), make_sales_csv(3)], start=1_700_000_000
    ):
        file = folder / f"history {mtime}.CSV"
        file.write_text(text)
        os.utime(file, (mtime, mtime))
    (outlet,) = run_stream()
    assert (outlet.outlet_id, outlet.runs, outlet.failed_runs) == (42, 2, 1)
    assert outlet.published_sales == 200
    assert outlet.report_file_id != outlet.published_file_id
    for runs, name in enumerate(["empty.csv", "empty too.csv"], start=3):
        (folder / name).touch()
        assert [(row.runs, row.failed_runs) for row in run_stream()] == [
            (runs, runs - 1)
        ]
