"""Check that jobs avoid unnecessary shuffles and sorts, and that task sizes stay bounded."""

import re
from datetime import date

import pytest

from tests import event_log
from tests.building import make_sales_csv, history, make_sale, make_upload, write_tables
from tests.comparing import assert_matches_sql
from tillsight.jobs import JOBS
from tillsight.operators import audits
from tillsight.operators.skew import (
    INITIAL_PARTITIONS_SETTING,
    SCAN_BYTES_SETTING,
    shuffles_sized_for,
)
from tillsight.plans.inputs import read_raw_rows
from tillsight.sources.open_files import OPEN_FILES_SETTING, concurrent_file_writers

OUTLETS, DAYS = 60, 200
ROWS = OUTLETS * DAYS
MONTHS = OUTLETS * 7
# Simulate many outlets: their means aren't broadcast and their monthly rows span many partitions.
MANY_OUTLETS_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 100,
}


@pytest.fixture(scope="module")
def spark(start_session, tmp_path_factory):
    start_session().stop()
    session = start_session(
        event_log.event_log_config(tmp_path_factory.mktemp("events"))
    )
    yield session
    session.stop()


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Valid sales histories, one day restated with a keying error, and outlets with two uploads."""
    rows = [row for n in range(OUTLETS) for row in history(DAYS, 10 + n, outlet_id=n)]
    rows.append(make_sale(date(2023, 2, 3), 9000, outlet_id=7))
    files = [
        make_upload(n, 50 + n // 2, make_sales_csv(100 + n, 5 + n % 2))
        for n in range(40)
    ]
    return write_tables(
        tmp_path_factory.mktemp("even"), daily_sales=rows, sales_files=files
    )


@pytest.fixture
def largest_task(spark, data_dir, configure):
    """Run a job with far too few shuffle partitions and return the max rows read by any task."""
    configure(
        {"spark.sql.shuffle.partitions": 1, "spark.tillsight.sortInputBytes": 4000}
    )

    def run_job(job_name):
        return max(
            map(
                max,
                event_log.measure_query(
                    spark, lambda: JOBS[job_name](spark, data_dir)
                ).stages,
            )
        )

    return run_job


def test_combined_sources_task_size_is_bounded(largest_task):
    assert largest_task("combined_sources_job") < ROWS / 2


def test_combined_sources_shuffles_and_writes_daily_rows_once(
    spark, data_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    job_name = "combined_sources_job"
    metrics = event_log.measure_query(spark, lambda: JOBS[job_name](spark, data_dir))
    assert (
        len([task_rows for task_rows in metrics.stages if sum(task_rows) >= ROWS]) == 1
    )
    assert metrics.rows_written < 2 * ROWS
    assert_matches_sql(JOBS[job_name](spark, data_dir), job_name, data_dir)


def find_year_sorts(spark, data_dir, job_name):
    plans = event_log.measure_query(
        spark, lambda: JOBS[job_name](spark, data_dir)
    ).plans
    assert "WriteFiles" in plans
    return re.findall(
        r"Arguments: \[(?:year_folder|sale_year)#\d+ ASC NULLS FIRST\]", plans
    )


def test_daily_enriched_writes_partitions_without_sorting(spark, data_dir):
    assert not find_year_sorts(spark, data_dir, "daily_enriched")


def test_open_file_limit_stays_set_until_last_writer_exits(spark, configure):
    first = concurrent_file_writers(spark)
    second = concurrent_file_writers(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(OPEN_FILES_SETTING, None) is not None
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None

    configure({OPEN_FILES_SETTING: 3})
    with concurrent_file_writers(spark):
        assert spark.conf.get(OPEN_FILES_SETTING) == "3"
    assert spark.conf.get(OPEN_FILES_SETTING) == "3"


def test_risk_model_task_size_is_bounded(largest_task):
    assert largest_task("underperformance_risk_model") < ROWS / 4


def test_week_ahead_risk_task_size_is_bounded(largest_task):
    assert largest_task("week_ahead_risk") < ROWS / 4


@pytest.mark.parametrize("name", ["week_ahead_risk", "underperformance_risk_model"])
def test_risk_jobs_sort_only_by_load_by_date_and_by_weekday(spark, data_dir, name):
    plans = event_log.measure_query(spark, lambda: JOBS[name](spark, data_dir)).plans
    assert len(re.findall(r"Arguments: \[outlet_id#\d+L ASC NULLS FIRST", plans)) == 3


@pytest.fixture
def most_sent(spark, tmp_path, configure):
    """Run a job on files that fit in one scan task and return the max rows shuffled by any task."""
    rows = [row for n in range(OUTLETS) for row in history(DAYS, 10 + n, outlet_id=n)]
    input_dir = write_tables(tmp_path, parts=16, daily_sales=rows)
    configure(
        {
            "spark.sql.files.minPartitionNum": 1,
            "spark.sql.files.openCostInBytes": 0,
            "spark.tillsight.sortInputBytes": 4000,
        }
    )
    return lambda job_name: event_log.measure_query(
        spark, lambda: JOBS[job_name](spark, input_dir)
    ).most_sent


def test_week_ahead_risk_scan_task_size_is_bounded(most_sent):
    assert most_sent("week_ahead_risk") < ROWS / 2


@pytest.mark.parametrize("setting", [INITIAL_PARTITIONS_SETTING, SCAN_BYTES_SETTING])
def test_shuffle_sizing_restores_session_config(spark, data_dir, configure, setting):
    configure(
        {"spark.sql.shuffle.partitions": 2, "spark.tillsight.sortInputBytes": 4000}
    )
    raw_df = read_raw_rows(spark, data_dir)
    with pytest.raises(InterruptedError), shuffles_sized_for(raw_df):
        assert int(spark.conf.get(setting)) > 3
        raise InterruptedError("stopped by the test")
    assert spark.conf.get(setting, None) is None

    configure({setting: 3})
    with shuffles_sized_for(raw_df):
        assert spark.conf.get(setting) == "3"
    assert spark.conf.get(setting) == "3"


def test_year_backfill_writes_partitions_without_sorting(spark, data_dir):
    assert not find_year_sorts(spark, data_dir, "year_backfill")


def test_keying_error_detection_does_not_shuffle_normal_amounts(
    spark, data_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    metrics = event_log.measure_query(
        spark, lambda: JOBS["keying_error_suspects"](spark, data_dir)
    )
    assert metrics.rows_shuffled < ROWS / 10


def test_screening_outlets_in_groups_finds_all_keying_errors(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(audits, "SCREENED_GROUPS", 2)
    job_name = "keying_error_suspects"
    assert_matches_sql(JOBS[job_name](spark, sample_dir), job_name, sample_dir)


def test_catalog_registration_task_size_is_bounded(largest_task):
    assert largest_task("catalog_registration_job") < ROWS / 4


def test_outlet_etl_bounds_task_size_and_writes_without_sorting(
    spark, data_dir, largest_task
):
    assert largest_task("outlet_etl_job") < ROWS / 4
    assert not find_year_sorts(spark, data_dir, "outlet_etl_job")


@pytest.fixture
def measure_job(spark, data_dir, configure):
    """Run a job with far too few shuffle partitions and return its execution metrics."""
    configure(
        {"spark.sql.shuffle.partitions": 2, "spark.tillsight.sortInputBytes": 4000}
    )
    return lambda job_name: event_log.measure_query(
        spark, lambda: JOBS[job_name](spark, data_dir)
    )


def max_task_share(metrics, min_rows):
    return max(
        max(task_rows) / sum(task_rows)
        for task_rows in metrics.stages
        if sum(task_rows) >= min_rows
    )


def test_outlet_etl_task_size_is_bounded_with_many_outlets(
    spark, data_dir, configure, measure_job
):
    configure(MANY_OUTLETS_CONFIG)
    job_name = "outlet_etl_job"
    assert max_task_share(measure_job(job_name), MONTHS) < 1 / 4
    assert_matches_sql(JOBS[job_name](spark, data_dir), job_name, data_dir)


def test_alerts_task_size_is_bounded_with_many_outlets(configure, measure_job):
    configure(MANY_OUTLETS_CONFIG)
    assert max_task_share(measure_job("underperformance_alerts"), ROWS) < 1 / 4


def test_joining_means_of_few_outlets_does_not_shuffle_daily_rows(measure_job):
    assert measure_job("outlet_etl_job").rows_shuffled < 2 * ROWS


def test_outlet_etl_scan_task_size_is_bounded(configure, most_sent):
    configure(MANY_OUTLETS_CONFIG)
    assert most_sent("outlet_etl_job") < ROWS / 2


def test_outlet_reports_writes_partitions_without_sorting(spark, data_dir):
    assert not find_year_sorts(spark, data_dir, "outlet_reports_job")


def test_outlet_reports_task_size_is_bounded_with_many_outlets(
    spark, data_dir, configure, measure_job
):
    configure(MANY_OUTLETS_CONFIG)
    job_name = "outlet_reports_job"
    assert max_task_share(measure_job(job_name), MONTHS) < 1 / 4
    assert_matches_sql(JOBS[job_name](spark, data_dir), job_name, data_dir)


def test_file_restatement_diff_task_size_is_bounded(largest_task):
    assert largest_task("file_restatement_diff") < ROWS / 4


def test_latest_day_upsert_task_size_is_bounded(largest_task):
    assert largest_task("latest_day_upsert") < ROWS / 2


def test_business_reports_writes_partitions_without_sorting(spark, data_dir):
    assert not find_year_sorts(spark, data_dir, "business_reports_job")


def test_business_reports_task_size_is_bounded(largest_task):
    assert largest_task("business_reports_job") < ROWS / 4
