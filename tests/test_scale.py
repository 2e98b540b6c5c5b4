"""Test that queries avoid redundant input scans and task skew from hot keys."""

from datetime import date, datetime, timedelta
from urllib.parse import quote_plus

import pyarrow.parquet as pq
import pytest

from tests import event_log, messy
from tests.building import (
    date_range,
    make_sales_csv,
    message,
    make_event_record,
    make_sale,
    make_upload,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tillsight.jobs import JOBS
from tillsight.operators import uploads
from tillsight.operators.skew import HOT_KEY_ROWS_SETTING
from tillsight.plans.inputs import read_raw_rows

# Maximum number of daily_sales scans per query, covering every query shape.
SCAN_COUNTS = {
    "yoy_growth": 1,
    "mom_report": 1,
    "weekend_premium": 1,
    "executive_summary_text": 1,
    "worst_declining_months": 1,
    "region_chain_rollup": 1,
    "regional_shocks": 1,
    "growth_bridge": 1,
    "missing_day_gaps": 1,
    "outlet_league_table": 1,
    "outlet_pareto_classes": 1,
    "outlet_mix_segments": 1,
    "underperformance": 2,
    "underperformance_alerts": 2,
    "dashboard_kpis": 2,
    "quality_status_counts": 2,
    "keying_error_suspects": 2,
    "chain_peer_shortfall": 2,
    "trailing_baseline_flags": 2,
    "outlet_quality_report": 3,
}
# Queries that shuffle individual rows, not just partial aggregates.
SHUFFLE_QUERIES = [
    "outlet_etl_job",
    "worst_quarters_top5",
    "bad_row_quarantine",
    "latest_day_upsert",
    "trailing_baseline_flags",
    "reporting_lag",
    "chain_peer_shortfall",
    "sampled_revenue_share",
    "file_event_reconciliation",
    "stream_monthly_summary",
    "stream_quality_monitor",
    "stream_underperformance_alerts",
    "stream_arrival_dedup",
    "stream_upload_bursts",
]
FILE_JOBS = [
    "csv_etl_job",
    "upload_to_dashboard_job",
    "upload_triggered_etl_stream",
    "reupload_to_sql_job",
    "combined_sources_job",
]
# Streams that compare each batch with the full history: (name, input table, limit on rows read
# for one late-arriving row). The limits allow for lookups reading whole 512-row pages and for
# alerts depending on up to four years of an outlet's history.
STREAMS_WITH_HISTORY = [
    ("stream_quality_monitor", "daily_sales", 2_000),
    ("stream_underperformance_alerts", "daily_sales", 12_000),
    ("stream_arrival_dedup", "upload_events", 500),
    ("stream_upload_bursts", "upload_events", 2_000),
]
HOT_GROUP_SIZE = 12_000


@pytest.fixture(scope="module")
def spark(start_session, tmp_path_factory):
    start_session().stop()
    session = start_session(
        event_log.event_log_config(tmp_path_factory.mktemp("events"))
    )
    yield session
    session.stop()


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write tables with equal parts duplicates, distinct rows sharing all keys, and unskewed rows."""
    day = date(2023, 1, 1)
    noon = datetime(2023, 1, 1, 12)
    rows = [make_sale(day, outlet_id=1)] * HOT_GROUP_SIZE + [
        make_sale(day, n / 4, outlet_id=2) for n in range(HOT_GROUP_SIZE)
    ]
    rows += [
        make_sale(sale_date, n, outlet_id=n)
        for sale_date in date_range(day, 120)
        for n in range(3, 103)
    ]
    records = [make_event_record("raw/one/x", noon)] * HOT_GROUP_SIZE
    records += [
        make_event_record("raw/two/x", noon + timedelta(seconds=n))
        for n in range(HOT_GROUP_SIZE)
    ]
    records += [make_event_record(f"raw/{n}/x", noon) for n in range(HOT_GROUP_SIZE)]
    filters = [
        {"filter_id": n, "outlet_id": n % 100 if n % 3 else 1}
        for n in range(HOT_GROUP_SIZE)
    ]
    skewed = {
        "daily_sales": rows,
        "upload_events": [message([record]) for record in records],
        "dashboard_filters": filters,
    }
    return write_tables(
        tmp_path_factory.mktemp("skewed"), parts=16, **(messy.tables() | skewed)
    )


@pytest.fixture
def largest_share(spark, as_on_a_cluster, configure):
    """Return a function that measures a query's maximum per-task share of any large shuffle."""
    configure(
        {
            HOT_KEY_ROWS_SETTING: 1000,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.files.minPartitionNum": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )

    def measure_max_share(query):
        stages = event_log.measure_query(spark, query).stages
        return max(
            max(task_rows) / sum(task_rows)
            for task_rows in stages
            if sum(task_rows) >= HOT_GROUP_SIZE
        )

    return measure_max_share


@pytest.mark.parametrize("name", SCAN_COUNTS)
def test_daily_sales_scan_count_is_within_limit(spark, sample_dir, name):
    metrics = event_log.measure_query(spark, lambda: JOBS[name](spark, sample_dir))
    assert (
        1
        <= round(metrics.rows_read / read_raw_rows(spark, sample_dir).count())
        <= SCAN_COUNTS[name]
    )


@pytest.mark.parametrize("name", SHUFFLE_QUERIES)
def test_hot_keys_do_not_cause_task_skew(spark, skewed_dir, largest_share, name):
    assert largest_share(lambda: JOBS[name](spark, skewed_dir)) < 1 / 4


def test_unsalted_join_causes_task_skew(spark, skewed_dir, largest_share):
    df = read_raw_rows(spark, skewed_dir)
    assert (
        largest_share(lambda: df.join(df.groupBy("outlet_id").count(), "outlet_id"))
        > 0.3
    )


def test_outlet_etl_shuffles_unskewed_rows_at_most_twice(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    metrics = event_log.measure_query(
        spark, lambda: JOBS["outlet_etl_job"](spark, sample_dir)
    )
    assert metrics.rows_shuffled < 2.1 * read_raw_rows(spark, sample_dir).count()


@pytest.mark.parametrize("name", FILE_JOBS)
def test_each_file_is_parsed_once(spark, tmp_path, monkeypatch, name):
    upload = make_upload(1, 1, make_sales_csv(100))
    notification = message(
        [
            make_event_record(
                quote_plus(upload["object_key"], "/"), upload["uploaded_at"]
            )
        ]
    )
    data_dir = write_tables(
        tmp_path, sales_files=[upload], upload_events=[notification], daily_sales=[]
    )
    parsed_count = spark.sparkContext.accumulator(0)
    parse_files = uploads.parse_files

    def count_records(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    def parse_and_count(*args):
        parsed_df = parse_files(*args)
        return parsed_df.mapInArrow(count_records, parsed_df.schema)

    monkeypatch.setattr(uploads, "parse_files", parse_and_count)
    JOBS[name](spark, data_dir).collect()
    assert parsed_count.value == 100


@pytest.mark.parametrize("name, table, may_read", STREAMS_WITH_HISTORY)
def test_late_row_does_not_reprocess_full_history(
    spark, sample_dir, tmp_path, record_property, name, table, may_read
):
    history_table = pq.read_table(f"{sample_dir}/{table}.parquet")
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    (data_dir / f"{table}.parquet").mkdir(parents=True)
    pq.write_table(history_table, data_dir / f"{table}.parquet" / "history.parquet")
    JOBS[name](spark, str(data_dir), output_dir)

    if table == "daily_sales":
        late_row = make_sale(
            date(2022, 3, 4),
            outlet_id=history_table["outlet_id"][0].as_py(),
            line_id=-1,
        )
    else:
        sorted_files = pq.read_table(f"{sample_dir}/sales_files.parquet").sort_by(
            "uploaded_at"
        )
        key = quote_plus(sorted_files["object_key"][0].as_py(), "/")
        uploaded_at = sorted_files["uploaded_at"][0].as_py()
        late_row = message(
            [
                make_event_record(key, uploaded_at),
                make_event_record(key, uploaded_at + timedelta(minutes=1)),
            ]
        )
    write_tables(data_dir, **{table: [late_row]})
    # Use limit(0) so that reading the full result doesn't count towards the cost of the batch.
    metrics = event_log.measure_query(
        spark, lambda: JOBS[name](spark, str(data_dir), output_dir).limit(0)
    )
    record_property(
        "rows", (metrics.rows_read, metrics.rows_shuffled, metrics.rows_written)
    )
    assert metrics.rows_read < may_read
    assert (
        metrics.rows_shuffled < len(history_table) / 50 and metrics.rows_written < 400
    )
    assert_matches_sql(JOBS[name](spark, str(data_dir), output_dir), name, data_dir)
