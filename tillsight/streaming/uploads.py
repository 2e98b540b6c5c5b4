"""Streaming ETL: each upload triggers a run, and each outlet's latest passing run is published.

One job is triggered by new files and the other by their storage notifications. Both maintain the
tables in :mod:`tillsight.sources.published`.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import FILE_KEY, OUTLET_KEY
from tillsight.functions.columns import sum_aggregates
from tillsight.operators import notifications, quality, uploads
from tillsight.operators.dashboard import coloured_checks
from tillsight.operators.enrich import unrounded_sales
from tillsight.operators.lookups import filter_by_keys, push_down_filter
from tillsight.operators.skew import salted_join, repartition_for_parallelism
from tillsight.plans import processing
from tillsight.session import run_concurrently
from tillsight.sources import catalog, csv_folder
from tillsight.sources.load_log import LOAD_COLUMN
from tillsight.sources.published import OUTLET_RUNS, add_load, outlet_runs, read_loads
from tillsight.sources.storage import (
    join_path,
    exists,
    full_uri,
    staged,
    new_scratch_path,
)
from tillsight.sources.tables import has_table, read_table, stream_table
from tillsight.streaming.notifications import stream_messages
from tillsight.streaming.runner import run_stream

NO_FILE = "no_file"
# Sort order for an outlet's notification-triggered runs; the latest run sorts last.
_REQUEST_ORDER = ("received_at", "message_id", "file_id")


def upload_triggered_etl_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Validate every incoming file and publish each outlet's latest passing file.

    A failing file replaces the outlet's quality report but leaves its published rows unchanged.
    Reads the ``sales_files`` table in ``data_dir`` if present, or else watches for new CSV files;
    for files overwritten in place, see ``reupload_to_sql_job``. If ``database`` is set, the tables
    are kept registered there. Returns each outlet's run counts and the source files of its tables.
    """
    from_table = has_table(spark, data_dir, "sales_files")

    def process_files(batch: DataFrame, load_id: str, target_dir: str) -> None:
        if not from_table:
            csv_folder.validate_unique_outlet_ids(spark, data_dir)
            batch = batch.union(
                _find_unprocessed_empty_files(spark, data_dir, target_dir)
            )
        with staged(
            uploads.parse_files(repartition_for_parallelism(batch, "file_id")),
            "records",
        ) as records:
            checks = uploads.check_uploads(records, batch)
            runs = _next_load_writer(spark, target_dir)("run_outcomes", checks)
            _publish_latest_runs(
                runs, runs, records, uploads.UPLOAD_ORDER, load_id, target_dir
            )

    if from_table:
        files = stream_table(spark, data_dir, "sales_files")
    else:
        files = csv_folder.stream_csv_folder(spark, data_dir)
    register_tables = (
        partial(catalog.register_published, spark, database) if database else None
    )
    outlets = run_stream(
        OUTLET_RUNS, files, process_files, output_dir, interval, after=register_tables
    )
    return outlets.select(
        *OUTLET_KEY,
        "runs",
        "failed_runs",
        F.col("newest.file_id").alias("report_file_id"),
        F.col("published.file_id").alias("published_file_id"),
        F.col("published.total_records").alias("published_rows"),
        F.col("published.sales").alias("published_sales"),
    )


def reupload_to_sql_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    database: str = "tillsight_uploads",
) -> DataFrame:
    """Run the ETL on the file referenced by each notification and expose the results to SQL.

    Every message whose first record references a raw file triggers a run, including redeliveries.
    The run reads the object as of the message's receipt time. Without a ``sales_files`` table, the
    object key is a path under ``data_dir``, so an overwritten file is reprocessed on notification.

    After every batch, the four tables in ``database`` hold each outlet's latest quality report and
    the rows from its latest passing run. Returns every run's outcome, with the row count and sales
    from that run that are still visible in SQL.
    """
    output_dir = output_dir or new_scratch_path(spark, "reuploads")
    process_batch = partial(_process_requests, data_dir)
    requests = notifications.requested_runs(stream_messages(spark, data_dir))
    register_tables = partial(catalog.register_published, spark, database)
    outlets = run_stream(
        OUTLET_RUNS,
        requests,
        process_batch,
        output_dir,
        interval,
        after=register_tables,
    )
    daily_sales = spark.table(catalog.qualified_name(database, "daily_enriched"))
    live_totals = daily_sales.groupBy(*OUTLET_KEY).agg(
        F.count("*").alias("live_rows"),
        unrounded_sales(daily_sales).alias("live_sales"),
    )
    live_runs = outlets.select(*OUTLET_KEY, "published.message_id").join(
        live_totals, list(OUTLET_KEY)
    )
    runs = read_loads(spark, output_dir, "runs").select(
        "message_id", "file_id", "outcome"
    )
    return runs.join(live_runs.drop(*OUTLET_KEY), "message_id", "left").fillna(
        0, ["live_rows"]
    )


def _find_unprocessed_empty_files(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Return unprocessed zero-byte files, which trigger a batch but contribute no rows to it."""
    files = csv_folder.read_empty_files(spark, data_dir)
    if not outlet_runs(spark, output_dir).version():
        return files
    return files.join(read_loads(spark, output_dir, "run_outcomes"), "file_id", "anti")


def _process_requests(
    data_dir: str, batch: DataFrame, load_id: str, output_dir: str
) -> None:
    """Process a batch of run requests, parsing each referenced file only once."""
    files, requests = _resolve_requested_files(batch, data_dir)
    with ExitStack() as stack:
        requests = stack.enter_context(staged(requests, "requests"))
        resolved = requests.filter("file_id IS NOT NULL")
        candidates = repartition_for_parallelism(
            push_down_filter(files, resolved, "file_id"), "file_id"
        )
        requested_files = filter_by_keys(candidates, resolved, ["file_id"])
        records = stack.enter_context(
            staged(uploads.parse_files(requested_files), "records")
        )
        checks = stack.enter_context(
            staged(uploads.check_uploads(records, requested_files), "checks")
        )

        outcomes = checks.select(*FILE_KEY, "outcome", "total_records", "sales")
        runs = salted_join(requests, outcomes, ["file_id"], "left").fillna(
            NO_FILE, ["outcome"]
        )
        runs = _next_load_writer(batch.sparkSession, output_dir)("runs", runs)
        runs_with_file = runs.filter("file_id IS NOT NULL")
        _publish_latest_runs(
            runs_with_file, checks, records, _REQUEST_ORDER, load_id, output_dir
        )


def _resolve_requested_files(
    requests: DataFrame, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all stored files, and the requests with their ``file_id`` (null if unresolved)."""
    spark = requests.sparkSession
    if has_table(spark, data_dir, "sales_files"):
        files = read_table(spark, data_dir, "sales_files")
        return files, notifications.with_file_at_receipt(requests, files)
    # A directory holds only one version of each file, so read it regardless of when it was written.
    raw_dir = join_path(data_dir, notifications.RAW_FOLDER)
    source_dir = raw_dir if exists(spark, raw_dir) else data_dir
    files = csv_folder.read_csv_folder(spark, source_dir, may_be_empty=True)
    relative_key = F.substr(
        "object_key", F.lit(len(full_uri(spark, data_dir).rstrip("/")) + 2)
    )
    file_lookup = files.select(relative_key.alias("object_key"), "file_id")
    return files, salted_join(requests, file_lookup, ["object_key"], "left")


def _next_load_writer(spark: SparkSession, output_dir: str) -> processing.TableWriter:
    return partial(add_load, output_dir, outlet_runs(spark, output_dir).version())


def _publish_latest_runs(
    runs: DataFrame,
    checks: DataFrame,
    records: DataFrame,
    order_by: Sequence[str],
    load_id: str,
    output_dir: str,
) -> None:
    """Write the outputs of the runs that are now their outlet's latest by ``order_by``, then commit.

    ``checks`` has one row per file in ``runs``, and ``records`` has those files' parsed records.
    """
    spark = runs.sparkSession
    table = outlet_runs(spark, output_dir)
    write_table = _next_load_writer(spark, output_dir)
    load_number = table.version()
    outlets = _aggregate_by_outlet(
        table.with_stored(_to_outlet_runs(runs, order_by, load_number))
    )

    def filter_checks_by_run(run_col: str) -> DataFrame:
        latest_runs = outlets.select(f"{run_col}.*").filter(
            F.col(LOAD_COLUMN) == load_number
        )
        return checks.join(latest_runs, "file_id", "semi")

    report = coloured_checks(quality.report(filter_checks_by_run("newest"), FILE_KEY))
    daily_sales = uploads.enrich_uploads(records, filter_checks_by_run("published"))
    run_concurrently(
        spark,
        lambda: write_table("quality_reports", report),
        lambda: processing.publish(daily_sales, write_table, FILE_KEY),
    )
    table.replace(load_id, outlets)


def _to_outlet_runs(
    runs: DataFrame, order_by: Sequence[str], load_number: int
) -> DataFrame:
    """Convert each run to a single-run ``outlet_runs`` row, ready to be aggregated by outlet."""
    run_fields = [*order_by, F.lit(load_number).alias(LOAD_COLUMN)]
    return runs.select(
        *OUTLET_KEY,
        F.lit(1).alias("runs"),
        (~quality.has_passed()).cast("int").alias("failed_runs"),
        F.struct(*run_fields).alias("newest"),
        F.when(
            quality.has_passed(), F.struct(*run_fields, "total_records", "sales")
        ).alias("published"),
    )


def _aggregate_by_outlet(outlet_runs: DataFrame) -> DataFrame:
    return outlet_runs.groupBy(*OUTLET_KEY).agg(
        *sum_aggregates("runs", "failed_runs"),
        F.max("newest").alias("newest"),
        F.max("published").alias("published"),
    )
