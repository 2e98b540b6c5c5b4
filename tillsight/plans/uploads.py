"""Jobs and queries for uploaded CSV files and their upload notifications.

Each upload is a full snapshot of an outlet's history and supersedes the previous one. Jobs that
only need the files also accept a directory of CSV files as ``data_dir``. Jobs that only need the
notifications also accept a directory of JSON files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import FILE_KEY, OUTLET_KEY
from tillsight.operators import notifications, quality, uploads
from tillsight.operators.enrich import rounded_sales, unrounded_sales
from tillsight.operators.periods import group_by_year
from tillsight.plans import processing
from tillsight.plans.inputs import read_upload_messages, read_uploaded_files
from tillsight.sources import report_files, storage
from tillsight.sources.tables import read_table


def csv_etl_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run quality checks on each outlet's latest upload and publish the files that pass.

    If an outlet's latest file fails, nothing is published for it; there is no fallback to an older
    file. Returns each outlet's outcome, with its row count and sales from the written daily table.
    """
    write = processing.folder_writer(
        output_dir or storage.new_scratch_path(spark, "csv-etl")
    )
    files = uploads.get_latest_files_with_text(read_uploaded_files(spark, data_dir))
    runs, daily_sales = _process_files(files, write)
    published_totals = daily_sales.groupBy(*FILE_KEY).agg(
        F.count("*").alias("published_rows"),
        unrounded_sales(daily_sales).alias("published_sales"),
    )
    outcomes = runs.select(*FILE_KEY, "total_records", "outcome")
    return outcomes.join(published_totals, list(FILE_KEY), "left").fillna(
        0, ["published_rows"]
    )


def upload_to_dashboard_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from upload notifications to the dashboard's annual sales.

    Each notified file is validated once, regardless of duplicate notifications, and each outlet's
    latest passing file is published. Returns the annual sales read back from the CSV export.
    """
    output_dir = output_dir or storage.new_scratch_path(spark, "upload-to-dashboard")
    write = processing.folder_writer(output_dir)
    file_metadata = read_table(spark, data_dir, "sales_files").drop("csv_text")
    messages = read_table(spark, data_dir, "upload_events")
    notified_files = write(
        "announced_files", notifications.filter_notified_files(file_metadata, messages)
    )

    _, daily_sales = _process_files(
        read_uploaded_files(spark, data_dir).join(notified_files, "file_id", "semi"),
        write,
    )

    annual_sales = group_by_year(
        daily_sales.filter("sale_year BETWEEN 1 AND 9999")
    ).agg(
        F.count_distinct(*OUTLET_KEY).alias("outlets"),
        F.count("*").alias("days"),
        rounded_sales(daily_sales).alias("annual_sales"),
    )
    export_dir = storage.join_path(output_dir, "exports")
    report_files.export_report(annual_sales, export_dir, "annual_sales")
    return report_files.load_report(spark, export_dir, "annual_sales")


def upload_trigger_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Request a job run for each message whose first record reports a new raw file.

    Requests are appended to ``run_requests``, skipping messages that already have one. Returns the
    trigger decision for every message. A message missing its bucket or key is marked invalid and
    does not fail the job.
    """
    path = storage.join_path(
        output_dir or storage.new_scratch_path(spark, "upload-trigger"), "run_requests"
    )
    decisions = notifications.trigger_decisions(read_upload_messages(spark, data_dir))
    requests = notifications.run_requests(decisions)
    if storage.exists(spark, path):
        existing_requests = storage.read_parquet_table(spark, path, requests.schema)
        requests = requests.join(existing_requests, "message_id", "anti")
    requests.write.mode("append").parquet(path)
    return decisions


def csv_files_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded files into typed rows, using each file's own header.

    Missing fields, empty fields and numeric fields that aren't plain numbers become null.
    ``well_formed`` indicates whether a record's field count matches its header.
    """
    records = uploads.parse_files(
        read_uploaded_files(spark, data_dir), ["file_id"], exact=False
    )
    column_renames = {"sale_year": "year", "sale_month": "month"}
    return records.drop("extra_columns").withColumnsRenamed(column_renames)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each uploaded file from all of its values.

    Surfaces schema drift, such as an unexpected column or non-numeric amounts, before a run fails.
    """
    return uploads.infer_schemas(read_uploaded_files(spark, data_dir))


def file_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days each upload adds, removes or changes relative to the outlet's previous one.

    Days are matched on the raw date string, and amounts are compared numerically.
    """
    return uploads.restatement_diff(read_uploaded_files(spark, data_dir))


def file_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored file had zero, one or multiple notifications, and their delay.

    A file with no notification has not triggered a run.
    """
    return notifications.reconcile_files(
        read_table(spark, data_dir, "sales_files"),
        read_table(spark, data_dir, "upload_events"),
    )


def _process_files(
    files: DataFrame, write: processing.TableWriter
) -> tuple[DataFrame, DataFrame]:
    """Validate the files and publish each outlet's latest passing one, parsing each file once.

    Returns the written run outcomes and the written daily table.
    """
    with storage.staged(uploads.parse_files(files), "records") as records:
        runs = processing.write_check_results(
            uploads.check_uploads(records, files), write, FILE_KEY
        ).runs
        latest_passing_files = uploads.get_latest_files(
            runs.filter(quality.has_passed())
        )
        daily_sales = uploads.enrich_uploads(records, latest_passing_files)
        return runs, processing.publish(daily_sales, write, FILE_KEY).daily_enriched
