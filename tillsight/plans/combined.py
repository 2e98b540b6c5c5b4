"""Combine outlets' loaded rows and uploaded files into a single daily table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import FILE_KEY, OUTLET_KEY, TOTAL
from tillsight.functions.columns import first_matching_label
from tillsight.functions.dates import parse_day
from tillsight.operators import quality, uploads
from tillsight.operators.enrich import enrich, unrounded_sales, with_totals
from tillsight.operators.periods import group_by_calendar_month
from tillsight.operators.skew import (
    find_hot_keys,
    estimate_sort_partitions,
    split_by_hot_keys,
)
from tillsight.operators.versions import LOAD_ORDER, OUTLET_DAY, last_per_key
from tillsight.plans.inputs import read_uploaded_files
from tillsight.plans.processing import folder_writer
from tillsight.session import run_concurrently
from tillsight.sources.storage import staged, new_scratch_path
from tillsight.sources.tables import read_table

FROM_ROWS, FROM_FILE = "rows", "file"


def combined_sources_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the loaded rows with each outlet's latest valid file into one validated daily table.

    Files that fail the quality gate go to ``failed_files``, and rows with a negative total or an
    unparseable date go to ``rejected_rows``, each with a ``reason``. The remaining rows are
    deduplicated by outlet and day, keeping the latest loaded row or else the file's last record,
    then enriched and written to ``daily_enriched``. Returns that table's outlet count, day count
    and sales per source and month.
    """
    write = folder_writer(
        output_dir or new_scratch_path(spark, "combined-sources"), compact=True
    )
    files = read_uploaded_files(spark, data_dir)
    with (
        staged(uploads.parse_files(files), "records", compact=True) as records,
        staged(uploads.check_uploads(records, files), "checks") as checks,
    ):
        failed = checks.filter(~quality.has_passed()).select(
            *FILE_KEY, F.col("outcome").alias("reason")
        )
        latest_valid_files = uploads.get_latest_files(
            checks.filter(quality.has_passed())
        )
        loaded = read_table(spark, data_dir, "daily_sales")
        uploaded = records.join(latest_valid_files, "file_id", "semi")
        deduplicated = _deduplicate_sources(loaded, uploaded)
        rejected = _with_rejection_reason(
            _union_sources(
                _filter_rejected_rows(loaded), _filter_rejected_rows(uploaded)
            )
        )
        days, *_ = run_concurrently(
            spark,
            lambda: write(
                "daily_enriched", enrich(deduplicated, OUTLET_KEY, partitioned=True)
            ),
            lambda: write("rejected_rows", rejected),
            lambda: write("failed_files", failed),
        )
    return group_by_calendar_month(days, ["source"]).agg(
        F.count_distinct(*OUTLET_KEY).alias("outlets"),
        F.count("*").alias("days"),
        unrounded_sales(days).alias("sales"),
    )


def _deduplicate_sources(loaded: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Return one valid row per outlet and ``day`` across both sources, partitioned by outlet.

    Each source is shuffled once, before the union, because amounts use much wider types in the
    common schema. Loaded rows of hot outlets are deduplicated first. An outlet's uploaded records
    need no skew handling because they come from a single file, which fits in one task.
    """
    ordinary, hot = map(
        _filter_valid_rows, split_by_hot_keys(loaded, find_hot_keys(loaded, OUTLET_KEY))
    )
    hot_latest = last_per_key(_with_day(hot), OUTLET_DAY, LOAD_ORDER).drop("day")
    sources = ordinary.unionByName(hot_latest).select(
        loaded.columns
    ), _filter_valid_rows(uploaded)
    num_partitions = estimate_sort_partitions(loaded, uploaded)
    rows = _union_sources(
        *(source.repartition(num_partitions, *OUTLET_KEY) for source in sources)
    )
    # Uploaded records have a null loaded_at, so loaded rows take precedence.
    return last_per_key(_with_day(rows), OUTLET_DAY, (*LOAD_ORDER, "record_no"))


def _union_sources(loaded: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Union both inputs, tagging each row with its ``source``. Missing columns become null."""
    return loaded.withColumn("source", F.lit(FROM_ROWS)).unionByName(
        uploaded.withColumn("source", F.lit(FROM_FILE)), allowMissingColumns=True
    )


def _with_rejection_reason(rows: DataFrame) -> DataFrame:
    """Add the parsed ``day`` and a rejection ``reason``, which is null for valid rows."""
    rejection_rules = {
        "negative_sales": F.col(TOTAL) < 0,
        "unreadable_date": F.isnull("day"),
    }
    prepared = _with_day(with_totals(rows))
    return prepared.select(
        *rows.columns, "day", first_matching_label(rejection_rules).alias("reason")
    )


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", parse_day("datum"))


def _filter_valid_rows(rows: DataFrame) -> DataFrame:
    return _with_rejection_reason(rows).filter("reason IS NULL").select(rows.columns)


def _filter_rejected_rows(rows: DataFrame) -> DataFrame:
    return (
        _with_rejection_reason(rows).filter("reason IS NOT NULL").select(rows.columns)
    )
