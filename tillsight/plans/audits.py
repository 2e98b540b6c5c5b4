"""Data quality audits of the raw rows, and the job that quarantines invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.exact import cast_decimals_to_double
from tillsight.operators import audits
from tillsight.operators.quarantine import with_quarantine_reason
from tillsight.plans.inputs import read_raw_rows
from tillsight.sources import storage


def bad_row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that would fail a critical check, so that the rest can be published.

    If an outlet sent a date more than once, the latest line is kept. A single write overwrites both
    ``screened/verdict=clean`` and ``screened/verdict=quarantined``, so together they always contain
    exactly the input rows. Returns the quarantined rows with their reasons.
    """
    output_path = storage.join_path(
        output_dir or storage.new_scratch_path(spark, "quarantine"), "screened"
    )
    screened = with_quarantine_reason(read_raw_rows(spark, data_dir))
    verdict = F.when(F.isnull("reason"), "clean").otherwise("quarantined")
    written = storage.write_table(
        screened.withColumn("verdict", verdict), output_path, ["verdict"]
    )
    for partition in ("verdict=clean", "verdict=quarantined"):
        partition_path = storage.join_path(output_path, partition)
        if not storage.exists(spark, partition_path):
            storage.write_table(
                storage.empty_table(spark, screened.schema), partition_path
            )
    quarantined = written.filter("verdict = 'quarantined'")
    return quarantined.select("line_id", "outlet_id", "datum", "reason")


def calendar_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose date is unparseable or inconsistent with their year, month or weekday.

    Reports rely on those three columns, so these lines are attributed to the wrong period. Returns
    one row per line and mismatch, with the expected value derived from the date.
    """
    return audits.calendar_mismatches(read_raw_rows(spark, data_dir))


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing dates between each outlet's first and last reported day."""
    return audits.missing_day_gaps(read_raw_rows(spark, data_dir))


def reporting_lag(
    spark: SparkSession, data_dir: str, late_after_days: int = 30
) -> DataFrame:
    """Measure reporting lag and count late-arriving sales days, per chain and year.

    Only the first line per outlet and day is used, so restatements don't count as late arrivals.
    """
    return audits.reporting_lag(read_raw_rows(spark, data_dir), late_after_days)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much restatements have changed each month's originally reported portfolio sales.

    This indicates how reliable a newly reported monthly total is. Months derive from ``datum``.
    """
    return cast_decimals_to_double(
        audits.restatement_impact(read_raw_rows(spark, data_dir))
    )


def closure_periods(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find each outlet's streaks of current days with zero sales.

    These explain zero-sales warnings: a long streak is a closure, while isolated days are holidays.
    """
    return audits.closure_periods(read_raw_rows(spark, data_dir), min_days)


def product_code_outages(
    spark: SparkSession, data_dir: str, min_days: int = 7
) -> DataFrame:
    """Find each outlet's streaks of current days on which a product code's amount is missing.

    These days have a null total and are excluded from sales metrics, yet pass every quality check.
    """
    return audits.product_code_outages(read_raw_rows(spark, data_dir), min_days)


def keying_error_suspects(
    spark: SparkSession, data_dir: str, min_factor: int = 15
) -> DataFrame:
    """Find outlier amounts that are many times the outlet's typical sales for the product code.

    A mistyped amount passes the quality gate and inflates the mean used to flag all other days.
    Returns one row per line and product code.
    """
    return cast_decimals_to_double(
        audits.keying_error_suspects(read_raw_rows(spark, data_dir), min_factor)
    )
