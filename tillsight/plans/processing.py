"""Shared ETL stages: validate runs, write quality reports and publish the runs that pass.

A run is the unit that passes or fails as a whole: the entire table, an outlet or an uploaded
file. ``group_cols`` is its key. Each stage processes all runs together, in the same Spark jobs.
Every table is overwritten from deterministic input, so jobs are idempotent and safe to rerun.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import OUTLET_KEY
from tillsight.operators import periods, quality
from tillsight.operators.dashboard import coloured_checks
from tillsight.operators.enrich import enrich
from tillsight.operators.skew import (
    find_hot_keys_from_counts,
    shuffles_sized_for,
    split_by_hot_keys,
)
from tillsight.sources import storage

logger = logging.getLogger(__name__)

PARTITION_COLUMNS = {"daily_enriched": ("year_folder",)}
# The source year is unvalidated. Years in this range get a partition each; the rest go to 0.
_FOLDER_YEARS = (1990, 2099)

# Writes a DataFrame to the named table and returns the table read back from storage.
TableWriter = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class CheckResults:
    """Stored quality check results: one outcome row and nine report rows per run."""

    runs: DataFrame
    report: DataFrame


@dataclass(frozen=True)
class PublishedTables:
    """The processed tables, as read back after publishing."""

    daily_enriched: DataFrame
    monthly_summary: DataFrame
    mom_trends: DataFrame


class QualityGateError(ValueError):
    """Raised when a run fails a critical check. The report is written, but nothing is published."""

    def __init__(self, outcome: str, check_results: CheckResults):
        super().__init__(f"The quality gate halted the run: {outcome}")
        self.outcome = outcome
        self.checked = check_results


def folder_writer(output_dir: str, compact: bool = False) -> TableWriter:
    """Return a writer that overwrites each table as Parquet at ``output_dir/<name>``."""

    def write(name: str, df: DataFrame) -> DataFrame:
        partition_cols = PARTITION_COLUMNS.get(name, ())
        year = F.col("sale_year")
        partition_exprs = dict.fromkeys(
            partition_cols, F.when(year.between(*_FOLDER_YEARS), year).otherwise(0)
        )
        path = storage.join_path(output_dir, name)
        return storage.write_table(
            df.withColumns(partition_exprs), path, partition_cols, compact
        )

    return write


def write_check_results(
    runs_df: DataFrame, write: TableWriter, group_cols: Sequence[str] = ()
) -> CheckResults:
    """Write ``run_outcomes`` and ``quality_reports`` for both passed and failed runs."""
    outcomes_df = write("run_outcomes", runs_df)
    report_df = coloured_checks(quality.report(outcomes_df, group_cols))
    return CheckResults(outcomes_df, write("quality_reports", report_df))


def publish(
    enriched_df: DataFrame, write: TableWriter, group_cols: Sequence[str] = ()
) -> PublishedTables:
    """Write the enriched daily, monthly and trend tables, deriving each from the previous one."""
    daily_df = write("daily_enriched", enriched_df)
    monthly_df = periods.monthly_summary(daily_df, group_cols)
    monthly_df = write(
        "monthly_summary",
        monthly_df if group_cols else sort_into_single_partition(monthly_df),
    )
    return PublishedTables(
        daily_df,
        monthly_df,
        write("mom_trends", periods.mom_trends(monthly_df, group_cols)),
    )


def sort_into_single_partition(monthly_df: DataFrame) -> DataFrame:
    """Sort by year and month in one partition. Twelve rows a year need no distributed sort."""
    return monthly_df.repartition(1).sortWithinPartitions("year", "month")


def run_portfolio(
    raw_df: DataFrame, output_dir: str
) -> tuple[CheckResults, PublishedTables]:
    """Validate and publish all rows as a single run.

    If the run fails the quality gate, :class:`QualityGateError` is raised after the report is
    written, and previously published tables are left unchanged.
    """
    write = folder_writer(output_dir)
    check_results = write_check_results(quality.check_runs(raw_df), write)
    outcome = check_results.runs.select("outcome").first()["outcome"]
    if outcome != quality.PASSED:
        logger.error(
            "Nothing is published in %s: the quality gate found %s", output_dir, outcome
        )
        raise QualityGateError(outcome, check_results)
    return check_results, publish(enrich(raw_df, baselines=check_results.runs), write)


def run_per_outlet(
    raw_df: DataFrame, output_dir: str
) -> tuple[CheckResults, PublishedTables]:
    """Process each outlet with its own mean, report and quality gate; publish those that pass."""
    write = folder_writer(output_dir)
    with shuffles_sized_for(raw_df):
        check_results = write_check_results(
            quality.check_runs(raw_df, OUTLET_KEY), write, OUTLET_KEY
        )
        passed_df, failed_df = map(
            check_results.runs.where, (quality.has_passed(), ~quality.has_passed())
        )
        # Filter out failed hot-key outlets early to avoid skew; the join only drops them post-shuffle.
        candidates_df = split_by_hot_keys(
            raw_df, find_hot_keys_from_counts(failed_df, OUTLET_KEY, "total_records")
        ).ordinary
        return check_results, publish(
            enrich(candidates_df, OUTLET_KEY, baselines=passed_df), write, OUTLET_KEY
        )
