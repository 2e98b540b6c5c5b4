"""The nine data quality checks for a run, and the quality gate that controls publishing.

Three checks are critical and FAIL on any violation: null dates, negative totals and duplicate
dates within an outlet. Ten or more zero-sales days produce a WARN, which never blocks a run.
The other five checks are informational. The gate also rejects runs with fewer than 100 records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import MIN_RECORDS, OUTLET_KEY, TOTAL, ZERO_SALES_WARNING_DAYS
from tillsight.functions.columns import first_matching_label
from tillsight.functions.dates import parse_day
from tillsight.functions.exact import rounded_ratio
from tillsight.operators import enrich
from tillsight.operators.skew import (
    find_hot_keys,
    estimate_sort_partitions,
    split_by_hot_keys,
)

# All checks, in report order.
CHECKS = (
    "total_records",
    "null_dates",
    "negative_sales",
    "zero_sales_days",
    "duplicate_dates",
    "date_range_start",
    "date_range_end",
    "avg_daily_sales",
    "underperforming_days",
)
# Checks that block a run on any violation. The gate reports the first failure in this order.
CRITICAL_CHECKS = ("null_dates", "negative_sales", "duplicate_dates")
# Row-level checks, whose counts are additive across loads.
ROW_CHECKS = ("total_records", "null_dates", "negative_sales", "zero_sales_days")
# Maps each count column to the status it counts.
COUNTED_STATUSES = {"passed": "PASS", "failed": "FAIL", "warnings": "WARN"}
PASSED = "passed"
TOO_FEW_RECORDS = "too_few_records"


def row_check_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``ROW_CHECKS``."""
    return [
        F.count("*").alias("total_records"),
        F.count_if(F.isnull("datum")).alias("null_dates"),
        F.count_if(F.col(TOTAL) < 0).alias("negative_sales"),
        F.count_if(F.col(TOTAL) == 0).alias("zero_sales_days"),
    ]


def check_runs(raw_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per run with its check results, baseline and quality gate ``outcome``.

    A regular run is shuffled once and checked in a single task. Hot-key runs and whole-table
    checks use aggregations instead, which avoids moving all of their rows to one partition.
    """
    if not by:
        return _with_average(_with_outcome(_measure_hot_runs(raw_df, by)))
    regular_df, hot_df = split_by_hot_keys(raw_df, find_hot_keys(raw_df, by))
    daily_df = enrich.with_totals(regular_df).repartition(
        estimate_sort_partitions(raw_df), *by
    )
    metrics_df = _measure_regular_runs(daily_df, by)
    return _with_average(
        _with_outcome(metrics_df.unionByName(_measure_hot_runs(hot_df, by)))
    )


def check_preaggregated(preaggregated_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Like :func:`check_runs`, for a single run pre-aggregated with :func:`row_check_aggregates`.

    ``raw_df`` is read only for the date checks.
    """
    flagged_days = F.sum(F.when(enrich.is_flagged(), F.col("total_records")))
    metrics_df = preaggregated_df.agg(
        *(F.zeroifnull(F.sum(check)).alias(check) for check in ROW_CHECKS),
        F.zeroifnull(flagged_days).alias("underperforming_days"),
        F.sum(TOTAL).alias("baseline_sales"),
        F.sum("days_with_total").alias("baseline_days"),
    )
    return _with_average(_with_outcome(_join_date_checks(metrics_df, raw_df, by=())))


def check_files(daily_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Like :func:`check_runs`, with one run per file in ``files_df``, including empty files.

    Each file is stored as a single value in one row, so it is known to fit in one task. The result
    also includes each file's unrounded ``sales``.
    """
    sales = enrich.unrounded_sales(daily_df).alias("sales")
    partitioned_df = daily_df.drop(*OUTLET_KEY).repartition(
        estimate_sort_partitions(daily_df), "file_id"
    )
    metrics_df = _measure_regular_runs(partitioned_df, ["file_id"], sales)
    count_cols = [
        *ROW_CHECKS,
        "duplicate_dates",
        "underperforming_days",
        "baseline_days",
    ]
    runs_df = files_df.join(metrics_df, "file_id", "left").fillna(0, count_cols)
    return _with_average(_with_outcome(runs_df))


def report(
    runs_df: DataFrame, keep_cols: Sequence[str] = (), extended: bool = False
) -> DataFrame:
    """Unpivot each checked run into nine rows of ``check_name``, string ``result`` and ``status``.

    An ``extended`` report adds two more rows: ``min_records`` fails if the run has too few
    records for the quality gate, and ``missing_totals`` counts the rows with a missing amount.
    """
    results = {check: F.col(check) for check in CHECKS}
    # Strip one trailing zero to format the average as 41.25, 41.2 or 41.0.
    results["avg_daily_sales"] = F.regexp_replace("avg_daily_sales", "0$", "")
    statuses = _graded_statuses()
    if extended:
        record_count = F.col("total_records")
        results |= {
            "min_records": record_count,
            "missing_totals": record_count - F.col("baseline_days"),
        }
        statuses["min_records"] = F.when(record_count >= MIN_RECORDS, "PASS").otherwise(
            "FAIL"
        )
    check_structs = (
        F.struct(
            F.lit(check).alias("check_name"),
            result.cast("string").alias("result"),
            statuses.get(check, F.lit("INFO")).alias("status"),
        )
        for check, result in results.items()
    )
    return runs_df.select(*keep_cols, F.inline(F.array(*check_structs)))


def status_counts(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the PASS, FAIL and WARN statuses of each run and report its first failure, if any.

    No graded check needs the mean, so this is cheaper than :func:`check_runs`.
    """
    runs_df = _with_outcome(
        _join_date_checks(
            daily_df.groupBy(*by).agg(*row_check_aggregates()), daily_df, by
        )
    )
    statuses = F.array(*_graded_statuses().values())

    def count_status(target_status: str) -> Column:
        return F.size(F.filter(statuses, lambda status: status == target_status))

    return runs_df.select(
        *by,
        *(
            count_status(status).alias(column)
            for column, status in COUNTED_STATUSES.items()
        ),
        F.nullif("outcome", F.lit(PASSED)).alias("first_failure"),
        has_passed().alias("publishable"),
    )


def has_passed() -> Column:
    """Return a predicate for runs that passed the quality gate and may be published."""
    return F.col("outcome") == PASSED


def worst_status() -> Column:
    """Return the most severe status among the graded checks: FAIL, then WARN, then PASS."""
    statuses = F.array(*_graded_statuses().values())
    has_status = {
        status: F.array_contains(statuses, status) for status in ("FAIL", "WARN")
    }
    return first_matching_label(has_status).otherwise("PASS")


def _graded_statuses() -> dict[str, Column]:
    critical_statuses = {
        check: F.when(F.col(check) == 0, "PASS").otherwise("FAIL")
        for check in CRITICAL_CHECKS
    }
    below_threshold = F.col("zero_sales_days") < ZERO_SALES_WARNING_DAYS
    return critical_statuses | {
        "zero_sales_days": F.when(below_threshold, "PASS").otherwise("WARN")
    }


def _measure_regular_runs(
    daily_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the baseline, flags and checks in one shuffle, for runs that each fit in one task."""
    outlet_keys = [
        key for key in OUTLET_KEY if key in daily_df.columns and key not in by
    ]
    date_window = Window.partitionBy(*by).orderBy(*outlet_keys, "datum")
    run_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    date_rank = F.dense_rank().over(date_window)
    with_baseline_df = daily_df.withColumns(
        {**enrich.baseline_over(run_window), "text_number": date_rank}
    )
    metrics_df = (
        enrich.flag_performance(with_baseline_df)
        .withColumn("day", parse_day("datum"))
        .groupBy(*by)
        .agg(
            *row_check_aggregates(),
            *_sales_check_aggregates(daily_df),
            _date_stats(F.max("text_number")),
            *extra_aggs,
        )
    )
    return _unpack_date_stats(metrics_df)


def _measure_hot_runs(raw_df: DataFrame, by: Sequence[str]) -> DataFrame:
    daily_df = enrich.enrich(raw_df, by)
    metrics_df = daily_df.groupBy(*by).agg(
        *row_check_aggregates(), *_sales_check_aggregates(daily_df)
    )
    return _join_date_checks(metrics_df, raw_df, by)


def _sales_check_aggregates(daily_df: DataFrame) -> list[Column]:
    flagged_days = F.count_if(enrich.is_flagged()).alias("underperforming_days")
    return [flagged_days, *enrich.baseline_of_group(daily_df)]


def _date_stats(distinct_count: Column) -> Column:
    """Return an aggregate struct with the distinct date string count and the min and max dates."""
    return F.struct(
        distinct_count.alias("texts"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    ).alias("dates")


def _unpack_date_stats(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumns(
        {
            "duplicate_dates": F.col("total_records") - F.col("dates.texts"),
            "date_range_start": F.col("dates.first"),
            "date_range_end": F.col("dates.last"),
        }
    ).drop("dates")


def _join_date_checks(
    metrics_df: DataFrame, raw_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the date checks for each run, shuffling only the keys and date strings.

    Duplicate dates are counted per outlet, even when a run spans multiple outlets.
    """
    keys = [key for key in raw_df.columns if key in (*by, *OUTLET_KEY)]
    dates_df = raw_df.select(*keys, "datum")
    if keys and not by:
        # Duplicates are rare, so map-side deduplication is only worth the memory for hot outlets.
        regular_df, hot_df = split_by_hot_keys(dates_df, find_hot_keys(dates_df, keys))
        combined_df = regular_df.unionByName(hot_df.distinct())
        dates_df = combined_df.repartition(
            estimate_sort_partitions(raw_df), *dates_df.columns
        )
    dates_df = dates_df.distinct().withColumn("day", parse_day("datum"))
    stats_df = dates_df.groupBy(*by).agg(_date_stats(F.count("*")))
    joined_df = (
        metrics_df.join(stats_df, list(by))
        if by
        else metrics_df.withColumn("dates", stats_df.scalar())
    )
    return _unpack_date_stats(joined_df)


def _with_average(runs_df: DataFrame) -> DataFrame:
    return runs_df.withColumn(
        "avg_daily_sales", rounded_ratio(*enrich.BASELINE_COLUMNS, places=2)
    )


def _with_outcome(runs_df: DataFrame) -> DataFrame:
    failures = {check: F.col(check) > 0 for check in CRITICAL_CHECKS}
    failures[TOO_FEW_RECORDS] = F.col("total_records") < MIN_RECORDS
    return runs_df.withColumn(
        "outcome", first_matching_label(failures).otherwise(PASSED)
    )
