"""Data quality audits of raw rows: calendar mismatches, gaps, reporting lag and outlier amounts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import CHAIN_KEY, OUTLET_KEY, PRODUCT_CODES, TOTAL
from tillsight.functions.dates import parse_day, weekday_name_of
from tillsight.functions.exact import fast_sum, growth_percent, ratio, rounded_sum
from tillsight.operators.day_series import find_consecutive_runs
from tillsight.operators.enrich import with_totals
from tillsight.operators.periods import group_by_calendar_month
from tillsight.operators.skew import salted_join
from tillsight.operators.versions import (
    LOAD_ORDER,
    OUTLET_DAY,
    current_days,
    filter_valid_dates,
    first_per_key,
    is_plausible_date,
)
from tillsight.sources.storage import materialise

# Minimum number of rows for a reliable baseline amount per outlet and product code.
MIN_ROWS_FOR_AMOUNT_BASELINE = 30
# Number of outlet hash buckets in the outlier prefilter; caps the broadcast at about 20 MB.
SCREENED_GROUPS = 1 << 18


def calendar_mismatches(rows: DataFrame) -> DataFrame:
    """Find rows whose date is null, unparseable or inconsistent with the year, month or weekday."""
    raw_date = F.col("datum")
    day = F.col("day")
    null_value = F.lit(None)

    def build_finding(problem: str, expected: Column) -> Column:
        return F.struct(
            F.lit(problem).alias("problem"), expected.cast("string").alias("expected")
        )

    def build_mismatch_case(
        problem: str, column: str, expected: Column
    ) -> tuple[Column, Column]:
        return day.isNotNull() & ~expected.eqNullSafe(F.col(column)), build_finding(
            problem, expected
        )

    findings = _explode_matching_cases(
        (raw_date.isNull(), build_finding("null_date", null_value)),
        (
            raw_date.isNotNull() & day.isNull(),
            build_finding("unreadable_date", null_value),
        ),
        build_mismatch_case("wrong_year", "sale_year", F.year(day)),
        build_mismatch_case("wrong_month", "sale_month", F.month(day)),
        build_mismatch_case("wrong_weekday", "weekday_name", weekday_name_of(day)),
    )
    return (
        rows.withColumn("day", parse_day(raw_date))
        .withColumn("finding", findings)
        .filter("finding IS NOT NULL")
        .select("line_id", "finding.problem", *OUTLET_KEY, "datum", "finding.expected")
        .distinct()
    )


def missing_day_gaps(rows: DataFrame) -> DataFrame:
    """Find runs of missing days between each outlet's first and last reported day.

    Each month's reported days are shuffled as a single bitmask. Only days that lack a reported
    neighbour on at least one side can border a gap, so only those are unpacked.
    """
    monthly_bitmasks = (
        filter_valid_dates(rows)
        .groupBy(*OUTLET_KEY, F.trunc("day", "month").alias("month"))
        .agg(F.bit_or(F.expr("shiftleft(1L, dayofmonth(day))")).alias("reported"))
    )
    day_of_month = F.col("day_of_month")
    has_prev, is_reported, has_next = (
        F.getbit("reported", day_of_month + offset) == 1 for offset in (-1, 0, 1)
    )
    boundary_days = (
        monthly_bitmasks.withColumn(
            "day_of_month", F.explode(F.sequence(F.lit(1), F.lit(31)))
        )
        .filter(is_reported & ~(has_prev & has_next))
        .select(
            *OUTLET_KEY,
            F.date_add("month", day_of_month - 1).alias("day"),
            has_prev.alias("continues"),
        )
    )
    outlet_window = Window.partitionBy(*OUTLET_KEY).orderBy("day")
    return (
        boundary_days.withColumn("previous", F.lag("day").over(outlet_window))
        .filter("NOT continues AND day > previous + 1")
        .select(
            *OUTLET_KEY,
            F.date_add("previous", 1).alias("first_missing"),
            F.date_sub("day", 1).alias("last_missing"),
            (F.date_diff("day", "previous") - 1).alias("missing_days"),
        )
    )


def reporting_lag(rows: DataFrame, late_after_days: int) -> DataFrame:
    """Summarise the lag in days from sale date to first load, per chain and year.

    The percentiles are exact. They come from a histogram of the lag in whole days, which has only
    a few hundred bins even for the largest chain.
    """
    valid_rows = filter_valid_dates(rows).select(*OUTLET_DAY, *LOAD_ORDER, *CHAIN_KEY)
    chain_year_window = Window.partitionBy(*CHAIN_KEY, "year")
    lag_counts = (
        first_per_key(valid_rows, OUTLET_DAY, LOAD_ORDER)
        .withColumn("lag", F.date_diff(F.col("loaded_at").cast("date"), "day"))
        .groupBy(*CHAIN_KEY, F.year("day").alias("year"), "lag")
        .agg(F.count("*").alias("days"))
        .withColumn("days_up_to", F.sum("days").over(chain_year_window.orderBy("lag")))
        .withColumn("group_days", F.sum("days").over(chain_year_window))
    )
    lag = F.col("lag")

    def percentile(pct: int) -> Column:
        return F.min(
            F.when(F.col("days_up_to") * 100 >= F.col("group_days") * pct, lag)
        )

    return lag_counts.groupBy(*CHAIN_KEY, "year").agg(
        F.sum("days").alias("days"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
        F.sum(F.when(lag > late_after_days, F.col("days")).otherwise(0)).alias(
            "late_days"
        ),
    )


def last_reports(rows: DataFrame) -> DataFrame:
    """Return each outlet's latest load timestamp and latest reported day.

    Dates later than their load date are treated as typos and ignored. Supports streaming input.
    """
    plausible_day = F.when(is_plausible_date(), F.col("day"))
    return (
        rows.withColumn("day", parse_day("datum"))
        .groupBy(*OUTLET_KEY)
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            F.max(plausible_day).alias("last_day"),
        )
    )


def with_reporting_lag(outlets: DataFrame, max_silent_days: int) -> DataFrame:
    """Add each outlet's lag behind the overall latest day to the output of :func:`last_reports`.

    An outlet that has never reported a plausible date has a null lag and is flagged as silent.
    """
    latest_day = outlets.agg(F.max("last_day")).scalar()
    with_lag = outlets.withColumn("silent_days", F.date_diff(latest_day, "last_day"))
    is_silent = F.isnull("silent_days") | (F.col("silent_days") > max_silent_days)
    return with_lag.withColumn("is_silent", is_silent)


def restatement_impact(rows: DataFrame) -> DataFrame:
    """Compare the portfolio's originally reported and current sales per calendar month."""
    version = F.struct(*LOAD_ORDER, F.col(TOTAL).alias("total"))
    days = (
        with_totals(filter_valid_dates(rows))
        .groupBy(*OUTLET_DAY)
        .agg(F.min(version).alias("first"), F.max(version).alias("latest"))
    )
    months = group_by_calendar_month(days).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("first.line_id") != F.col("latest.line_id")).alias(
            "restated_days"
        ),
        rounded_sum("first.total").alias("first_sales"),
        rounded_sum("latest.total").alias("current_sales"),
    )
    return months.withColumn(
        "change_pct", growth_percent("current_sales", "first_sales", 2)
    )


def closure_periods(rows: DataFrame, min_days: int) -> DataFrame:
    """Find each outlet's runs of at least ``min_days`` consecutive days with a total of 0."""
    zero_sales_days = current_days(rows, TOTAL).filter(F.col(TOTAL) == 0)
    return find_consecutive_runs(zero_sales_days, OUTLET_KEY).filter(
        F.col("days") >= min_days
    )


def product_code_outages(rows: DataFrame, min_days: int) -> DataFrame:
    """Find each outlet's runs of consecutive reported days with a null product code amount."""
    missing_code = _explode_matching_cases(
        *((F.isnull(code), F.lit(code.upper())) for code in PRODUCT_CODES)
    )
    gaps = current_days(rows, *PRODUCT_CODES).withColumn("product_code", missing_code)
    runs = find_consecutive_runs(
        gaps.filter("product_code IS NOT NULL"), [*OUTLET_KEY, "product_code"]
    )
    return runs.filter(F.col("days") >= min_days)


def keying_error_suspects(rows: DataFrame, min_factor: int) -> DataFrame:
    """Find amounts of at least ``min_factor`` times the outlet's baseline for the product code.

    The baseline is a leave-one-out mean, so an outlier can't mask itself by inflating it. Rows are
    prefiltered for high amounts before they are joined to their outlet's statistics.
    """

    def build_amount_stats(code: str) -> Column:
        sales, count = fast_sum(rows, code), F.count(code)
        # Only the few amounts near or above the outlier threshold need the exact check.
        threshold = F.when(sales > 0, ratio(sales, count - 1 + min_factor) * min_factor)
        prefilter_threshold = (threshold * 0.999).try_cast(rows.schema[code].dataType)
        stats = F.struct(
            sales.alias("sales"),
            count.alias("count"),
            prefilter_threshold.alias("screen"),
        )
        return stats.alias(f"{code}_history")

    def build_candidate_case(code: str) -> tuple[Column, Column]:
        amount = F.col(code).alias("amount")
        stats = F.col(f"{code}_history").alias("history")
        product_code = F.lit(code.upper()).alias("product_code")
        return amount >= stats["screen"], F.struct(product_code, amount, stats)

    outlet_stats = rows.groupBy(*OUTLET_KEY).agg(
        F.count("*").alias("rows"), *map(build_amount_stats, PRODUCT_CODES)
    )
    outlet_stats = materialise(outlet_stats, "usual-amounts")
    amount = F.col("amount")
    other_sales = F.col("history.sales") - amount
    other_count = F.col("history.count") - 1
    return (
        salted_join(
            _prefilter_high_amounts(rows, outlet_stats),
            outlet_stats,
            OUTLET_KEY,
            row_count="rows",
        )
        .withColumn(
            "candidate",
            _explode_matching_cases(*map(build_candidate_case, PRODUCT_CODES)),
        )
        .select("line_id", *OUTLET_KEY, "datum", "candidate.*")
        .filter((other_sales > 0) & (other_count >= MIN_ROWS_FOR_AMOUNT_BASELINE))
        .filter(amount * other_count >= other_sales * min_factor)
        .withColumn("usual_amount", ratio(other_sales, other_count))
        .drop("history")
        .distinct()
    )


def _prefilter_high_amounts(rows: DataFrame, outlet_stats: DataFrame) -> DataFrame:
    """Return a superset of the rows that reach their outlet's threshold, without shuffling them.

    Outlets are hashed into buckets, and each bucket uses the lowest thresholds of its outlets. This
    bounds the broadcast size; more outlets only produce more false positives.
    """
    bucket = F.pmod(F.xxhash64(*OUTLET_KEY), F.lit(SCREENED_GROUPS)).alias(
        "outlet_group"
    )
    min_thresholds = (
        F.min(f"{code}_history.screen").alias(f"{code}_screen")
        for code in PRODUCT_CODES
    )
    bucket_thresholds = outlet_stats.groupBy(bucket).agg(*min_thresholds)
    is_high = reduce(
        or_, (F.col(code) >= F.col(f"{code}_screen") for code in PRODUCT_CODES)
    )
    with_thresholds = rows.select("*", bucket).join(
        F.broadcast(bucket_thresholds), "outlet_group"
    )
    return with_thresholds.filter(is_high).select(rows.columns)


def _explode_matching_cases(*cases: tuple[Column, Column]) -> Column:
    """Explode (condition, value) pairs into one row each, with null where the condition fails.

    Nearly all input rows match no condition; these produce no output and allocate no array.
    """
    any_match = reduce(or_, (condition for condition, _ in cases))
    values = F.array(*(F.when(condition, value) for condition, value in cases))
    return F.explode(F.when(any_match, values))
