"""Daily time series analyses per outlet, using the latest row for each day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import (
    ALERT_PCT,
    AREA_TOTALS,
    CHAIN_KEY,
    OUTLET_KEY,
    THERAPY_AREAS,
    TOTAL,
)
from tillsight.functions.dates import days_in_quarter, quarter_of
from tillsight.functions.exact import (
    fast_sum,
    growth_percent,
    mean_growth_percent,
    ratio,
    rounded_ratio,
)
from tillsight.functions.therapy import unpivot_areas
from tillsight.operators.enrich import (
    BASELINE_COLUMNS,
    baseline_over,
    is_below_baseline,
    performance_flag,
)
from tillsight.operators.periods import lag_calendar_month, group_by_calendar_month
from tillsight.operators.versions import OUTLET_DAY, current_days

DAYS_PER_YEAR = 365.25


def trailing_aggregate(
    aggregate: Column,
    max_days_back: int,
    min_days_back: int,
    by: Sequence[str] = OUTLET_KEY,
) -> Column:
    """Compute a rolling sum or count from ``max_days_back`` to ``min_days_back``; 0 if empty.

    Spark recomputes a sliding window frame for every row. Subtracting two cumulative frames costs
    two additions per row, regardless of the window length.
    """
    date_window = Window.partitionBy(*by).orderBy(F.unix_date("day"))

    def accumulate_until(days_back: int) -> Column:
        frame = date_window.rangeBetween(Window.unboundedPreceding, -days_back)
        return F.coalesce(aggregate.over(frame), F.lit(0))

    return accumulate_until(min_days_back) - accumulate_until(max_days_back + 1)


def find_consecutive_runs(
    days: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per run of consecutive dates, with its bounds, length and ``aggregates``.

    ``days`` must have at most one row per key and ``day``.
    """
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("day"))
    return (
        days.withColumn("run", F.unix_date("day") - row_number)
        .groupBy(*by, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            *aggregates,
        )
        .drop("run")
    )


def trailing_baseline_flags(rows: DataFrame, lookback_days: int) -> DataFrame:
    """Flag each day against the mean of the preceding calendar days, with no look-ahead."""
    days = current_days(rows, TOTAL).withColumns(
        {
            "baseline_sales": trailing_aggregate(F.sum(TOTAL), lookback_days, 1),
            "baseline_days": trailing_aggregate(F.count(TOTAL), lookback_days, 1).cast(
                "int"
            ),
        }
    )
    return days.select(
        *OUTLET_DAY,
        TOTAL,
        "baseline_days",
        ratio(*BASELINE_COLUMNS).alias("baseline"),
        performance_flag().alias("performance_flag"),
    )


def underperforming_spells(rows: DataFrame, min_days: int) -> DataFrame:
    """Find streaks of underperforming days and their shortfall against the outlet's mean."""
    days = current_days(rows, TOTAL).withColumns(
        baseline_over(Window.partitionBy(*OUTLET_KEY))
    )
    baseline_sales, baseline_days = (F.any_value(column) for column in BASELINE_COLUMNS)
    shortfall = ratio(
        F.count("*") * baseline_sales - F.sum(TOTAL) * baseline_days, baseline_days
    )
    streaks = find_consecutive_runs(
        days.filter(is_below_baseline()), OUTLET_KEY, shortfall.alias("shortfall")
    )
    return streaks.filter(F.col("days") >= min_days)


def quarter_alerts(days: DataFrame) -> DataFrame:
    """Find quarters where over half of the calendar days underperformed the prior-year baseline.

    ``days`` must have one row per outlet and day. ``alert_day`` is the day on which the count of
    underperforming days first exceeds the threshold.
    """
    prev_year_window = (
        Window.partitionBy(*OUTLET_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    quarter_window = Window.partitionBy(*OUTLET_KEY, "year", "quarter").orderBy("day")
    return (
        days.withColumn("year", F.year("day"))
        .withColumns(baseline_over(prev_year_window))
        .filter(is_below_baseline())
        .withColumn("quarter", quarter_of(F.month("day")))
        .withColumn("bad_so_far", F.row_number().over(quarter_window))
        .filter(F.col("bad_so_far") * 100 > days_in_quarter("day") * ALERT_PCT)
        .groupBy(*OUTLET_KEY, "year", "quarter")
        .agg(
            F.max(ratio(*BASELINE_COLUMNS)).alias("baseline"),
            F.max("bad_so_far").alias("bad_days"),
            F.min("day").alias("alert_day"),
        )
    )


def partial_periods(rows: DataFrame) -> DataFrame:
    """Flag incomplete months and compare months by sales per reported day."""
    months = group_by_calendar_month(current_days(rows, TOTAL), OUTLET_KEY).agg(
        F.sum(TOTAL).alias("sales"),
        F.count(TOTAL).cast("int").alias("days_reported"),
        F.dayofmonth(F.last_day(F.min("day"))).alias("days_in_month"),
    )
    with_prev_month = months.withColumns(
        {
            "prev_sales": lag_calendar_month("sales", OUTLET_KEY),
            "prev_days": lag_calendar_month("days_reported", OUTLET_KEY),
        }
    )
    growth = mean_growth_percent("sales", "days_reported", "prev_sales", "prev_days")
    return with_prev_month.withColumns(
        {
            "is_partial": F.col("days_reported") < F.col("days_in_month"),
            "sales_per_day": rounded_ratio("sales", "days_reported", 2),
            "per_day_growth_pct": growth,
        }
    ).drop("sales", "prev_sales", "prev_days")


def like_for_like_yoy(rows: DataFrame) -> DataFrame:
    """Compute each chain's year-over-year growth on outlets and dates with sales in both years.

    A window looks up the same date in the previous year, because a self-join would shuffle the data
    twice. Leap days are never matched, as the previous 29 February is four years earlier.
    """
    same_date_window = Window.partitionBy(*OUTLET_KEY, "date_in_year").orderBy("year")
    paired_days = (
        current_days(rows, *CHAIN_KEY, TOTAL)
        .filter(F.isnotnull(TOTAL))
        .withColumn("year", F.year("day"))
        .withColumn("date_in_year", F.month("day") * 100 + F.dayofmonth("day"))
        .withColumn("prev_year", F.lag("year").over(same_date_window))
        .withColumn("prev_total", F.lag(TOTAL).over(same_date_window))
        .filter("prev_year = year - 1")
    )
    yearly_totals = paired_days.groupBy(*CHAIN_KEY, "year").agg(
        F.count_distinct(*OUTLET_KEY).alias("outlets"),
        F.count("*").alias("paired_days"),
        F.sum(TOTAL).alias("sales"),
        F.sum("prev_total").alias("prev_sales"),
    )
    return yearly_totals.withColumn("growth_pct", growth_percent("sales", "prev_sales"))


def therapy_trend_slopes(rows: DataFrame) -> DataFrame:
    """Compute the annualised least-squares slope of daily sales per outlet and therapy area."""
    days = current_days(rows, *AREA_TOTALS)
    fits = (
        F.struct(
            F.count(area.total).alias("days"),
            ratio(fast_sum(days, area.total), F.count(area.total)).alias(
                "mean_daily_sales"
            ),
            (F.regr_slope(area.total, F.unix_date("day")) * DAYS_PER_YEAR).alias(
                "slope_per_year"
            ),
        ).alias(area.column)
        for area in THERAPY_AREAS
    )
    outlets = days.groupBy(*OUTLET_KEY).agg(*fits)
    return (
        unpivot_areas(outlets, "fit")
        .select(*OUTLET_KEY, "therapy", "fit.*")
        .filter("days >= 2")
    )
