"""Business reports. Each first aggregates its input to a few rows per key and year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import ALERT_PCT, AREA_COLUMNS, AREA_TOTALS, TOTAL
from tillsight.functions.columns import add_columns, sum_aggregates
from tillsight.functions.dates import WEEKDAY, WEEKEND
from tillsight.functions.exact import (
    fast_sum,
    mean_growth_percent,
    percent,
    rounded_ratio,
)
from tillsight.functions.therapy import area_sums, unpivot_areas
from tillsight.operators.enrich import is_flagged
from tillsight.operators.periods import (
    lag_available_period,
    group_by_month,
    group_by_year,
    with_mom_growth,
    with_yoy_growth,
)


def yoy_growth(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return annual sales and year-over-year growth. The first year is kept, with null growth."""
    return with_yoy_growth(
        group_by_year(days, by).agg(_sum_sales(days).alias("annual_sales")), by
    )


def revenue_by_year_therapy(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return annual revenue with one row per therapy area."""
    revenue_df = unpivot_areas(
        group_by_year(days, by).agg(*area_sums(days)), "total_revenue"
    )
    return revenue_df.withColumn("total_revenue", F.round("total_revenue", 2))


def mom_report(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return monthly growth labeled Growing or Declining. The first month is only a baseline."""
    monthly_df = group_by_month(days, by).agg(_sum_sales(days).alias("monthly_sales"))
    return (
        with_mom_growth(monthly_df, by, places=1)
        .withColumn("predecessor", lag_available_period("month", by, "year", "month"))
        .filter("predecessor IS NOT NULL")
        .drop("predecessor")
        .withColumnRenamed("prev_month_sales", "prev_month")
        .withColumn(
            "trend",
            F.when(F.col("mom_growth_pct") < 0, "Declining").otherwise("Growing"),
        )
    )


def weekend_pattern(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return average, maximum and minimum daily sales per year, for weekdays and weekends."""
    return group_by_year(_as_preaggregated(days), by, "day_type").agg(
        rounded_ratio(fast_sum(days, TOTAL), F.sum("days_with_total"), 2).alias(
            "avg_daily_sales"
        ),
        F.round(F.max("peak_sales"), 2).alias("peak_sales"),
        F.round(F.min("lowest_sales"), 2).alias("lowest_sales"),
        F.sum("total_days").alias("total_days"),
    )


def quarterly_rank(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the quarters of each year by sales. Ties share a rank, and null sales rank last."""
    quarterly_df = group_by_year(days, by, "quarter").agg(
        _sum_sales(days).alias("quarterly_sales")
    )
    rank_window = Window.partitionBy(*by, "year").orderBy(
        F.desc_nulls_last("quarterly_sales")
    )
    return quarterly_df.withColumn("rank", F.rank().over(rank_window))


def quarterly_metrics(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return unrounded ``sales``, area sums and the share of underperforming days per quarter.

    ``days`` must already have performance flags.
    """
    quarterly_df = group_by_year(_as_preaggregated(days), by, "quarter").agg(
        fast_sum(days, TOTAL).alias("sales"),
        *area_sums(days),
        F.sum("total_days").alias("total_days"),
        F.sum(F.when(is_flagged(), F.col("total_days")).otherwise(0)).alias("bad_days"),
    )
    return quarterly_df.withColumn(
        "pct_underperforming", percent("bad_days", "total_days")
    )


def underperformance(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the percentage of days flagged as underperforming in each quarter."""
    return quarterly_metrics(days, by).drop("sales", *AREA_COLUMNS)


def underperformance_alerts(
    days: DataFrame, by: Sequence[str] = (), alert_pct: int = ALERT_PCT
) -> DataFrame:
    """Return the quarters in which more than ``alert_pct`` percent of days underperformed."""
    return underperformance(days, by).filter(F.col("pct_underperforming") > alert_pct)


def revenue_share(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each therapy area's all-time revenue and its share of the total for all four areas."""
    totals_df = days.groupBy(*by).agg(*area_sums(days)).fillna(0, AREA_COLUMNS)
    return unpivot_areas(
        totals_df.withColumn("all_areas", add_columns(AREA_COLUMNS)), "revenue"
    ).select(
        *by,
        "therapy",
        F.round("revenue", 2).alias("total_revenue"),
        percent("revenue", "all_areas").alias("share_pct"),
    )


def weekend_premium(days: DataFrame, key: str) -> DataFrame:
    """Return the uplift of mean weekend over mean weekday sales, per key and overall (null key)."""
    day_type_df = days.withColumns(
        {
            "on_weekend": F.when(F.col("day_type") == WEEKEND, F.col(TOTAL)),
            "on_weekday": F.when(F.col("day_type") == WEEKDAY, F.col(TOTAL)),
        }
    )
    per_key_df = day_type_df.groupBy(key).agg(
        fast_sum(day_type_df, "on_weekend").alias("weekend_sales"),
        F.count("on_weekend").alias("weekend_days"),
        fast_sum(day_type_df, "on_weekday").alias("weekday_sales"),
        F.count("on_weekday").alias("weekday_days"),
    )
    overall_df = per_key_df.agg(*sum_aggregates(*per_key_df.drop(key).columns))
    premium = mean_growth_percent(
        "weekend_sales", "weekend_days", "weekday_sales", "weekday_days"
    )
    return per_key_df.unionByName(overall_df, allowMissingColumns=True).select(
        key,
        rounded_ratio("weekend_sales", "weekend_days", 2).alias("weekend_avg"),
        rounded_ratio("weekday_sales", "weekday_days", 2).alias("weekday_avg"),
        premium.alias("premium_pct"),
    )


def preaggregate(
    days: DataFrame, by: Sequence[str] = (), further: Sequence[Column] = ()
) -> DataFrame:
    """Pre-aggregate enriched daily rows to a few rows per month.

    The six exported reports give identical results on this output, so they can share one scan of
    the daily data. Additional aggregates in ``further`` are computed in the same pass.
    """
    dimension_cols = (
        "sale_year",
        "sale_month",
        "quarter",
        "day_type",
        "performance_flag",
    )
    return (
        _as_preaggregated(days)
        .groupBy(*by, *dimension_cols)
        .agg(
            *(fast_sum(days, column).alias(column) for column in (TOTAL, *AREA_TOTALS)),
            *sum_aggregates("total_days", "days_with_total"),
            F.max("peak_sales").alias("peak_sales"),
            F.min("lowest_sales").alias("lowest_sales"),
            *further,
        )
    )


def _as_preaggregated(days: DataFrame) -> DataFrame:
    """Conform daily rows to the pre-aggregated schema. Pre-aggregated input is returned as is."""
    if "total_days" in days.columns:
        return days
    return days.withColumns(
        {
            "total_days": F.lit(1),
            "days_with_total": F.isnotnull(TOTAL).cast("int"),
            "peak_sales": F.col(TOTAL),
            "lowest_sales": F.col(TOTAL),
        }
    )


def _sum_sales(days: DataFrame) -> Column:
    return F.round(fast_sum(days, TOTAL), 2)
