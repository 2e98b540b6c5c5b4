"""Grouping of daily sales by source-supplied year and month, and period-over-period growth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillsight.config import AREA_COLUMNS, STRONG_GROWTH_PCT, TOTAL
from tillsight.functions.dates import month_index, quarter_of
from tillsight.functions.exact import fast_sum, growth_percent, rounded_ratio
from tillsight.functions.therapy import area_sums

HAS_YEAR = "sale_year IS NOT NULL"
HAS_MONTH = "sale_year IS NOT NULL AND sale_month BETWEEN 1 AND 12"
MONTHLY_AMOUNTS = ("monthly_sales", *AREA_COLUMNS)


def group_by_year(
    daily_df: DataFrame, by: Sequence[str] = (), *extra_keys: str
) -> GroupedData:
    """Group by ``by``, ``year`` and any extra keys, excluding rows with a null year."""
    return (
        daily_df.filter(HAS_YEAR)
        .withColumnRenamed("sale_year", "year")
        .groupBy(*by, "year", *extra_keys)
    )


def group_by_month(daily_df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Group rows with a non-null year and a valid month by ``year`` and ``month``."""
    return group_by_supplied_month(daily_df.filter(HAS_MONTH), by)


def group_by_supplied_month(daily_df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Group all rows by the supplied ``year`` and ``month``, including null and invalid values."""
    renamed_df = daily_df.withColumnsRenamed(
        {"sale_year": "year", "sale_month": "month"}
    )
    return renamed_df.groupBy(*by, "year", "month")


def group_by_calendar_month(daily_df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Group by the ``year`` and ``month`` derived from ``day``, ignoring the supplied values."""
    return daily_df.groupBy(
        *by, F.year("day").alias("year"), F.month("day").alias("month")
    )


def lag_available_period(
    value_col: str, by: Sequence[str], *period_cols: str
) -> Column:
    """Return the value from the previous available period, skipping any gaps."""
    return F.lag(value_col).over(Window.partitionBy(*by).orderBy(*period_cols))


def lag_calendar_month(value_col: str, by: Sequence[str]) -> Column:
    """Return the value from the previous calendar month, or null if that month has no row."""
    window = Window.partitionBy(*by).orderBy("year", "month")
    month = month_index()
    return F.when(month - F.lag(month).over(window) == 1, F.lag(value_col).over(window))


def mean_daily_sales(daily_df: DataFrame) -> Column:
    """Return an aggregate expression for mean daily sales, rounded to two decimal places."""
    return rounded_ratio(fast_sum(daily_df, TOTAL), F.count(TOTAL), 2)


def monthly_sums(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate unrounded total and therapy area sales, and trading days, per supplied month."""
    return group_by_supplied_month(daily_df, by).agg(
        fast_sum(daily_df, TOTAL).alias("monthly_sales"),
        *area_sums(daily_df),
        F.count("*").alias("trading_days"),
    )


def round_monthly_sums(monthly_df: DataFrame) -> DataFrame:
    """Round the result of :func:`monthly_sums` for presentation."""
    return monthly_df.withColumns(
        {column: F.round(column, 2) for column in MONTHLY_AMOUNTS}
    )


def monthly_summary(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return total and therapy area sales per supplied month, with quarter and trading days."""
    return round_monthly_sums(monthly_sums(daily_df, by)).select(
        *by,
        "year",
        "month",
        quarter_of("month").alias("quarter"),
        *MONTHLY_AMOUNTS,
        "trading_days",
    )


def with_yoy_growth(annual_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the previous available year's ``annual_sales`` and the year-over-year growth."""
    lagged_df = annual_df.withColumn(
        "prev_year", lag_available_period("annual_sales", by, "year")
    )
    return lagged_df.withColumn(
        "yoy_growth_pct", growth_percent("annual_sales", "prev_year")
    )


def with_mom_growth(
    monthly_df: DataFrame, by: Sequence[str] = (), places: int = 2
) -> DataFrame:
    """Add the previous available month's ``monthly_sales`` and the month-over-month growth."""
    prev_sales = lag_available_period("monthly_sales", by, "year", "month")
    growth = growth_percent("monthly_sales", "prev_month_sales", places)
    return monthly_df.withColumn("prev_month_sales", prev_sales).withColumn(
        "mom_growth_pct", growth
    )


def mom_trends(monthly_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add month-over-month growth and a trend label. Null growth is labeled Stable."""
    growth = F.col("mom_growth_pct")
    trend = (
        F.when(growth < 0, "Declining")
        .when(growth >= STRONG_GROWTH_PCT, "Strong Growth")
        .otherwise("Stable")
    )
    return with_mom_growth(monthly_df, by).withColumn("mom_trend", trend)
