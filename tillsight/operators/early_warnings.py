"""Early warning indicators for declines that quarterly and yearly reports show late or miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import ALERT_PCT, CRISIS_DECLINE_PCT, OUTLET_KEY, TOTAL
from tillsight.functions.columns import lower_case
from tillsight.functions.dates import month_index
from tillsight.functions.exact import (
    fast_sum,
    growth_percent,
    mean_growth_percent,
    percent,
    rounded_ratio,
)
from tillsight.operators.periods import group_by_month


def hidden_monthly_drops(daily_df: DataFrame, min_drop_pct: int) -> DataFrame:
    """Find months where an outlet's mean daily sales fell sharply in a flat or growing quarter."""
    month_idx = month_index()
    return (
        _outlet_months(daily_df)
        .transform(_with_period_change, "month_change_pct", month_idx, lag=1)
        .transform(
            _with_period_change,
            "quarter_change_pct",
            F.floor((month_idx - 1) / 3),
            lag=1,
        )
        .filter(F.col("month_change_pct") <= -min_drop_pct)
        .filter("quarter_change_pct >= 0")
        .withColumn("avg_daily_sales", rounded_ratio("sales", "days", 2))
        .drop("sales", "days")
    )


def regional_shocks(
    daily_df: DataFrame, outlets_df: DataFrame, min_outlets: int
) -> DataFrame:
    """Count outlets with a sharp year-over-year decline per region and month.

    Uses outlet counts rather than summed sales so that one large outlet cannot dominate a region.
    """
    regions_df = outlets_df.select(
        *OUTLET_KEY, lower_case(F.trim("region_name")).alias("region")
    )
    change_pct = F.col("change_pct")
    n_outlets = F.col("outlets")
    n_down = F.col("outlets_down")
    return (
        _outlet_months(daily_df)
        .transform(_with_period_change, "change_pct", month_index(), lag=12)
        .filter(change_pct.isNotNull())
        .join(regions_df, list(OUTLET_KEY), "left")
        .groupBy("region", "year", "month")
        .agg(
            F.count("*").alias("outlets"),
            F.count_if(change_pct <= -CRISIS_DECLINE_PCT).alias("outlets_down"),
        )
        .withColumn("down_pct", percent(n_down, n_outlets))
        .withColumn(
            "is_shock",
            (n_outlets >= min_outlets) & (n_down * 100 > n_outlets * ALERT_PCT),
        )
    )


def mid_year_review(daily_df: DataFrame) -> DataFrame:
    """Compare each outlet's first-half sales year over year and project its full-year sales.

    Requires sales in each of the first six months and in all twelve months of the previous year.
    """
    in_first_half = F.col("month") <= 6
    prev_year_window = (
        Window.partitionBy(*OUTLET_KEY).orderBy("period").rangeBetween(-1, -1)
    )
    full_year_sales = F.when(F.count("*") == 12, F.sum("sales"))
    h1_sales = F.col("half")
    prev_h1_sales = F.col("prev_half")
    yearly_df = (
        _outlet_months(daily_df)
        .groupBy(*OUTLET_KEY, "year")
        .agg(
            F.count_if(in_first_half).alias("first_months"),
            F.sum(F.when(in_first_half, F.col("sales"))).alias("half"),
            full_year_sales.alias("whole"),
        )
        .filter("first_months = 6")
        .withColumn("period", F.col("year").cast("long"))
        .withColumn("prev_half", F.max(h1_sales).over(prev_year_window))
        .withColumn("prev_whole", F.max("whole").over(prev_year_window))
        .filter("prev_half > 0 AND prev_whole IS NOT NULL")
    )
    return yearly_df.select(
        *OUTLET_KEY,
        "year",
        F.round(h1_sales, 2).alias("first_half_sales"),
        growth_percent(h1_sales, prev_h1_sales).alias("growth_pct"),
        rounded_ratio(h1_sales * F.col("prev_whole"), prev_h1_sales, 2).alias(
            "projected_sales"
        ),
        F.round("whole", 2).alias("actual_sales"),
    ).withColumn("needs_review", F.col("growth_pct") <= -CRISIS_DECLINE_PCT)


def _outlet_months(daily_df: DataFrame) -> DataFrame:
    """Sum ``sales`` and count ``days`` with a non-null total per outlet and month."""
    agg_exprs = (fast_sum(daily_df, TOTAL).alias("sales"), F.count(TOTAL).alias("days"))
    return group_by_month(daily_df, OUTLET_KEY).agg(*agg_exprs).filter("days > 0")


def _with_period_change(
    months: DataFrame, name: str, period: Column, lag: int
) -> DataFrame:
    """Add the percent change in mean daily sales from index ``period - lag`` to ``period``."""
    outlet_window = Window.partitionBy(*OUTLET_KEY).orderBy("period")
    current_window = outlet_window.rangeBetween(0, 0)
    lag_window = outlet_window.rangeBetween(-lag, -lag)
    period_sums = {
        "own_sales": F.sum("sales").over(current_window),
        "own_days": F.sum("days").over(current_window),
        "earlier_sales": F.sum("sales").over(lag_window),
        "earlier_days": F.sum("days").over(lag_window),
    }
    sums_df = months.withColumn("period", period).withColumns(period_sums)
    change_pct = F.when(F.col("earlier_sales") > 0, mean_growth_percent(*period_sums))
    return sums_df.withColumn(name, change_pct).drop("period", *period_sums)
