"""Drivers of yearly growth: crises, recoveries, and outlet openings and closures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import CLOSED_AFTER_DAYS, CRISIS_DECLINE_PCT, OUTLET_KEY, TOTAL
from tillsight.functions.columns import first_matching_label, sum_aggregates
from tillsight.functions.exact import fast_sum, growth_percent, rounded_ratio
from tillsight.operators.periods import group_by_year
from tillsight.operators.versions import aggregate_current_months

# Minimum number of reported days for a month's mean daily sales to be compared.
MIN_MONTH_DAYS = 5


def crisis_recovery(df: DataFrame, min_days: int = MIN_MONTH_DAYS) -> DataFrame:
    """Find years where an outlet's sales fell sharply and classify the next year's recovery.

    Consecutive years are compared on mean daily sales for the calendar months present in both,
    so partial years and seasonality are not misclassified as crises.
    """
    prev_year_window = (
        Window.partitionBy(*OUTLET_KEY, "month").orderBy("year").rangeBetween(-1, -1)
    )
    next_year_window = (
        Window.partitionBy(*OUTLET_KEY).orderBy("year").rangeBetween(1, 1)
    )
    yearly_df = (
        aggregate_current_months(df)
        .filter(F.col("days") >= min_days)
        .withColumn("level", rounded_ratio("sales", "days", 2))
        .withColumn("before", F.max("level").over(prev_year_window))
        .filter("before IS NOT NULL")
        .groupBy(*OUTLET_KEY, "year", "last_day", "today")
        .agg(F.count("*").alias("shared_months"), *sum_aggregates("level", "before"))
        .withColumns(
            {
                f"next_{name}": F.max(name).over(next_year_window)
                for name in ("level", "before")
            }
        )
    )
    level, baseline = F.col("level"), F.col("before")
    next_level = F.col("next_level")
    next_baseline = F.col("next_before")
    recovery_conditions = {
        "none": next_level <= next_baseline,
        "full": (next_level * level >= next_baseline * baseline) & (level > 0),
        "partial": next_level > next_baseline,
        "unknown": F.year("last_day") > F.col("year") + 1,
        "closed": F.date_diff("today", "last_day") > CLOSED_AFTER_DAYS,
    }
    change_pct = growth_percent(level, baseline)
    return yearly_df.filter(
        (baseline > 0) & (change_pct <= -CRISIS_DECLINE_PCT)
    ).select(
        *OUTLET_KEY,
        "year",
        "shared_months",
        rounded_ratio(level, "shared_months", 2).alias("avg_daily_sales"),
        rounded_ratio(baseline, "shared_months", 2).alias("avg_before"),
        change_pct.alias("change_pct"),
        growth_percent(next_level, next_baseline).alias("next_change_pct"),
        first_matching_label(recovery_conditions)
        .otherwise("pending")
        .alias("recovery"),
    )


def growth_bridge(daily_df: DataFrame) -> DataFrame:
    """Break down each year's sales change by outlets that opened, closed, grew or shrank.

    Each outlet-year is exploded into two rows: ``sales`` for that year and ``prev_sales`` for the
    next. This captures closed outlets, which a window over each outlet's years would miss.
    """
    yearly_df = group_by_year(daily_df, OUTLET_KEY).agg(
        fast_sum(daily_df, TOTAL).alias("amount")
    )
    year_offset = F.col("years_ahead")
    amount = F.col("amount")
    exploded_df = (
        yearly_df.filter(amount.isNotNull())
        .withColumn("years_ahead", F.explode(F.lit([0, 1])))
        .select(
            *OUTLET_KEY,
            (F.col("year").cast("long") + year_offset).alias("year"),
            F.when(year_offset == 1, amount).alias("prev_sales"),
            F.when(year_offset == 0, amount).alias("sales"),
        )
    )
    sales = F.col("sales")
    prev_sales = F.col("prev_sales")
    movement = (
        F.when(prev_sales.isNull(), "opened")
        .when(sales.isNull(), "closed")
        .when(sales >= prev_sales, "grew")
        .otherwise("shrank")
    )
    year_window = Window.partitionBy("year")
    return (
        exploded_df.groupBy(*OUTLET_KEY, "year")
        .agg(*sum_aggregates("prev_sales", "sales"))
        .groupBy("year", movement.alias("movement"))
        .agg(F.count("*").alias("outlets"), *sum_aggregates("prev_sales", "sales"))
        .withColumn(
            "comparable",
            F.count(sales).over(year_window) * F.count(prev_sales).over(year_window)
            > 0,
        )
        .filter("comparable")
        .fillna(0, ["prev_sales", "sales"])
        .select(
            F.col("year").cast("int"),
            "movement",
            "outlets",
            prev_sales,
            sales,
            (sales - prev_sales).alias("change"),
        )
    )
