"""Quarterly and day-of-week demand seasonality per outlet, for stock planning and sales targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import AREA_TOTALS, CLOSED_AFTER_DAYS, OUTLET_KEY, TOTAL
from tillsight.functions.dates import QUARTERS, month_index, quarter_of, weekday_name_of
from tillsight.functions.exact import fast_sum, percent, rounded_ratio
from tillsight.functions.therapy import area_sales_and_days, unpivot_areas
from tillsight.operators.periods import HAS_MONTH, group_by_year
from tillsight.operators.versions import current_days, aggregate_current_months


def best_quarter_consistency(daily_df: DataFrame) -> DataFrame:
    """Summarize each quarter's rank over the years an outlet has sales in all twelve months."""
    rank_window = Window.partitionBy(*OUTLET_KEY, "year").orderBy(F.desc("sales"))
    is_first = F.col("rank") == 1
    return (
        _quarters_of_complete_years(daily_df)
        .withColumn("rank", F.rank().over(rank_window))
        .groupBy(*OUTLET_KEY, "quarter")
        .agg(
            F.count("*").cast("int").alias("years_ranked"),
            F.count_if(is_first).cast("int").alias("times_first"),
            F.avg("rank").alias("mean_rank"),
            F.every(is_first).alias("always_first"),
        )
    )


def quarterly_targets(raw_df: DataFrame, growth_pct: int) -> DataFrame:
    """Allocate each active outlet's target for next year to quarters by historical sales share.

    The annual target is the mean daily sales of the last twelve months, increased by
    ``growth_pct`` and multiplied by the days in the target year. Outlets without a complete year
    have ``own_pattern`` set to false and fall back to the pooled shares of outlets that have one.
    """
    monthly_df = aggregate_current_months(raw_df)
    months_ago = month_index(F.year("today"), F.month("today")) - month_index()
    is_active = F.date_diff("today", "last_day") <= CLOSED_AFTER_DAYS
    days_in_year = F.dayofyear(F.make_date("target_year", F.lit(12), F.lit(31)))
    target_numerator = F.sum("sales") * (100 + growth_pct) * days_in_year
    targets_df = (
        monthly_df.filter(is_active & (months_ago < 12) & (F.col("days") > 0))
        .withColumn("target_year", F.year("today") + 1)
        .groupBy(*OUTLET_KEY, "target_year")
        .agg(rounded_ratio(target_numerator, F.sum("days") * 100, 2).alias("goal"))
        .withColumn("quarter", F.explode(F.lit(list(QUARTERS))))
    )
    outlet_shares_df = (
        monthly_df.filter("days > 0")
        .withColumn(
            "year_months", F.count("*").over(Window.partitionBy(*OUTLET_KEY, "year"))
        )
        .filter("year_months = 12")
        .groupBy(*OUTLET_KEY, quarter_of("month").alias("quarter"))
        .agg(F.sum("sales").alias("own_part"))
        .withColumn(
            "own_whole", F.sum("own_part").over(Window.partitionBy(*OUTLET_KEY))
        )
        .filter("own_whole > 0")
    )
    pooled_shares_df = outlet_shares_df.groupBy("quarter").agg(
        F.sum("own_part").alias("pooled_part"), F.sum("own_whole").alias("pooled_whole")
    )
    quarter_weight = F.coalesce("own_part", "pooled_part", F.lit(1))
    total_weight = F.coalesce("own_whole", "pooled_whole", F.lit(len(QUARTERS)))
    return (
        targets_df.join(outlet_shares_df, [*OUTLET_KEY, "quarter"], "left")
        .join(F.broadcast(pooled_shares_df), "quarter", "left")
        .select(
            *OUTLET_KEY,
            "target_year",
            "quarter",
            F.isnotnull("own_part").alias("own_pattern"),
            percent(quarter_weight, total_weight).alias("share_pct"),
            rounded_ratio(F.col("goal") * quarter_weight, total_weight, 2).alias(
                "target_sales"
            ),
        )
    )


def weekday_demand(raw_df: DataFrame) -> DataFrame:
    """Return mean sales per outlet, therapy area and weekday, also indexed to the all-days mean."""
    daily_df = current_days(raw_df, *AREA_TOTALS).withColumn(
        "weekday", weekday_name_of("day")
    )
    weekday_df = daily_df.groupBy(*OUTLET_KEY, "weekday").agg(
        *area_sales_and_days(daily_df)
    )
    therapy_window = Window.partitionBy(*OUTLET_KEY, "therapy")
    demand_index = percent(
        F.col("sales") * F.col("week_days"), F.col("week_sales") * F.col("days")
    )
    return (
        unpivot_areas(weekday_df, "demand")
        .select(*OUTLET_KEY, "therapy", "weekday", "demand.*")
        .filter("days > 0")
        .withColumn("week_sales", F.sum("sales").over(therapy_window))
        .withColumn("week_days", F.sum("days").over(therapy_window))
        .withColumn("avg_daily_sales", rounded_ratio("sales", "days", 2))
        .withColumn("demand_index_pct", demand_index)
        .drop("sales", "week_sales", "week_days")
    )


def _quarters_of_complete_years(daily_df: DataFrame) -> DataFrame:
    """Return quarterly ``sales`` for outlet-years with a non-null total in all twelve months."""
    # Count distinct months with a bitmask to avoid the second shuffle of count(DISTINCT).
    month_bit = F.when(F.isnotnull(TOTAL), F.expr("shiftleft(1, sale_month)"))
    return (
        group_by_year(daily_df.filter(HAS_MONTH), OUTLET_KEY, "quarter")
        .agg(
            fast_sum(daily_df, TOTAL).alias("sales"),
            F.bit_count(F.bit_or(month_bit)).alias("months"),
        )
        .withColumn(
            "year_months", F.sum("months").over(Window.partitionBy(*OUTLET_KEY, "year"))
        )
        .filter("year_months = 12")
    )
