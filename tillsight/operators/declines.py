"""Outlet monthly sales declines: attribution, streaks, seasonality and level shifts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import AREA_COLUMNS, OUTLET_KEY, TOTAL
from tillsight.functions.columns import add_columns
from tillsight.functions.dates import month_index
from tillsight.functions.exact import percent, ratio
from tillsight.functions.therapy import (
    area_sales_and_days,
    area_sums,
    lowest_area,
    unpivot_areas,
)
from tillsight.operators.dashboard import WORST_MONTHS
from tillsight.operators.periods import (
    mean_daily_sales,
    lag_calendar_month,
    group_by_month,
)
from tillsight.operators.reports import mom_report
from tillsight.operators.versions import first_per_key


def decline_attribution(daily_df: DataFrame) -> DataFrame:
    """Attribute each month-over-month decline to the therapy area with the largest loss.

    Days with a null amount are excluded so that the per-area changes sum to the total change.
    """
    monthly_df = group_by_month(daily_df.filter(F.isnotnull(TOTAL)), OUTLET_KEY).agg(
        *area_sums(daily_df)
    )
    changes_df = monthly_df.withColumns(
        {
            area: F.col(area) - lag_calendar_month(area, OUTLET_KEY)
            for area in AREA_COLUMNS
        }
    )
    total_change = add_columns(AREA_COLUMNS)
    largest_loss = F.least(*AREA_COLUMNS)
    return changes_df.filter(total_change < 0).select(
        *OUTLET_KEY,
        "year",
        "month",
        total_change.alias("total_change"),
        lowest_area().alias("main_driver"),
        largest_loss.alias("driver_change"),
        percent(largest_loss, total_change).alias("driver_share_pct"),
        add_columns([(F.col(area) < 0).cast("int") for area in AREA_COLUMNS]).alias(
            "areas_down"
        ),
    )


def therapy_decline_streaks(daily_df: DataFrame, min_months: int) -> DataFrame:
    """Find streaks of consecutive months in which a therapy area's mean daily sales declined."""
    series_keys = (*OUTLET_KEY, "therapy")
    monthly_df = group_by_month(daily_df, OUTLET_KEY).agg(
        *area_sales_and_days(daily_df)
    )
    declines_df = (
        unpivot_areas(monthly_df, "level")
        .select(*series_keys, "year", "month", "level.*")
        .withColumn("prev_sales", lag_calendar_month("sales", series_keys))
        .withColumn("prev_days", lag_calendar_month("days", series_keys))
        .filter("sales * prev_days < prev_sales * days")
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    row_num = F.row_number().over(
        Window.partitionBy(*series_keys).orderBy("year", "month")
    )
    month_idx = month_index()
    return (
        declines_df.withColumn("streak", month_idx - row_num)
        .groupBy(*series_keys, "streak")
        .agg(
            F.min("year").alias("start_year"),
            F.min_by("month", month_idx).alias("start_month"),
            F.count("*").cast("int").alias("months"),
            F.min_by(ratio("prev_sales", "prev_days"), month_idx).alias("level_before"),
            F.max_by(ratio("sales", "days"), month_idx).alias("level_after"),
        )
        .filter(F.col("months") >= min_months)
        .drop("streak")
    )


def recurring_decline_months(daily_df: DataFrame) -> DataFrame:
    """Count how often each month of the year ranks among an outlet's ten worst declines."""
    rank_window = Window.partitionBy(*OUTLET_KEY).orderBy(
        "mom_growth_pct", "year", "month"
    )
    is_decline = F.col("mom_growth_pct") < 0
    outlet_counts_df = (
        mom_report(daily_df, OUTLET_KEY)
        .filter("mom_growth_pct IS NOT NULL")
        .withColumn("position", F.row_number().over(rank_window))
        .groupBy(*OUTLET_KEY, "month")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(is_decline).alias("declines"),
            F.count_if(is_decline & (F.col("position") <= WORST_MONTHS)).alias(
                "in_worst_ten"
            ),
        )
    )
    all_months_df = daily_df.sparkSession.range(1, 13, numPartitions=1).selectExpr(
        "int(id) AS month"
    )
    count_cols = ("compared", "declines", "in_worst_ten")
    return (
        outlet_counts_df.unionByName(all_months_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            F.count_if(F.col("in_worst_ten") >= 2).alias("recurring_outlets"),
        )
    )


def level_shifts(
    daily_df: DataFrame, min_months: int = 12, min_segment_months: int = 3
) -> DataFrame:
    """Find the least-squares change point in each outlet's monthly series of mean daily sales.

    Each segment is fitted with a constant. With k of n months before the split, minimizing the
    squared error means maximizing gap^2 / (k * (n - k)), where gap = n * sum_before - k * sum_all.
    The integer and fractional parts of this score are compared separately so that equal fits tie
    exactly. Ties resolve to the earliest split.
    """
    outlet_window = Window.partitionBy(*OUTLET_KEY)
    preceding_window = outlet_window.orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits_df = (
        group_by_month(daily_df, OUTLET_KEY)
        .agg(mean_daily_sales(daily_df).cast("decimal(18,2)").alias("level"))
        .filter("level IS NOT NULL")
        .withColumns(
            {
                "months_before": F.count("level").over(preceding_window),
                "sum_before": F.sum("level").over(preceding_window),
                "months": F.count("level").over(outlet_window),
                "sum_all": F.sum("level").over(outlet_window),
            }
        )
    )
    n_months = F.col("months")
    n_before = F.col("months_before")
    sum_all = F.col("sum_all")
    sum_before = F.col("sum_before")
    n_after = n_months - n_before
    gap_in_cents = ((n_months * sum_before - n_before * sum_all) * 100).cast(
        "decimal(19,0)"
    )
    gap_squared = gap_in_cents * gap_in_cents
    weight = n_before * n_after
    remainder = gap_squared % weight
    candidates_df = splits_df.filter(
        (n_months >= min_months) & (F.least(n_before, n_after) >= min_segment_months)
    )
    scored_df = candidates_df.withColumns(
        {
            "whole_fit": (gap_squared - remainder) / weight,
            "fractional_fit": ratio(remainder, weight),
        }
    )
    sort_order = (F.desc("whole_fit"), F.desc("fractional_fit"), "months_before")
    return first_per_key(scored_df, OUTLET_KEY, sort_order).select(
        *OUTLET_KEY,
        F.col("year").alias("shift_year"),
        F.col("month").alias("shift_month"),
        n_months.cast("int"),
        ratio(sum_before, n_before).alias("mean_before"),
        ratio(sum_all - sum_before, n_after).alias("mean_after"),
    )
