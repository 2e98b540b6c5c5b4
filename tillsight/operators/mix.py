"""Sales mix: dominant therapy areas, revenue by product code and concentration risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import AREA_COLUMNS, CONCENTRATION_PCT, PRODUCT_CODES, TOTAL
from tillsight.functions.columns import add_columns
from tillsight.functions.exact import fast_sum, percent
from tillsight.functions.therapy import area_sums, highest_area, unpivot_areas
from tillsight.operators.periods import mom_trends, group_by_month, group_by_year


def therapy_mom_trends(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute month-over-month growth for each therapy area."""
    series_keys = [*by, "therapy"]
    area_sales_df = unpivot_areas(
        group_by_month(daily_df, by).agg(*area_sums(daily_df)), "sales"
    )
    monthly_df = area_sales_df.select(
        *series_keys, "year", "month", F.round("sales", 2).alias("monthly_sales")
    )
    return mom_trends(monthly_df, series_keys)


def dominant_therapy_days(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the days per year each area was dominant, and how many of those had a null amount."""
    counts_df = group_by_year(daily_df, by, "dominant_therapy").agg(
        F.count("*").alias("days"), F.count_if(F.isnull(TOTAL)).alias("uncertain_days")
    )
    return (
        counts_df.withColumn(
            "year_days", F.sum("days").over(Window.partitionBy(*by, "year"))
        )
        .withColumn("share_pct", percent("days", "year_days"))
        .drop("year_days")
    )


def product_code_revenue(df: DataFrame, therapy_map_df: DataFrame) -> DataFrame:
    """Compute each product code's yearly revenue, null count and share of its therapy area."""
    code_aggs = (
        F.struct(
            F.lit(code.upper()).alias("product_code"),
            fast_sum(df, code).alias("sales"),
            F.count_if(F.isnull(code)).alias("null_amounts"),
        )
        for code in PRODUCT_CODES
    )
    return (
        group_by_year(df)
        .agg(F.array(*code_aggs).alias("codes"))
        .select("year", F.inline("codes"))
        .join(therapy_map_df, "product_code", "left")
        .withColumn(
            "area_sales", F.sum("sales").over(Window.partitionBy("year", "therapy"))
        )
        .select(
            "year",
            "product_code",
            "therapy",
            F.round("sales", 2).alias("revenue"),
            "null_amounts",
            percent("sales", "area_sales").alias("share_of_therapy_pct"),
        )
    )


def with_top_area(area_sums_df: DataFrame) -> DataFrame:
    """Replace the area columns with the top area's name, revenue, share and risk flag."""
    revenue_df = area_sums_df.fillna(0, AREA_COLUMNS).withColumns(
        {
            "top_therapy": highest_area(),
            "top_revenue": F.greatest(*AREA_COLUMNS),
            "total_revenue": add_columns(AREA_COLUMNS),
        }
    )
    return revenue_df.drop(*AREA_COLUMNS).withColumns(
        {
            "top_share_pct": percent("top_revenue", "total_revenue"),
            "at_risk": F.col("top_revenue") * 100
            > F.col("total_revenue") * CONCENTRATION_PCT,
        }
    )


def concentration_risk(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each year with revenue, flag whether one therapy area accounts for more than half."""
    return with_top_area(group_by_year(daily_df, by).agg(*area_sums(daily_df))).filter(
        "total_revenue > 0"
    )
