"""Outlet peer comparisons: region and chain rollups, rankings and Pareto revenue classes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import CHAIN_KEY, OUTLET_KEY, TOTAL
from tillsight.functions.columns import first_matching_label
from tillsight.functions.exact import fast_sum, percent, rounded_sum, underperforms
from tillsight.operators.periods import (
    HAS_MONTH,
    mean_daily_sales,
    group_by_month,
    group_by_year,
)
from tillsight.operators.ranks import medians, with_rank, with_running_total
from tillsight.operators.skew import salted_join

# Cumulative revenue thresholds (%) for classes A and B, largest outlets first; the rest are C.
PARETO_CLASSES = {"A": 80, "B": 95}


def region_chain_rollup(daily_df: DataFrame, outlets_df: DataFrame) -> DataFrame:
    """Aggregate annual sales by region and chain, with subtotals for each and a portfolio total.

    Sales are pre-aggregated per outlet to reduce the input to the join and the four grouping sets.
    """
    annual_df = group_by_year(daily_df, (*OUTLET_KEY, *CHAIN_KEY)).agg(
        F.count("*").alias("days"), fast_sum(daily_df, TOTAL).alias("sales")
    )
    with_region_df = annual_df.join(
        outlets_df.select(*OUTLET_KEY, "region_name"), list(OUTLET_KEY), "left"
    )
    keys = ["year", "region_name", "chain_id"]
    grouping_sets = [keys, ["year", "region_name"], ["year", "chain_id"], ["year"]]
    by_region = F.grouping("region_name") == 0
    by_chain = F.grouping("chain_id") == 0
    levels = {
        "region_chain": by_region & by_chain,
        "region": by_region,
        "chain": by_chain,
    }
    return (
        with_region_df.groupingSets(grouping_sets, *keys)
        .agg(
            first_matching_label(levels).otherwise("portfolio").alias("level"),
            F.count_distinct(*OUTLET_KEY).alias("outlets"),
            F.sum("days").alias("days"),
            rounded_sum("sales").alias("sales"),
        )
        .select("level", *keys, "outlets", "days", "sales")
    )


def league_table(
    daily_df: DataFrame, outlets_df: DataFrame, chains_df: DataFrame
) -> DataFrame:
    """Rank outlets by average daily sales per chain and year, and add outlet and chain names."""
    # Listing the mean first lets the ranking reuse this aggregation even though it ignores ``days``.
    avg_sales_df = group_by_year(_chain_days(daily_df), (*CHAIN_KEY, *OUTLET_KEY)).agg(
        mean_daily_sales(daily_df).alias("avg_daily_sales"),
        F.count(TOTAL).alias("days"),
    )
    return (
        with_rank(avg_sales_df, (*CHAIN_KEY, "year"), "avg_daily_sales")
        .join(outlets_df.select(*OUTLET_KEY, "outlet_name"), list(OUTLET_KEY), "left")
        .join(chains_df, list(CHAIN_KEY), "left")
        .select(
            "chain_id",
            "year",
            "outlet_id",
            "chain_name",
            "outlet_name",
            "days",
            "avg_daily_sales",
            "rank",
            F.col("group_size").alias("ranked_outlets"),
        )
    )


def chain_peer_shortfall(daily_df: DataFrame) -> DataFrame:
    """Count underperforming days per outlet and month against the chain's median daily sales."""
    chain_month_keys = (*CHAIN_KEY, "sale_year", "sale_month")
    valid_df = _chain_days(daily_df).filter(HAS_MONTH)
    medians_df = medians(valid_df, chain_month_keys, TOTAL)
    joined_df = salted_join(
        valid_df, medians_df, chain_month_keys, "left", row_count="group_size"
    )
    return group_by_month(joined_df, (*CHAIN_KEY, *OUTLET_KEY)).agg(
        F.any_value("median").alias("chain_median"),
        F.count("*").alias("days"),
        F.count_if(underperforms(TOTAL, "median", F.lit(1))).alias("days_below"),
    )


def pareto_classes(daily_df: DataFrame) -> DataFrame:
    """Classify outlets with positive annual sales as A, B or C by larger outlets' revenue share.

    Outlets with equal sales in a year always get the same class and cumulative share.
    """
    annual_df = (
        group_by_year(daily_df, OUTLET_KEY)
        .agg(fast_sum(daily_df, TOTAL).alias("sales"))
        .filter("sales > 0")
    )
    distinct_sales_df = annual_df.groupBy("year", "sales").agg(
        F.count("*").alias("outlets"), F.sum("sales").alias("revenue")
    )
    total = F.col("group_total")
    revenue_above = total - F.col("up_to")
    conditions = {
        name: revenue_above * 100 < total * pct for name, pct in PARETO_CLASSES.items()
    }
    classes_df = with_running_total(
        distinct_sales_df, ["year"], "sales", "revenue"
    ).select(
        "year",
        "sales",
        "outlets",
        percent(revenue_above + F.col("revenue"), total).alias("cumulative_share_pct"),
        first_matching_label(conditions).otherwise("C").alias("revenue_class"),
    )
    classified_df = salted_join(
        annual_df, classes_df, ["year", "sales"], "left", row_count="outlets"
    )
    return classified_df.select(
        "year", *OUTLET_KEY, "sales", "cumulative_share_pct", "revenue_class"
    )


def _chain_days(daily_df: DataFrame) -> DataFrame:
    return daily_df.filter(F.isnotnull(*CHAIN_KEY) & F.isnotnull(TOTAL))
