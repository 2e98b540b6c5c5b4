"""Analyses that explain the reports: therapy mix, declines, seasonality and peer comparisons."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import CHAIN_KEY, OUTLET_KEY
from tillsight.functions.exact import cast_decimals_to_double
from tillsight.operators import (
    day_series,
    declines,
    early_warnings,
    growth,
    mix,
    peers,
    seasons,
)
from tillsight.plans.inputs import read_classified_days, read_raw_rows, read_sales_days
from tillsight.sources.tables import read_table


def therapy_mom_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth per chain and therapy area.

    This reveals areas that decline for months while total sales stay flat.
    """
    return cast_decimals_to_double(
        mix.therapy_mom_trends(read_sales_days(spark, data_dir), CHAIN_KEY)
    )


def dominant_therapy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each therapy area had the highest sales, per chain and year.

    ``uncertain_days`` counts those with a missing amount, where the top area may be wrong.
    """
    return cast_decimals_to_double(
        mix.dominant_therapy_days(read_classified_days(spark, data_dir), CHAIN_KEY)
    )


def product_code_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly revenue and missing amounts per product code, grouped by therapy mapping."""
    therapy_map = read_table(spark, data_dir, "therapy_map")
    return cast_decimals_to_double(
        mix.product_code_revenue(read_raw_rows(spark, data_dir), therapy_map)
    )


def concentration_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top therapy area per outlet and year, and flag revenue shares above 50 percent."""
    return cast_decimals_to_double(
        mix.concentration_risk(read_sales_days(spark, data_dir), OUTLET_KEY)
    )


def decline_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's declining months, with the therapy area that had the largest loss.

    That area's share of the loss exceeds 100 percent when the other areas had a net gain.
    """
    return cast_decimals_to_double(
        declines.decline_attribution(read_sales_days(spark, data_dir))
    )


def therapy_decline_streaks(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find consecutive months of falling mean daily sales per outlet and therapy area.

    A month without sales data ends a streak.
    """
    return declines.therapy_decline_streaks(
        read_sales_days(spark, data_dir), min_months
    )


def recurring_decline_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the calendar months that recur among outlets' ten worst declines.

    Declines in these months are more likely to be seasonal than to indicate a problem.
    """
    return declines.recurring_decline_months(read_sales_days(spark, data_dir))


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the month with the strongest sustained rise or fall in each outlet's mean daily sales.

    An outlet needs twelve months of sales, with at least three on each side of the shift.
    """
    return declines.level_shifts(read_sales_days(spark, data_dir))


def crisis_recovery(
    spark: SparkSession, data_dir: str, min_days: int = growth.MIN_MONTH_DAYS
) -> DataFrame:
    """Find years in which an outlet's mean daily sales fell by 10 percent, and classify recovery.

    Adjacent years are compared on the months in which both have ``min_days`` current days. Recovery
    is full if the next year's growth offsets the drop, partial if it falls short, and none if there
    is no growth. Without a comparable next year, it is unknown if the outlet traded after the gap,
    closed if it has stopped reporting, and pending otherwise.
    """
    return cast_decimals_to_double(
        growth.crisis_recovery(read_raw_rows(spark, data_dir), min_days)
    )


def growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the portfolio's year-over-year sales change by outlet status.

    There is one row per group of outlets (opened, closed, grew or shrank). The rows sum to the
    year's total change.
    """
    return cast_decimals_to_double(
        growth.growth_bridge(read_sales_days(spark, data_dir))
    )


def hidden_monthly_drops(
    spark: SparkSession, data_dir: str, min_drop_pct: int = 20
) -> DataFrame:
    """Find each outlet's sharp monthly drops that are masked by quarterly aggregation.

    A month qualifies if mean daily sales fell by at least ``min_drop_pct`` month over month but
    did not fall quarter over quarter.
    """
    days = read_sales_days(spark, data_dir)
    return cast_decimals_to_double(
        early_warnings.hidden_monthly_drops(days, min_drop_pct)
    )


def regional_shocks(
    spark: SparkSession, data_dir: str, min_outlets: int = 5
) -> DataFrame:
    """Compute the share of outlets with daily sales down 10 percent YoY, per region and month.

    A majority indicates a market shock rather than an outlet-specific problem. Region names are
    trimmed and lowercased, and unregistered outlets are grouped under a null region.
    """
    days = read_sales_days(spark, data_dir)
    outlets = read_table(spark, data_dir, "outlets")
    return cast_decimals_to_double(
        early_warnings.regional_shocks(days, outlets, min_outlets)
    )


def mid_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each outlet's annual sales as of the end of June, and flag outlets for review.

    First-half sales are scaled by the previous year's full-year to first-half ratio. An outlet that
    is 10 percent behind is heading for a crisis year. Complete years also include actual sales.
    """
    return cast_decimals_to_double(
        early_warnings.mid_year_review(read_sales_days(spark, data_dir))
    )


def best_quarter_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently each quarter is an outlet's strongest across its complete years."""
    return seasons.best_quarter_consistency(read_classified_days(spark, data_dir))


def quarterly_sales_targets(
    spark: SparkSession, data_dir: str, growth_pct: int = 5
) -> DataFrame:
    """Compute each active outlet's quarterly targets for the year after the latest sales day.

    The annual target is trailing twelve-month sales increased by ``growth_pct``. It is allocated
    by each quarter's share of sales over the outlet's complete years (or the portfolio's, if it has
    none), so stronger quarters get higher targets.
    """
    return cast_decimals_to_double(
        seasons.quarterly_targets(read_raw_rows(spark, data_dir), growth_pct)
    )


def weekday_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand per outlet, therapy area and weekday on current days, to schedule restocking.

    A demand index of 120 percent means 20 percent above the outlet's daily mean.
    """
    return cast_decimals_to_double(
        seasons.weekday_demand(read_raw_rows(spark, data_dir))
    )


def trailing_baseline_flags(
    spark: SparkSession, data_dir: str, span_days: int = 90
) -> DataFrame:
    """Flag each current day against the outlet's mean over the prior ``span_days`` calendar days.

    Unlike flags based on the all-time mean, these don't change when later days arrive.
    """
    return cast_decimals_to_double(
        day_series.trailing_baseline_flags(read_raw_rows(spark, data_dir), span_days)
    )


def underperforming_spells(
    spark: SparkSession, data_dir: str, min_days: int = 7
) -> DataFrame:
    """Find each outlet's streaks of underperforming current days and the shortfall from its mean.

    A missing day or a null total ends a streak.
    """
    return day_series.underperforming_spells(read_raw_rows(spark, data_dir), min_days)


def partial_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and per-day growth for each outlet and month, using current days.

    Normalising by reported days keeps a partially reported month from looking like a sharp drop.
    """
    return cast_decimals_to_double(
        day_series.partial_periods(read_raw_rows(spark, data_dir))
    )


def like_for_like_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's YoY growth on the current days that its outlets reported in both years.

    Openings, closures and incomplete years don't affect the result.
    """
    return cast_decimals_to_double(
        day_series.like_for_like_yoy(read_raw_rows(spark, data_dir))
    )


def therapy_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-term sales trend per outlet and therapy area, using current days.

    The slope is the change in daily sales over one year.
    """
    return day_series.therapy_trend_slopes(read_raw_rows(spark, data_dir))


def region_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual sales by region and chain, with subtotals for each and a portfolio total.

    The chain comes from the sales row, and the region is looked up from its outlet.
    """
    outlets = read_table(spark, data_dir, "outlets")
    return cast_decimals_to_double(
        peers.region_chain_rollup(read_sales_days(spark, data_dir), outlets)
    )


def outlet_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outlets by average daily sales within each chain and year, and add their names.

    An outlet that changed chains during a year is ranked in both.
    """
    outlets, chains = (
        read_table(spark, data_dir, name) for name in ("outlets", "chains")
    )
    return cast_decimals_to_double(
        peers.league_table(read_sales_days(spark, data_dir), outlets, chains)
    )


def chain_peer_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days below 80 percent of the chain's median daily sales, per outlet and month.

    A chain-wide decline also lowers that month's median, so only outlet-specific shortfalls show.
    """
    return cast_decimals_to_double(
        peers.chain_peer_shortfall(read_sales_days(spark, data_dir))
    )


def outlet_pareto_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign outlets to ABC classes by their share of each year's portfolio revenue.

    The largest outlets that together account for 80 percent are class A, those that account for
    the next 15 percent are class B, and the rest are class C.
    """
    return cast_decimals_to_double(
        peers.pareto_classes(read_sales_days(spark, data_dir))
    )
