"""Executive summary of the reports' main findings, as metrics and generated text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import AREA_COLUMNS, CRISIS_DECLINE_PCT
from tillsight.functions.columns import sum_aggregates
from tillsight.functions.dates import QUARTERS, quarter_of
from tillsight.functions.exact import growth_percent
from tillsight.functions.labels import month_name
from tillsight.operators import periods
from tillsight.operators.mix import with_top_area

# Add a coverage caveat to a decline if reported days also fell by at least this percentage.
LOW_COVERAGE_PCT = 15


def executive_summary(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize concentration risk, crisis years, the strongest quarter and the worst month.

    Returns the metrics and a ``summary`` text. The metrics match the revenue, year-over-year,
    quarterly rank and month-over-month reports. They are rolled up from one monthly aggregation,
    so the daily data is scanned once.
    """
    metrics_df = (
        _years(_monthly_declines(daily_df, by), by)
        .groupBy(*by)
        .agg(
            *sum_aggregates(*AREA_COLUMNS),
            F.sort_array(F.collect_list("crisis")).alias("crises"),
            _top_quarter_by_wins().alias("strongest"),
            F.count("annual_sales").cast("int").alias("years_reported"),
            F.min("decline").alias("worst"),
        )
    )
    has_revenue = F.col("total_revenue") > 0
    top_quarter = F.col("strongest")
    worst_month = F.col("worst")
    sentences = (
        _describe_concentration(),
        _describe_crisis_years(),
        _describe_strongest_quarter(),
        _describe_worst_month(),
    )
    return with_top_area(metrics_df).select(
        *by,
        F.when(has_revenue, F.col("top_therapy")).alias("top_therapy"),
        F.when(has_revenue, F.col("top_share_pct")).alias("top_share_pct"),
        (has_revenue & F.col("at_risk")).alias("concentration_risk"),
        F.col("crises.year").alias("crisis_years"),
        F.when(top_quarter["wins"] > 0, top_quarter["quarter"]).alias(
            "strongest_quarter"
        ),
        top_quarter["wins"].alias("years_strongest"),
        "years_reported",
        worst_month["year"].alias("worst_year"),
        worst_month["month"].alias("worst_month"),
        worst_month["pct"].alias("worst_month_pct"),
        F.concat_ws(" ", *sentences).alias("summary"),
    )


def _monthly_declines(daily_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute monthly sums and ``decline``. Invalid months only count toward yearly totals."""
    monthly_df = periods.monthly_sums(
        daily_df.filter(periods.HAS_YEAR), by
    ).withColumns(
        {
            "sales": F.col("monthly_sales"),
            "monthly_sales": F.round("monthly_sales", 2),
            "is_real": F.col("month").between(1, 12),
            "quarter": quarter_of("month"),
        }
    )
    if by:
        # Repartition once so that all downstream windows and aggregations share one shuffle.
        monthly_df = monthly_df.repartition(*by)
    series_keys = [*by, "is_real"]
    growth_pct = F.col("mom_growth_pct")
    decline = F.struct(growth_pct.alias("pct"), "year", "month", "days_pct")
    return (
        periods.with_mom_growth(monthly_df, series_keys, places=1)
        .transform(_with_change_in_days, series_keys, "year", "month")
        .withColumn("decline", F.when(F.col("is_real") & (growth_pct < 0), decline))
    )


def _years(monthly_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up to yearly sums with each year's best quarters, worst decline and crisis details."""
    agg_exprs = sum_aggregates("sales", "trading_days", *AREA_COLUMNS)
    agg_exprs.append(F.min("decline").alias("decline"))
    best_quarter = F.when(F.col("sales") == F.col("best_sales"), F.col("quarter"))
    yearly_df = (
        monthly_df.groupBy(*by, "year", "quarter")
        .agg(*agg_exprs)
        .withColumn("best_sales", F.max("sales").over(Window.partitionBy(*by, "year")))
        .groupBy(*by, "year")
        .agg(F.collect_list(best_quarter).alias("best_quarters"), *agg_exprs)
        .withColumn("annual_sales", F.round("sales", 2))
    )
    growth_pct = F.col("yoy_growth_pct")
    crisis = F.struct("year", growth_pct.alias("pct"), "days_pct")
    return (
        periods.with_yoy_growth(yearly_df, by)
        .transform(_with_change_in_days, by, "year")
        .withColumn("crisis", F.when(growth_pct <= -CRISIS_DECLINE_PCT, crisis))
    )


def _with_change_in_days(rows: DataFrame, by: Sequence[str], *period: str) -> DataFrame:
    prev_days = periods.lag_available_period("trading_days", by, *period)
    change_pct = growth_percent("trading_days", "prev_days")
    return rows.withColumn("prev_days", prev_days).withColumn("days_pct", change_pct)


def _top_quarter_by_wins() -> Column:
    """Return an aggregate for the ``quarter`` with the most yearly ``wins``, earliest on a tie."""
    win_counts = (
        F.struct(
            F.count_if(F.array_contains("best_quarters", quarter))
            .cast("int")
            .alias("wins"),
            F.lit(-index).alias("precedence"),
            F.lit(quarter).alias("quarter"),
        )
        for index, quarter in enumerate(QUARTERS)
    )
    return F.greatest(*win_counts)


def _describe_concentration() -> Column:
    sentence = F.format_string(
        "The largest therapy area is %s with %s%% of revenue, which is %s concentration risk.",
        "top_therapy",
        "top_share_pct",
        F.when(F.col("at_risk"), "a").otherwise("no"),
    )
    return F.when(F.col("total_revenue") > 0, sentence).otherwise(
        "No revenue was reported."
    )


def _describe_crisis_years() -> Column:
    descriptions = F.transform(
        "crises",
        lambda crisis: F.concat_ws(" ", crisis["year"], _describe_decline(crisis)),
    )
    crises_text = F.array_join(descriptions, ", ")
    n_crises = F.size("crises")
    return (
        F.when(n_crises == 0, f"No year fell by {CRISIS_DECLINE_PCT}% or more.")
        .when(n_crises == 1, F.format_string("Crisis year: %s.", crises_text))
        .otherwise(F.format_string("Crisis years: %s.", crises_text))
    )


def _describe_strongest_quarter() -> Column:
    sentence = F.format_string(
        "%s was the strongest quarter in %d of %d %s.",
        "strongest.quarter",
        "strongest.wins",
        "years_reported",
        F.when(F.col("years_reported") == 1, "year").otherwise("years"),
    )
    return F.when(F.col("strongest.wins") > 0, sentence)


def _describe_worst_month() -> Column:
    worst_month = F.col("worst")
    sentence = F.format_string(
        "The worst month was %s %d %s.",
        month_name(worst_month["month"]),
        worst_month["year"],
        _describe_decline(worst_month),
    )
    return F.when(worst_month.isNotNull(), sentence).otherwise("No month declined.")


def _describe_decline(period: Column) -> Column:
    """Format a decline in parentheses, with a caveat if the period has low reporting coverage."""
    pct = period["pct"]
    coverage_drop_pct = -period["days_pct"]
    caveat_text = F.format_string(
        "(%s%%, on %s%% fewer reported days)", pct, coverage_drop_pct
    )
    default_text = F.format_string("(%s%%)", pct)
    return F.when(coverage_drop_pct >= LOW_COVERAGE_PCT, caveat_text).otherwise(
        default_text
    )
