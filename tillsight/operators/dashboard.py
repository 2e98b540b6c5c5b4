"""Dashboard panels built from precomputed reports.

The year filter is applied after the reports are computed, so a selected year keeps its comparison
with a year that is filtered out. Every panel supports one dashboard or, with ``by``, many at once.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import AREA_COLUMNS, OUTLET_KEY, THERAPY_AREAS
from tillsight.functions import labels
from tillsight.functions.columns import ColumnOrName, sum_aggregates
from tillsight.functions.exact import rounded_mean, rounded_sum
from tillsight.functions.therapy import highest_area
from tillsight.operators.periods import with_yoy_growth
from tillsight.operators.quality import COUNTED_STATUSES
from tillsight.operators.reports import quarterly_metrics
from tillsight.operators.skew import salted_join

# Row limits for the worst-quarters and worst-months tables.
WORST_QUARTERS, WORST_MONTHS = 5, 10


def select_years(report: DataFrame, years: Collection[int] | None) -> DataFrame:
    """Filter a report to ``years``; a no-op if ``years`` is None or there is no year column."""
    if years is None or "year" not in report.columns:
        return report
    return report.filter(F.col("year").isin(*years))


def apply_saved_filters(report: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the matching rows of a per-outlet report for each ``filter_id``.

    The report is computed once per outlet, regardless of how many filters the outlet has.
    """
    return (
        salted_join(filters, report, OUTLET_KEY)
        .filter("selected_years IS NULL OR array_contains(selected_years, year)")
        .drop(*OUTLET_KEY, "selected_years")
    )


def available_years(
    rows: DataFrame, by: Sequence[str] = (), year_col: str = "year"
) -> DataFrame:
    """Collect the distinct ``years`` available to the filter, in ascending order."""
    distinct_years = rows.select(*by, year_col).distinct()
    return distinct_years.groupBy(*by).agg(
        F.sort_array(F.collect_list(year_col)).alias("years")
    )


def yoy_table(yoy: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format the year-over-year report with growth labels."""
    return yoy.select(
        *by,
        F.col("year").cast("string"),
        "annual_sales",
        F.col("prev_year").alias("prev_year_sales"),
        labels.growth_label("yoy_growth_pct").alias("growth_label"),
    )


def revenue_by_therapy(revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum each therapy area's revenue over the selected years."""
    total = F.zeroifnull(F.sum("total_revenue"))
    return revenue.groupBy(*by, "therapy").agg(total.alias("total_revenue"))


def quarter_year_pivot(
    quarters: DataFrame, years: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot quarterly sales to one row per quarter and one ``y<year>`` column per given year."""
    filtered = select_years(quarters, years)
    if not years:
        return filtered.select(*by, "quarter")
    # One conditional sum per year needs a single shuffle, whereas ``pivot`` needs two.
    year_columns = (
        F.sum(F.when(F.col("year") == year, F.col("quarterly_sales"))).alias(f"y{year}")
        for year in years
    )
    return filtered.groupBy(*by, "quarter").agg(*year_columns)


def riskiest_quarters(underperformance: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top five quarters by underperformance rate; ties go to the earlier quarter."""
    order_by = (F.desc("pct_underperforming"), "year", "quarter")
    return _top_n_per_group(underperformance, by, order_by, WORST_QUARTERS)


def steepest_declines(mom: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ten steepest monthly declines; ties go to the earlier month."""
    declines = mom.filter(F.col("trend").rlike("(?i)^declining$"))
    return _top_n_per_group(
        declines, by, ("mom_growth_pct", "year", "month"), WORST_MONTHS
    )


def worst_quarters(underperformance: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format :func:`riskiest_quarters` for display."""
    return riskiest_quarters(underperformance, by).select(
        *by,
        "position",
        labels.quarter_label().alias("period"),
        "bad_days",
        "total_days",
        labels.risk_label("pct_underperforming").alias("risk_label"),
    )


def worst_declining_months(mom: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format :func:`steepest_declines` for display."""
    return steepest_declines(mom, by).select(
        *by,
        "position",
        F.col("year").cast("string"),
        labels.month_name("month").alias("month"),
        labels.money_label("monthly_sales").alias("sales_label"),
        labels.growth_label("mom_growth_pct").alias("change_label"),
    )


def day_type_summary(weekend_report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average the yearly weekday and weekend metrics, weighting all years equally."""
    means = weekend_report.groupBy(*by, "day_type").agg(
        rounded_mean("avg_daily_sales").alias("avg_daily_sales"),
        rounded_mean("peak_sales").alias("peak_sales"),
    )
    return means.withColumn(
        "peak_in_range", F.max("peak_sales").over(Window.partitionBy(*by))
    )


def highlights_from_days(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the :func:`headline_figures` input, one row per year, in one pass over flagged days."""
    yearly_metrics = (
        quarterly_metrics(days, by)
        .groupBy(*by, "year")
        .agg(
            rounded_sum("sales").alias("annual_sales"),
            *(rounded_sum(area).alias(area) for area in AREA_COLUMNS),
            _value_at_max("pct_underperforming", "quarter", ties=["quarter"]).alias(
                "quarter"
            ),
            F.max("pct_underperforming").alias("pct_underperforming"),
        )
    )
    return with_yoy_growth(yearly_metrics, by)


def highlights_from_reports(
    yoy: DataFrame, revenue: DataFrame, underperformance: DataFrame
) -> DataFrame:
    """Build the :func:`headline_figures` input as the union of three precomputed reports."""
    area_revenue = revenue.withColumns(
        {
            area.column: F.when(F.col("therapy") == area.name, F.col("total_revenue"))
            for area in THERAPY_AREAS
        }
    )
    combined = yoy.unionByName(area_revenue, allowMissingColumns=True)
    return combined.unionByName(underperformance, allowMissingColumns=True)


def headline_figures(highlights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the peak year, best growth, top therapy area and riskiest quarter (null if absent)."""
    riskiest_quarter = _value_at_max(
        "pct_underperforming", labels.quarter_label(), ties=["year", "quarter"]
    )
    metrics = highlights.groupBy(*by).agg(
        _value_at_max("annual_sales", "year", ties=["year"]).alias("peak_year"),
        F.max("yoy_growth_pct").alias("best_yoy_growth_pct"),
        *sum_aggregates(*AREA_COLUMNS),
        riskiest_quarter.alias("worst_quarter"),
        F.max("pct_underperforming").alias("worst_pct"),
    )
    return metrics.withColumn("top_therapy", highest_area()).select(
        *by,
        "peak_year",
        "best_yoy_growth_pct",
        "top_therapy",
        "worst_quarter",
        "worst_pct",
    )


def coloured_checks(quality: DataFrame) -> DataFrame:
    """Add a status ``colour`` to a quality report; a no-op if it has no status column."""
    status = _status_column(quality)
    return (
        quality
        if status is None
        else quality.withColumn("colour", labels.status_colour(status))
    )


def check_tally(quality: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the checks in a quality report that passed, failed and warned."""
    status = _status_column(quality)
    if status is None:
        status = F.lit(None)
    counts = (
        F.count_if(status == value).alias(name)
        for name, value in COUNTED_STATUSES.items()
    )
    return quality.groupBy(*by).agg(*counts)


def with_titles(panel: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Rename a panel's columns for display; a no-op if the title and column counts differ."""
    return panel.toDF(*titles) if len(titles) == len(panel.columns) else panel


def _status_column(quality: DataFrame) -> Column | None:
    """Return the first column of a quality report with "status" in its name, or None."""
    return next(
        (F.col(f"`{name}`") for name in quality.columns if "status" in name.lower()),
        None,
    )


def _top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def _value_at_max(measure: str, value: ColumnOrName, ties: Sequence[str]) -> Column:
    """Aggregate to ``value`` at the highest non-null ``measure``; tie-break on lowest ``ties``."""
    return F.min_by(
        value, F.when(F.isnotnull(measure), F.struct(F.negative(measure), *ties))
    )
