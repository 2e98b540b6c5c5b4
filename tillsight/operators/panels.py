"""Dashboard chart and table values in long format, for each year selection."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.columns import ColumnOrName, as_column
from tillsight.operators import dashboard
from tillsight.operators.quality import COUNTED_STATUSES

ALL_YEARS = "all"
_SELECTION = ("selection",)


def panel_values(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Reshape the reports into ``selection``, ``panel``, ``item``, ``value`` and ``position``.

    The selections are ``ALL_YEARS`` and each year in the year-over-year report. The quality report
    has no year column, so it is included in full for every selection.
    """
    available_years = dashboard.available_years(reports["yoy_growth"]).first()["years"]
    expanded_reports = {
        name: _expand_by_selection(df, available_years) for name, df in reports.items()
    }
    yearly_df = expanded_reports["yoy_growth"]
    quarter_label = labels.quarter_label()
    month_label = F.concat_ws(" ", "year", labels.month_name("month"))
    revenue_df = dashboard.revenue_by_therapy(expanded_reports["revenue"], _SELECTION)
    worst_quarters_df = dashboard.riskiest_quarters(
        expanded_reports["underperformance"], _SELECTION
    )
    day_types_df = dashboard.day_type_summary(expanded_reports["weekend"], _SELECTION)
    worst_months_df = dashboard.steepest_declines(expanded_reports["mom"], _SELECTION)
    check_counts_df = dashboard.check_tally(reports["quality"]).withColumnsRenamed(
        COUNTED_STATUSES
    )
    statuses_df = _expand_by_selection(
        check_counts_df.unpivot([], None, "status", "checks"), available_years
    )
    panels = [
        _build_panel("annual", yearly_df, "year", "annual_sales"),
        _build_panel("growth", yearly_df, "year", "yoy_growth_pct"),
        _build_panel("therapy", revenue_df, "therapy", "total_revenue"),
        _build_panel(
            "quarterly",
            expanded_reports["quarterly_rank"],
            quarter_label,
            "quarterly_sales",
        ),
        _build_panel(
            "worst_quarters", worst_quarters_df, quarter_label, "pct_underperforming"
        ),
        _build_panel("day_type", day_types_df, "day_type", "avg_daily_sales"),
        _build_panel("worst_months", worst_months_df, month_label, "mom_growth_pct"),
        _build_panel("quality", statuses_df, "status", "checks"),
    ]
    return reduce(DataFrame.union, panels)


def _expand_by_selection(report_df: DataFrame, available_years: list[int]) -> DataFrame:
    """Explode each row into one row per ``selection`` that includes it."""
    selections = F.lit([ALL_YEARS, *map(str, available_years)])
    if "year" in report_df.columns:
        row_selections = F.array(F.lit(ALL_YEARS), F.col("year").cast("string"))
        selections = F.array_intersect(row_selections, selections)
    return report_df.withColumn("selection", F.explode(selections))


def _build_panel(
    name: str, df: DataFrame, item_col: ColumnOrName, value_col: str
) -> DataFrame:
    position = F.col("position") if "position" in df.columns else F.lit(None)
    return df.select(
        *_SELECTION,
        F.lit(name).alias("panel"),
        as_column(item_col).cast("string").alias("item"),
        F.col(value_col).cast("double").alias("value"),
        position.cast("int").alias("position"),
    )
