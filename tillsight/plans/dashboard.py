"""Dashboard datasets for the portfolio and for each outlet's saved filters.

A saved filter selects one outlet and a list of years, or all years if it has no list.
"""

import copy
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import CHAIN_KEY, FILTER_KEY, OUTLET_KEY
from tillsight.functions.exact import cast_decimals_to_double
from tillsight.operators import dashboard, narrative, reports
from tillsight.operators.enrich import enrich, sales_baselines, with_totals
from tillsight.operators.panels import panel_values
from tillsight.plans.inputs import (
    read_classified_days,
    read_flagged_days,
    read_raw_rows,
    read_sales_days,
)
from tillsight.plans.processing import folder_writer
from tillsight.plans.reports import BUSINESS_REPORTS, export_reports
from tillsight.session import run_concurrently
from tillsight.sources.report_files import load_report
from tillsight.sources.storage import join_path, staged, new_scratch_path
from tillsight.sources.tables import read_table

# Column display titles for the table panels.
_TITLES = {
    "worst_quarters": ("Place", "Quarter", "Bad days", "All days", "Underperforming"),
    "worst_months": ("Place", "Year", "Month", "Sales", "Change"),
    "yoy_table": ("Year", "Sales", "Year before", "Growth"),
}


class PortfolioDashboard:
    """Portfolio dashboard panels, built from a directory of exported reports.

    ``years`` filters the reports and defaults to all years. The quality report has no year column
    and is never filtered. If a report file is missing, its panels are empty.
    """

    REPORTS = (*BUSINESS_REPORTS, "quality")

    def __init__(
        self, spark: SparkSession, exports_dir: str, years: Sequence[int] | None = None
    ):
        load_tasks = (
            partial(load_report, spark, exports_dir, name) for name in self.REPORTS
        )
        self._reports = dict(zip(self.REPORTS, run_concurrently(spark, *load_tasks)))
        self._spark = spark
        self._years = years

    def showing(self, years: Sequence[int] | None) -> "PortfolioDashboard":
        """Return a copy with a different year filter that shares the loaded reports."""
        filtered_dashboard = copy.copy(self)
        filtered_dashboard._years = years
        return filtered_dashboard

    @contextmanager
    def cached(self) -> Iterator["PortfolioDashboard"]:
        """Eagerly cache the reports for reuse across year filters, and unpersist them on exit."""
        try:
            cache_tasks = (
                report_df.persist().count for report_df in self._reports.values()
            )
            run_concurrently(self._spark, *cache_tasks)
            yield self
        finally:
            for report_df in self._reports.values():
                report_df.unpersist()

    def report(self, name: str) -> DataFrame:
        """Return the named report, filtered to the selected years."""
        return dashboard.select_years(self._reports[name], self._years)

    def available_years(self) -> list[int]:
        """Return the years available in the year filter."""
        return dashboard.available_years(self._reports["yoy_growth"]).first()["years"]

    def headline_figures(self) -> DataFrame:
        """Return the KPIs: peak year, best growth, top therapy area and riskiest quarter."""
        filtered_reports = map(
            self.report, ("yoy_growth", "revenue", "underperformance")
        )
        return dashboard.headline_figures(
            dashboard.highlights_from_reports(*filtered_reports)
        )

    def check_tally(self) -> DataFrame:
        """Count the quality checks that passed, failed and warned."""
        return dashboard.check_tally(self.report("quality"))

    def metrics(self) -> dict[str, DataFrame]:
        """Return the two scalar metric panels, keyed by name."""
        return {
            "headline_figures": self.headline_figures(),
            "check_tally": self.check_tally(),
        }

    def every_selection(self) -> DataFrame:
        """Return all chart and table values, for all years combined and for each year."""
        return panel_values(self._reports)

    def panels(self) -> dict[str, DataFrame]:
        """Return all metrics, chart series and tables by name. Tables include display titles."""
        years = [
            y for y in self.available_years() if self._years is None or y in self._years
        ]
        quarterly_df = self.report("quarterly_rank")
        tables = {
            "worst_quarters": dashboard.worst_quarters(self.report("underperformance")),
            "worst_months": dashboard.worst_declining_months(self.report("mom")),
            "yoy_table": dashboard.yoy_table(self.report("yoy_growth")),
        }
        return {
            **self.metrics(),
            "annual_sales": self.report("yoy_growth").select("year", "annual_sales"),
            "revenue_by_therapy": dashboard.revenue_by_therapy(self.report("revenue")),
            "quarter_year_pivot": dashboard.quarter_year_pivot(quarterly_df, years),
            "day_types": dashboard.day_type_summary(self.report("weekend")),
            **{
                name: dashboard.with_titles(table, _TITLES[name])
                for name, table in tables.items()
            },
            "quality_checks": dashboard.coloured_checks(self.report("quality")),
        }


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = (2022, 2023, 2024),
    all_panels: bool = False,
) -> DataFrame:
    """Export the reports, load them into the dashboard and compute its KPIs.

    Writes the KPIs for the selected years and the quality check counts to ``panels``. If
    ``all_panels`` is set, also writes the data for every chart and table. Returns the KPIs.
    """
    output_dir = output_dir or new_scratch_path(spark, "dashboard")
    portfolio_dashboard = _export_and_load(spark, data_dir, output_dir).showing(years)
    write = folder_writer(join_path(output_dir, "panels"))
    with portfolio_dashboard.cached() if all_panels else nullcontext():
        panels = (
            portfolio_dashboard.panels()
            if all_panels
            else portfolio_dashboard.metrics()
        )
        write_tasks = (
            partial(write, name, panel_df) for name, panel_df in panels.items()
        )
        written_panels = dict(zip(panels, run_concurrently(spark, *write_tasks)))
    return cast_decimals_to_double(written_panels["headline_figures"])


def dashboard_panels_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and cache the reports, then compute every panel for all years and for each year.

    Writes and returns ``panel_values``: one row per year selection, panel and item, with its value
    and, for the two worst-period panels, its rank.
    """
    output_dir = output_dir or new_scratch_path(spark, "dashboard-panels")
    with _export_and_load(spark, data_dir, output_dir).cached() as portfolio_dashboard:
        return folder_writer(output_dir)(
            "panel_values", portfolio_dashboard.every_selection()
        )


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years available in each outlet's dashboard filter, in ascending order."""
    return dashboard.available_years(
        read_raw_rows(spark, data_dir), OUTLET_KEY, "sale_year"
    )


def filtered_yoy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year-over-year table with growth labels for each saved filter.

    Each year is compared with the outlet's previous year, even if the filter excludes that year.
    """
    yoy_df = reports.yoy_growth(read_sales_days(spark, data_dir), OUTLET_KEY)
    return cast_decimals_to_double(
        dashboard.yoy_table(_filter_report(spark, data_dir, yoy_df), FILTER_KEY)
    )


def filtered_revenue_by_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by therapy area over each saved filter's years.

    Sums the rounded yearly values so that the result reconciles with the revenue report.
    """
    revenue_df = reports.revenue_by_year_therapy(
        read_sales_days(spark, data_dir), OUTLET_KEY
    )
    return cast_decimals_to_double(
        dashboard.revenue_by_therapy(
            _filter_report(spark, data_dir, revenue_df), FILTER_KEY
        )
    )


def worst_quarters_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five quarters with the highest share of underperforming days per saved filter.

    Days are flagged against the outlet's all-time mean, so filters do not affect the flags.
    """
    quarterly_df = reports.underperformance(
        read_flagged_days(spark, data_dir, OUTLET_KEY), OUTLET_KEY
    )
    return dashboard.worst_quarters(
        _filter_report(spark, data_dir, quarterly_df), FILTER_KEY
    )


def worst_declining_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten steepest monthly declines per saved filter, labelled for display."""
    mom_df = reports.mom_report(read_sales_days(spark, data_dir), OUTLET_KEY)
    return dashboard.worst_declining_months(
        _filter_report(spark, data_dir, mom_df), FILTER_KEY
    )


def day_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the yearly weekday and weekend metrics for each saved filter.

    Selected years are weighted equally, regardless of their day counts.
    """
    weekend_pattern_df = reports.weekend_pattern(
        read_classified_days(spark, data_dir), OUTLET_KEY
    )
    return cast_decimals_to_double(
        dashboard.day_type_summary(
            _filter_report(spark, data_dir, weekend_pattern_df), FILTER_KEY
        )
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak year, best growth, top therapy area and riskiest quarter per saved filter.

    Ties are broken by the earliest period or the alphabetically first area.
    """
    highlights_df = dashboard.highlights_from_days(
        read_flagged_days(spark, data_dir, OUTLET_KEY), OUTLET_KEY
    )
    return cast_decimals_to_double(
        dashboard.headline_figures(
            _filter_report(spark, data_dir, highlights_df), FILTER_KEY
        )
    )


def quarter_year_pivot(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2021, 2022, 2023, 2024, 2025),
) -> DataFrame:
    """Pivot each chain's quarterly sales, with quarters as rows and ``years`` as columns."""
    quarterly_df = reports.quarterly_rank(
        read_classified_days(spark, data_dir), CHAIN_KEY
    )
    return cast_decimals_to_double(
        dashboard.quarter_year_pivot(quarterly_df, years, CHAIN_KEY)
    )


def executive_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each chain's executive summary text, along with the metrics it cites.

    Covers dependence on a single therapy area, years in which sales fell by 10 percent or more,
    the strongest quarter and the worst month. Independent outlets are grouped under a null chain.
    """
    return cast_decimals_to_double(
        narrative.executive_summary(read_sales_days(spark, data_dir), CHAIN_KEY)
    )


def _export_and_load(
    spark: SparkSession, data_dir: str, output_dir: str
) -> PortfolioDashboard:
    exports_dir = join_path(output_dir, "exports")
    raw_df = read_raw_rows(spark, data_dir)
    with staged(sales_baselines(with_totals(raw_df)), "baseline") as baseline_df:
        export_reports(enrich(raw_df, baselines=baseline_df), exports_dir)
    return PortfolioDashboard(spark, exports_dir)


def _filter_report(
    spark: SparkSession, data_dir: str, report_df: DataFrame
) -> DataFrame:
    return dashboard.apply_saved_filters(
        report_df, read_table(spark, data_dir, "dashboard_filters")
    )
