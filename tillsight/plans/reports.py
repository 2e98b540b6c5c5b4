"""Business reports, and the jobs that write them at portfolio and outlet level."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import ALERT_PCT, OUTLET_KEY, UNDERPERFORMANCE_FACTOR
from tillsight.functions.exact import cast_decimals_to_double
from tillsight.operators import quality, reports
from tillsight.operators.enrich import enrich
from tillsight.operators.skew import shuffles_sized_for
from tillsight.plans.inputs import (
    read_classified_days,
    read_flagged_days,
    read_raw_rows,
    read_sales_days,
)
from tillsight.plans.processing import folder_writer, run_per_outlet
from tillsight.session import run_concurrently
from tillsight.sources.report_files import export_report, load_report
from tillsight.sources.storage import join_path, staged, new_scratch_path


class BusinessReport(NamedTuple):
    """A report's builder function, within-year dimension column and primary metric column."""

    build: Callable[..., DataFrame]
    item: str | None
    value: str


BUSINESS_REPORTS = {
    "yoy_growth": BusinessReport(reports.yoy_growth, None, "annual_sales"),
    "revenue": BusinessReport(
        reports.revenue_by_year_therapy, "therapy", "total_revenue"
    ),
    "mom": BusinessReport(reports.mom_report, "month", "monthly_sales"),
    "weekend": BusinessReport(reports.weekend_pattern, "day_type", "avg_daily_sales"),
    "quarterly_rank": BusinessReport(
        reports.quarterly_rank, "quarter", "quarterly_sales"
    ),
    "underperformance": BusinessReport(reports.underperformance, "quarter", "bad_days"),
}


def export_reports(enriched_df: DataFrame, exports_dir: str) -> None:
    """Export the six business reports and the quality report for enriched daily rows as CSV."""

    def build_quality_report(preaggregated_df: DataFrame) -> DataFrame:
        return quality.report(
            quality.check_preaggregated(preaggregated_df, enriched_df)
        )

    builders = {name: report.build for name, report in BUSINESS_REPORTS.items()}
    builders["quality"] = build_quality_report

    def export(name: str, preaggregated_df: DataFrame) -> None:
        export_report(builders[name](preaggregated_df), exports_dir, name)

    with staged(
        reports.preaggregate(enriched_df, further=quality.row_check_aggregates()),
        "condensed",
    ) as preaggregated_df:
        run_concurrently(
            enriched_df.sparkSession,
            *(partial(export, name, preaggregated_df) for name in builders),
        )


def business_reports_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched daily table and export all reports from it to ``exports``.

    All reports read the same table, so their metrics are consistent. Returns the primary metric
    of each business report row, read back from the exported files.
    """
    output_dir = output_dir or new_scratch_path(spark, "business-reports")
    write = folder_writer(output_dir)
    exports_dir = join_path(output_dir, "exports")
    export_reports(
        write("daily_enriched", read_flagged_days(spark, data_dir)), exports_dir
    )

    def load_primary_metrics(name: str) -> DataFrame:
        return _select_primary_metrics(name, load_report(spark, exports_dir, name))

    metric_dfs = run_concurrently(
        spark, *(partial(load_primary_metrics, name) for name in BUSINESS_REPORTS)
    )
    return reduce(DataFrame.union, metric_dfs)


def outlet_reports_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the per-outlet ETL and write the six business reports for each outlet that passes.

    Each report is one Parquet table in ``reports``, which dashboards filter by outlet. Returns the
    primary metric of each written row.
    """
    output_dir = output_dir or new_scratch_path(spark, "outlet-reports")
    _, published = run_per_outlet(read_raw_rows(spark, data_dir), output_dir)
    write = folder_writer(join_path(output_dir, "reports"))

    def write_report(name: str, preaggregated_df: DataFrame) -> DataFrame:
        report_df = BUSINESS_REPORTS[name].build(preaggregated_df, OUTLET_KEY)
        return _select_primary_metrics(name, write(name, report_df), OUTLET_KEY)

    with (
        shuffles_sized_for(published.daily_enriched),
        staged(
            reports.preaggregate(published.daily_enriched, OUTLET_KEY), "condensed-days"
        ) as staged_df,
    ):
        metric_dfs = run_concurrently(
            spark,
            *(partial(write_report, name, staged_df) for name in BUSINESS_REPORTS),
        )
    return reduce(DataFrame.union, metric_dfs)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual portfolio sales and growth against the previous available year.

    Partial years are compared without adjustment; ``like_for_like_yoy`` corrects for that.
    """
    return cast_decimals_to_double(reports.yoy_growth(read_sales_days(spark, data_dir)))


def revenue_by_year_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate portfolio revenue by year and therapy area.

    A null amount excludes a day from that therapy area only, not from the other three.
    """
    return cast_decimals_to_double(
        reports.revenue_by_year_therapy(read_sales_days(spark, data_dir))
    )


def mom_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month portfolio growth, labelled Growing or Declining.

    This shows sudden drops that quarterly totals hide. The first month in the data is omitted.
    """
    return cast_decimals_to_double(reports.mom_report(read_sales_days(spark, data_dir)))


def weekend_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average, maximum and minimum sales for weekdays and weekends, per year.

    The day type is derived from the weekday name in the source data, not from the date.
    """
    return cast_decimals_to_double(
        reports.weekend_pattern(read_classified_days(spark, data_dir))
    )


def quarterly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the quarters within each year by portfolio sales. Ties share a rank."""
    return cast_decimals_to_double(
        reports.quarterly_rank(read_classified_days(spark, data_dir))
    )


def underperformance(
    spark: SparkSession, data_dir: str, factor: Decimal = UNDERPERFORMANCE_FACTOR
) -> DataFrame:
    """Compute the share of underperforming days per quarter.

    A day underperforms if its total is less than ``factor`` times the portfolio's daily mean.
    """
    return cast_decimals_to_double(
        reports.underperformance(enrich(read_raw_rows(spark, data_dir), factor=factor))
    )


def underperformance_alerts(
    spark: SparkSession,
    data_dir: str,
    factor: Decimal = UNDERPERFORMANCE_FACTOR,
    alert_pct: int = ALERT_PCT,
) -> DataFrame:
    """Return the outlet quarters in which more than ``alert_pct`` percent of days underperformed.

    A day underperforms if its total is less than ``factor`` times the outlet's own daily mean.
    """
    enriched_df = enrich(read_raw_rows(spark, data_dir), OUTLET_KEY, factor=factor)
    return cast_decimals_to_double(
        reports.underperformance_alerts(enriched_df, OUTLET_KEY, alert_pct)
    )


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each therapy area's all-time revenue and its share of the portfolio total."""
    return cast_decimals_to_double(
        reports.revenue_share(read_sales_days(spark, data_dir))
    )


def weekend_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekend uplift in daily sales per outlet and for the portfolio (null outlet).

    Days are weighted equally, unlike in the dashboard's ``day_type_summary``.
    """
    return cast_decimals_to_double(
        reports.weekend_premium(read_classified_days(spark, data_dir), *OUTLET_KEY)
    )


def _select_primary_metrics(
    name: str, report_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    _, dimension_col, metric_col = BUSINESS_REPORTS[name]
    return report_df.select(
        *group_cols,
        F.lit(name).alias("report"),
        "year",
        (F.col(dimension_col).cast("string") if dimension_col else F.lit("all")).alias(
            "item"
        ),
        F.col(metric_col).cast("double").alias("value"),
    )
