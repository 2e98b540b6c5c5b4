"""Batch ETL jobs over ingested daily rows, and their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import AREA_COLUMNS, AREA_TOTALS, OUTLET_KEY, TOTAL
from tillsight.functions.exact import cast_decimals_to_double
from tillsight.operators import dashboard, periods, quality
from tillsight.operators.enrich import with_totals
from tillsight.operators.versions import consolidate_days
from tillsight.plans import processing
from tillsight.plans.inputs import read_flagged_days, read_raw_rows, read_sales_days
from tillsight.sources import catalog
from tillsight.sources.storage import join_path, empty_table, staged, new_scratch_path

# Tables to register in the catalog, mapped to the sales expression summed for reconciliation.
_REGISTERED_TABLES = {
    "quality_reports": "NULL",
    "daily_enriched": TOTAL,
    "monthly_summary": "monthly_sales",
    "mom_trends": "monthly_sales",
}
_TABLE_CONTENTS_SQL = """
    SELECT '{table}' AS table_name,
           count(*) AS row_count,
           count(DISTINCT outlet_id) AS outlet_count,
           CAST(sum({sales}) AS DOUBLE) AS total_sales
    FROM {name}
"""


def daily_etl_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the whole table as one run and publish it if it passes the quality gate.

    ``quality_reports`` is always overwritten. ``daily_enriched``, ``monthly_summary`` and
    ``mom_trends`` are overwritten only if the run passes, so bad data never reaches the
    dashboard. Returns the nine check results with the gate's ``outcome``, even if the gate fails.
    """
    output_dir = output_dir or new_scratch_path(spark, "daily-etl")
    try:
        check_results, _ = processing.run_portfolio(
            read_raw_rows(spark, data_dir), output_dir
        )
        outcome = quality.PASSED
    except processing.QualityGateError as exc:
        check_results, outcome = exc.checked, exc.outcome
    return check_results.report.drop("colour").withColumn("outcome", F.lit(outcome))


def portfolio_etl_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all outlets to one row per day, then validate and publish the result as one run.

    This gives head office a single time series for the whole portfolio. Rows without a parseable
    date are dropped. Returns the published month-over-month trends, or no rows if the gate fails.
    """
    output_dir = output_dir or new_scratch_path(spark, "portfolio-etl")
    with staged(
        consolidate_days(read_raw_rows(spark, data_dir)), "portfolio-days"
    ) as daily_df:
        try:
            _, published = processing.run_portfolio(daily_df, output_dir)
            trends_df = published.mom_trends
        except processing.QualityGateError:
            empty_df = with_totals(empty_table(spark, daily_df.schema))
            trends_df = periods.mom_trends(periods.monthly_summary(empty_df))
    return cast_decimals_to_double(trends_df.drop(*AREA_COLUMNS))


def outlet_etl_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each outlet as a separate run and publish the outlets that pass.

    Each outlet is flagged against its own mean, and a failing outlet does not block the others.
    ``run_outcomes`` records why an outlet failed. Returns the published month-over-month trends.
    """
    output_dir = output_dir or new_scratch_path(spark, "outlet-etl")
    _, published = processing.run_per_outlet(read_raw_rows(spark, data_dir), output_dir)
    return cast_decimals_to_double(published.mom_trends.drop("quarter", *AREA_COLUMNS))


def catalog_registration_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "tillsight",
) -> DataFrame:
    """Run the per-outlet ETL and register its four tables in the catalog for analysts to query.

    Returns each registered table's row count, outlet count and total sales. These reconciliation
    metrics are also written, so they still describe this run after the next one is registered.
    """
    output_dir = output_dir or new_scratch_path(spark, "catalog")
    check_results, published = processing.run_per_outlet(
        read_raw_rows(spark, data_dir), output_dir
    )
    written_tables = {"quality_reports": check_results.report, **vars(published)}
    catalog.create_database(spark, database, join_path(output_dir, "database"))
    statements = []
    for table, sales_expr in _REGISTERED_TABLES.items():
        qualified_name = catalog.qualified_name(database, table)
        partition_cols = processing.PARTITION_COLUMNS.get(table, ())
        catalog.register_table(
            spark,
            qualified_name,
            join_path(output_dir, table),
            written_tables[table].schema,
            partition_cols,
        )
        statements.append(
            _TABLE_CONTENTS_SQL.format(
                table=table, sales=sales_expr, name=qualified_name
            )
        )
    write = processing.folder_writer(output_dir)
    return write("reconciliation", spark.sql("UNION ALL".join(statements)))


def daily_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row with its totals, dominant therapy, day type, performance flag and quarter.

    A day underperforms if its sales are below 80 percent of the global daily mean. The written
    table keeps all raw columns; the returned DataFrame has only identifier and derived columns.
    """
    write = processing.folder_writer(
        output_dir or new_scratch_path(spark, "daily-enriched")
    )
    enriched_df = write("daily_enriched", read_flagged_days(spark, data_dir))
    category_cols = ("dominant_therapy", "day_type", "performance_flag", "quarter")
    return cast_decimals_to_double(
        enriched_df.select(
            "line_id", *OUTLET_KEY, "datum", *AREA_TOTALS, TOTAL, *category_cols
        )
    )


def monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly portfolio sales, in total and per therapy area, in chronological order.

    Rows with a null or invalid year or month form separate groups, so that the trading day counts
    add up to the input row count.
    """
    write = processing.folder_writer(
        output_dir or new_scratch_path(spark, "monthly-summary")
    )
    summary_df = periods.monthly_summary(read_sales_days(spark, data_dir))
    return cast_decimals_to_double(
        write("monthly_summary", processing.sort_into_single_partition(summary_df))
    )


def mom_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio's calendar months, each classed as Declining, Stable or Strong Growth.

    Growth is strong from 10 percent. This is the trend table of the ETL without its gate, for
    looking at data that is still being cleaned.
    """
    daily_df = read_sales_days(spark, data_dir).filter(periods.HAS_MONTH)
    return cast_decimals_to_double(
        periods.mom_trends(periods.monthly_summary(daily_df))
    )


def outlet_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extended: bool = False,
) -> DataFrame:
    """Write the nine quality check results per outlet, with a display colour for each status.

    An ``extended`` report also checks the record count and counts the rows with a null total.
    """
    write = processing.folder_writer(
        output_dir or new_scratch_path(spark, "quality-reports")
    )
    runs_df = quality.check_runs(read_raw_rows(spark, data_dir), OUTLET_KEY)
    report_df = quality.report(runs_df, OUTLET_KEY, extended)
    return write("quality_reports", dashboard.coloured_checks(report_df))


def quality_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's pass, fail and warning counts, and any failure that blocks its run."""
    return quality.status_counts(read_sales_days(spark, data_dir), OUTLET_KEY)
