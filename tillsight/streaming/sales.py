"""Streaming jobs over daily sales: monthly summary, data quality monitoring and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import AREA_TOTALS, CHAIN_KEY, OUTLET_KEY, TOTAL
from tillsight.functions.columns import sum_aggregates
from tillsight.functions.dates import parse_day, quarter_key
from tillsight.functions.exact import cast_decimals_to_double
from tillsight.operators import audits, periods, quality
from tillsight.operators.day_series import quarter_alerts
from tillsight.operators.enrich import with_totals
from tillsight.operators.lookups import push_down_filter
from tillsight.operators.skew import find_hot_keys, salted_join, split_by_hot_keys
from tillsight.operators.versions import (
    LOAD_ORDER,
    OUTLET_DAY,
    filter_valid_dates,
    latest_per_day,
)
from tillsight.sources.load_log import LoadLog, deduplicate_lines
from tillsight.sources.storage import join_path, staged
from tillsight.sources.tables import stream_table
from tillsight.sources.versioned import VersionedTable
from tillsight.streaming.runner import run_stream


def stream_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``chain_months``: each chain's monthly sales, in total and per area.

    Redelivered lines are deduplicated, and late rows are never dropped.
    """
    daily_sales = _stream_daily_sales(spark, data_dir).select(
        *LOAD_ORDER, *CHAIN_KEY, "sale_year", "sale_month", *AREA_TOTALS, TOTAL
    )
    sums = run_stream(
        "chain_months", daily_sales, _update_monthly_summary, output_dir, interval
    )
    return cast_decimals_to_double(periods.round_monthly_sums(sums))


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``load_quality``: quality check counts and overall status per load date.

    A row is a duplicate if the same outlet and date were already loaded on any load date. A FAIL
    is recorded but doesn't stop the stream.
    """
    load_date = F.col("loaded_at").cast("date").alias("load_date")
    daily_sales = _stream_daily_sales(spark, data_dir).select(
        *OUTLET_KEY, "datum", TOTAL, load_date
    )
    return run_stream(
        "load_quality", daily_sales, _update_load_quality, output_dir, interval
    )


def stream_underperformance_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``open_alerts``: quarters with over half their days short of the prior year's mean.

    An alert opens on the day the threshold is crossed, weeks before the quarter ends. Late and
    restated rows update or retract alerts.
    """
    daily_sales = filter_valid_dates(_stream_daily_sales(spark, data_dir)).select(
        *OUTLET_DAY, *LOAD_ORDER, TOTAL
    )
    return run_stream("open_alerts", daily_sales, _update_alerts, output_dir, interval)


def stream_silent_outlets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    max_silent_days: int = 7,
) -> DataFrame:
    """Maintain ``outlet_silence``: when each outlet last reported, and which have stopped.

    An outlet that stops sending data fails no quality check and only shows up weeks later as a
    decline. Lag is measured from its last sales date to the latest across all outlets, so a backlog
    raises no false alerts, and a late-arriving old row neither masks nor triggers one.
    """

    def update_reporting_lag(outlets: DataFrame, load_id: str, target_dir: str) -> None:
        table = VersionedTable(
            outlets.sparkSession, join_path(target_dir, "outlet_silence")
        )
        with staged(outlets, "last-reports") as staged_outlets:
            table.replace(
                load_id, audits.with_reporting_lag(staged_outlets, max_silent_days)
            )

    reports = audits.last_reports(stream_table(spark, data_dir, "daily_sales"))
    return run_stream(
        "outlet_silence",
        reports,
        update_reporting_lag,
        output_dir,
        interval,
        "complete",
    )


def _stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_totals(stream_table(spark, data_dir, "daily_sales"))


def _update_monthly_summary(days: DataFrame, load_id: str, output_dir: str) -> None:
    """Add the batch's new lines to the stored sums, which are kept unrounded to stay additive."""

    def merge_sums(sums: DataFrame) -> DataFrame:
        aggregates = sum_aggregates(*periods.MONTHLY_AMOUNTS, "trading_days")
        return sums.groupBy(*CHAIN_KEY, "year", "month").agg(*aggregates)

    table = VersionedTable(days.sparkSession, join_path(output_dir, "chain_months"))
    new_lines = deduplicate_lines(
        days, join_path(output_dir, "seen_line_ids"), table.version()
    )
    table.merge(load_id, periods.monthly_sums(new_lines, CHAIN_KEY), merge_sums)


def _update_load_quality(days: DataFrame, load_id: str, output_dir: str) -> None:
    """Add the batch's quality check counts to the stored counts.

    Every row is first counted as a duplicate, then one is subtracted on the earliest load date of
    each outlet and raw date string. If a batch has an earlier load date, the adjustment moves to it.
    """

    def merge_counts(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("load_date").agg(
            *sum_aggregates(*quality.ROW_CHECKS, "duplicate_dates")
        )
        return totals.withColumn("status", quality.worst_status())

    spark = days.sparkSession
    keys = [*OUTLET_KEY, "datum"]
    path = join_path(output_dir, "load_quality")
    table = VersionedTable(spark, path, quarter_key("load_date"), ["load_date"])
    period = quarter_key(parse_day("datum"))
    load_log = LoadLog(
        spark, join_path(output_dir, "seen_dates"), table.version(), period, "outlet_id"
    )
    load_dates = days.selectExpr(*keys, "load_date AS new", "date(NULL) AS known")
    if table.version():
        load_dates = load_dates.union(
            load_log.earlier(days, keys).selectExpr(*keys, "date(NULL)", "new")
        )
    earliest = load_dates.groupBy(keys).agg(
        F.min("new").alias("new"), F.min("known").alias("known")
    )
    adjustments = (
        load_log.add(
            earliest.filter("known IS NULL OR new < known").repartitionByRange(
                period, *keys
            )
        )
        .selectExpr("stack(2, new, -1, known, 1) AS (load_date, duplicate_dates)")
        .filter("load_date IS NOT NULL")
    )
    row_count = F.count("*").alias("duplicate_dates")
    counts = days.groupBy("load_date").agg(*quality.row_check_aggregates(), row_count)
    updates = merge_counts(counts.unionByName(adjustments, allowMissingColumns=True))
    with staged(updates, "quality-changes") as updates:
        table.merge(load_id, updates, merge_counts)


def _update_alerts(days: DataFrame, load_id: str, output_dir: str) -> None:
    """Recompute alerts for the batch's outlets, for each year in the batch and the year after."""
    spark = days.sparkSession
    alert_key = [*OUTLET_KEY, "year", "quarter"]
    table = VersionedTable(
        spark, join_path(output_dir, "open_alerts"), F.col("year"), alert_key
    )
    load_log = LoadLog(
        spark,
        join_path(output_dir, "day_totals"),
        table.version(),
        F.year("day"),
        *OUTLET_KEY
    )
    batch = load_log.add(days)

    def compute_alerts(df: DataFrame) -> DataFrame:
        latest = latest_per_day(
            split_by_hot_keys(df, find_hot_keys(df, OUTLET_KEY)), [TOTAL]
        )
        # There are few alerts, so rebalance to avoid writing one tiny file per task.
        return quarter_alerts(latest).hint("rebalance")

    if not table.version():
        table.revise(load_id, compute_alerts(batch))
        return
    batch_years = [year for (year,) in batch.select(F.year("day")).distinct().collect()]
    affected_years = {year + offset for year in batch_years for offset in (0, 1)}
    outlets = batch.select(*OUTLET_KEY).distinct()
    history = push_down_filter(
        load_log.history(affected_years | {year - 1 for year in affected_years}),
        outlets,
        *OUTLET_KEY
    )
    alerts = compute_alerts(salted_join(history, outlets, OUTLET_KEY, "semi")).filter(
        F.col("year").isin(affected_years)
    )
    with staged(
        table.look_up(outlets, OUTLET_KEY, affected_years), "outdated-alerts"
    ) as stale_alerts:
        table.revise(load_id, alerts, stale_alerts)
