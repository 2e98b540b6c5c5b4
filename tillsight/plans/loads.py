"""Incremental loads that apply late-arriving and restated rows to stored tables.

:func:`upsert_days`, :func:`refresh_months` and :func:`backfill_year` each apply one load to a
stored table. The jobs below them bootstrap a table from the rows loaded before a ``cutoff``, then
bring it up to date. Rerunning a job with the same ``output_dir`` ingests any new files.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import OUTLET_KEY, TOTAL
from tillsight.functions.dates import quarter_key, timestamp_ntz_literal
from tillsight.functions.exact import cast_decimals_to_double, fast_sum
from tillsight.operators.enrich import with_totals
from tillsight.operators.periods import group_by_month, with_mom_growth
from tillsight.operators.skew import find_hot_keys, split_by_hot_keys
from tillsight.operators.versions import OUTLET_DAY, filter_valid_dates, line_history
from tillsight.plans.inputs import list_input_files, read_raw_rows
from tillsight.sources.intake import iter_file_batches
from tillsight.sources.storage import (
    join_path,
    read_parquet_table,
    overwrite_partitions,
    new_scratch_path,
    write_table,
)
from tillsight.sources.tables import has_table, read_files
from tillsight.sources.versioned import VersionedTable

_LOAD_SPAN = ("first_load", "last_load")


def upsert_days(
    load: DataFrame, load_id: str, output_dir: str, starts_over: bool = False
) -> DataFrame:
    """Upsert raw rows into ``current_days`` by outlet and day; return :func:`read_current_days`.

    Superseded lines are retained with ``is_latest`` set to false so that redeliveries can be
    detected. Only the quarter partitions affected by the load are rewritten, unless
    ``starts_over`` is set, which overwrites the whole table.
    """
    spark = load.sparkSession
    table = _current_days_table(spark, output_dir)
    if not table.has(load_id):
        lines_df = filter_valid_dates(load).withColumns(
            dict.fromkeys(_LOAD_SPAN, F.col("loaded_at"))
        )
        outlet_keys_df = load.select(*OUTLET_KEY)
        affected_partitions = None
        if not starts_over:
            # Parse each distinct date string only once to find the affected quarters.
            affected_partitions = table.touched_by(
                filter_valid_dates(load.select("datum").distinct())
            )
            lines_df = table.with_stored(lines_df, affected_partitions)
            outlet_keys_df = table.with_stored(outlet_keys_df, affected_partitions)
        merged_df = line_history(
            split_by_hot_keys(lines_df, find_hot_keys(outlet_keys_df, OUTLET_KEY))
        )
        table.replace(load_id, merged_df, affected_partitions)
    return read_current_days(spark, output_dir)


def read_current_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest stored row for each outlet and day.

    ``versions`` counts the day's distinct lines. ``first_load`` and ``last_load`` are their
    earliest and latest load timestamps.
    """
    return (
        _current_days_table(spark, output_dir)
        .read()
        .filter("is_latest")
        .drop("is_latest")
    )


def refresh_months(
    load: DataFrame, load_id: str, output_dir: str, starts_over: bool = False
) -> DataFrame:
    """Merge raw rows into ``outlet_months`` (monthly sales and growth per outlet) and return it.

    The table stores unrounded monthly sums, so it matches a full recompute without rereading
    earlier loads. ``loaded_at`` is the latest load timestamp among a month's rows. If
    ``starts_over`` is set, the load overwrites the whole table.
    """
    table = _outlet_months_table(load.sparkSession, output_dir)
    daily_df = with_totals(load)
    updates_df = group_by_month(daily_df, OUTLET_KEY).agg(
        fast_sum(daily_df, TOTAL).alias("exact_sales"),
        F.count("*").alias("trading_days"),
        F.max("loaded_at").alias("loaded_at"),
    )
    if starts_over:
        table.replace(load_id, _merge_monthly_aggregates(updates_df))
    else:
        table.merge(load_id, updates_df, _merge_monthly_aggregates)
    return table.read()


def backfill_year(source_df: DataFrame, year: int, table_path: str) -> DataFrame:
    """Overwrite one ``sale_year`` partition with its rows from ``source_df``; return the table.

    The new files are swapped in once all are written. Other partitions are left unchanged.
    """
    year_df = source_df.filter(F.col("sale_year") == year)
    if year_df.isEmpty():
        # Dynamic partition overwrite skips partitions with no new rows, so clear this one directly.
        write_table(
            year_df.drop("sale_year"), join_path(table_path, f"sale_year={year}")
        )
    else:
        overwrite_partitions(year_df, table_path, ["sale_year"])
    return read_parquet_table(source_df.sparkSession, table_path, source_df.schema)


def latest_day_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Store the daily rows loaded before the cutoff, then upsert late-arriving and restated rows.

    A newer line replaces the entire row for its day. Returns the latest line per outlet and day,
    and whether the upsert kept, inserted or updated it.
    """
    output_dir = output_dir or new_scratch_path(spark, "current-days")
    upsert = partial(upsert_days, output_dir=output_dir)
    _ingest_new_files(
        spark, data_dir, join_path(output_dir, "current_days"), cutoff, upsert
    )
    daily_df = with_totals(read_current_days(spark, output_dir))
    change_type = (
        F.when(F.col("last_load") < timestamp_ntz_literal(cutoff), "kept")
        .when(F.col("first_load") >= timestamp_ntz_literal(cutoff), "inserted")
        .otherwise("updated")
    )
    result_df = daily_df.select(
        *OUTLET_DAY, "line_id", TOTAL, "versions", change_type.alias("change")
    )
    return cast_decimals_to_double(result_df)


def incremental_monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Store monthly sales for the rows loaded before the cutoff, then merge in later rows.

    Returns the refreshed months, with ``touched`` marking those that received later rows. Growth
    can also change for an untouched month if the previous month's sales change.
    """
    output_dir = output_dir or new_scratch_path(spark, "outlet-months")
    refresh = partial(refresh_months, output_dir=output_dir)
    _ingest_new_files(
        spark, data_dir, join_path(output_dir, "outlet_months"), cutoff, refresh
    )
    monthly_df = _outlet_months_table(spark, output_dir).read()
    flagged_df = monthly_df.withColumn(
        "touched", F.col("loaded_at") >= timestamp_ntz_literal(cutoff)
    )
    return cast_decimals_to_double(flagged_df.drop("exact_sales", "loaded_at"))


def year_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Backfill one year partition of ``daily_by_year`` to include its late-arriving rows.

    The first run bootstraps the table from the rows loaded before the cutoff and records its row
    counts. Returns the initial and current row counts and the current sales per outlet and year.
    """
    output_dir = output_dir or new_scratch_path(spark, "backfill")
    table_path = join_path(output_dir, "daily_by_year")
    raw_df = read_raw_rows(spark, data_dir)
    group_cols = [*OUTLET_KEY, F.col("sale_year").alias("year")]

    initial_counts_table = VersionedTable(
        spark, join_path(output_dir, "first_load_counts")
    )
    if not initial_counts_table.version():
        initial_load_df = raw_df.filter(
            F.col("loaded_at") < timestamp_ntz_literal(cutoff)
        )
        stored_df = write_table(initial_load_df, table_path, ["sale_year"])
        initial_counts_table.replace(
            "first",
            stored_df.groupBy(*group_cols).agg(F.count("*").alias("rows_before")),
        )

    daily_df = with_totals(backfill_year(raw_df, year, table_path))
    current_totals_df = daily_df.groupBy(*group_cols).agg(
        F.count("*").alias("rows_after"),
        fast_sum(daily_df, TOTAL).cast("double").alias("sales"),
    )
    join_condition = F.expr(
        "after.outlet_id = before.outlet_id AND after.year <=> before.year"
    )
    return (
        current_totals_df.alias("after")
        .join(initial_counts_table.read().alias("before"), join_condition, "left")
        .select("after.outlet_id", "after.year", "rows_before", "rows_after", "sales")
        .fillna(0, ["rows_before"])
    )


def _current_days_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, join_path(output_dir, "current_days"), quarter_key("day")
    )


def _outlet_months_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, join_path(output_dir, "outlet_months"))


def _merge_monthly_aggregates(parts: DataFrame) -> DataFrame:
    # Pin the decimal precision, which would otherwise widen with every load.
    decimal_type = f"decimal(38, {parts.schema['exact_sales'].dataType.scale})"
    exact_sales = F.sum("exact_sales").cast(decimal_type)
    monthly_df = parts.groupBy(*OUTLET_KEY, "year", "month").agg(
        F.round(exact_sales, 2).alias("monthly_sales"),
        F.sum("trading_days").alias("trading_days"),
        exact_sales.alias("exact_sales"),
        F.max("loaded_at").alias("loaded_at"),
    )
    return with_mom_growth(monthly_df, OUTLET_KEY)


def _ingest_new_files(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    cutoff: datetime,
    apply_load: Callable[..., object],
) -> None:
    """Ingest unprocessed input files into the table at ``table_path``, regardless of load time.

    A new table is loaded in two steps: rows before the cutoff, then the rest. It is rebuilt the
    same way if the input was rewritten or consists of uploads, each a full snapshot of an outlet.
    """
    is_before_cutoff = F.col("loaded_at") < timestamp_ntz_literal(cutoff)
    has_daily_sales = has_table(spark, data_dir, "daily_sales")
    listing_df = list_input_files(spark, data_dir)
    checkpoint_path = join_path(table_path, "input_files")
    for batch_id, files, is_full_refresh in iter_file_batches(
        listing_df, checkpoint_path, only_whole=not has_daily_sales
    ):
        batch_df = (
            read_files(spark, files, "daily_sales")
            if has_daily_sales
            else read_raw_rows(spark, data_dir)
        )
        if is_full_refresh:
            apply_load(
                batch_df.filter(is_before_cutoff),
                f"delivery-{batch_id}-start",
                starts_over=True,
            )
            batch_df = batch_df.filter(~is_before_cutoff)
        apply_load(batch_df, f"delivery-{batch_id}")
