"""Deduplicate repeated and restated sales records to one row per sales day."""

import math
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import OUTLET_KEY, PRODUCT_CODES, TOTAL
from tillsight.functions.dates import (
    format_day,
    parse_day,
    quarter_key,
    weekday_name_of,
)
from tillsight.functions.exact import fast_sum
from tillsight.operators.enrich import with_totals
from tillsight.operators.periods import group_by_calendar_month
from tillsight.operators.skew import (
    Split,
    find_hot_keys,
    repartition_without_coalescing,
    estimate_sort_partitions,
    split_by_hot_keys,
)
from tillsight.sources.storage import materialise

OUTLET_DAY = ("outlet_id", "day")
# Sort order for a day's lines; the last one is the current version.
LOAD_ORDER = ("loaded_at", "line_id")

# Day comes first: Spark sorts fastest on the leading key, and a hot outlet's rows share outlet_id.
_DAY_AND_OUTLET = ("day", "outlet_id")
# Slices (salt buckets) are hash-partitioned, so each task needs several to balance the load.
_SLICES_PER_PARTITION = 8
_FINAL_SLICE = -1
# Limit each quarter's lines to 1/N of the partitions to reduce the number of output files.
_PARTITIONS_PER_OUTLET_GROUP = 4


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Parse ``datum`` into a ``day`` column and drop rows with an unparseable date."""
    # The explode blocks predicate pushdown, which would parse every date twice.
    return df.withColumn("day", F.explode(F.array(parse_day("datum")))).filter(
        "day IS NOT NULL"
    )


def is_plausible_date() -> Column:
    """Check that ``day`` is on or before the load date. Later dates are data entry errors."""
    return F.col("day") <= F.col("loaded_at").cast("date")


def get_latest_sales_day(df: DataFrame) -> date | None:
    """Return the latest plausible sales day across outlets (the as-of date), or None if absent."""
    distinct_dates = df.groupBy("datum").agg(F.max("loaded_at").alias("loaded_at"))
    return (
        filter_valid_dates(distinct_dates)
        .filter(is_plausible_date())
        .agg(F.max("day"))
        .first()[0]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark applies the row number limit both before and after the shuffle, so each task shuffles
    only one row per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return first_per_key(df, keys, [F.desc(column) for column in order_by])


def current_days(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the latest raw row per outlet and day, selecting the given raw or total columns."""
    # Split before parsing so that each date is parsed in only one branch.
    ordinary, hot = split_by_hot_keys(df, find_hot_keys(df, OUTLET_KEY))
    return latest_per_day(
        Split(
            with_totals(filter_valid_dates(ordinary)),
            with_totals(filter_valid_dates(hot)),
        ),
        columns,
    )


def aggregate_current_months(df: DataFrame) -> DataFrame:
    """Aggregate deduplicated rows with plausible dates by outlet and calendar month.

    Returns ``sales``, the number of ``days`` with a non-null total, the outlet's ``last_day``, and
    ``today``, the latest day across all outlets.
    """
    days = current_days(
        df.withColumn("loaded_on", F.to_date("loaded_at")), TOTAL, "loaded_on"
    )
    months = group_by_calendar_month(days.filter("day <= loaded_on"), OUTLET_KEY).agg(
        fast_sum(days, TOTAL).alias("sales"),
        F.count(TOTAL).alias("days"),
        F.max("day").alias("last_day"),
    )
    months = materialise(
        months.withColumn(
            "last_day", F.max("last_day").over(Window.partitionBy(*OUTLET_KEY))
        ),
        "months",
    )
    return months.withColumn("today", months.agg(F.max("last_day")).scalar())


def latest_per_day(days: Split, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the latest row per outlet and day.

    The result is partitioned by outlet and sorted by date. Each outlet has at most one row per
    date, and date-ordered windows over an outlet need no further shuffle. Only hot outlets take an
    extra shuffle, to deduplicate their rows before they land in a single task. The partition count
    scales with the input to keep partition size bounded.
    """
    line_cols = (*LOAD_ORDER, *columns)
    hot_latest = days.hot.groupBy(*_DAY_AND_OUTLET).agg(
        F.max(F.struct(*line_cols)).alias("latest")
    )
    next_day = F.lead("day").over(
        Window.partitionBy(*OUTLET_KEY).orderBy("day", *LOAD_ORDER)
    )
    return (
        days.ordinary.select(*OUTLET_DAY, *line_cols)
        .unionByName(hot_latest.select(*OUTLET_DAY, "latest.*"))
        .repartition(estimate_sort_partitions(days.ordinary), *OUTLET_KEY)
        .withColumn("next_day", next_day)
        .filter("next_day IS DISTINCT FROM day")
        .select(*OUTLET_DAY, *columns)
    )


def mark_latest(split: Split, keys: Sequence[str]) -> DataFrame:
    """Keep all rows and add ``is_latest``, true for exactly one copy of each key's latest line."""

    def flag_latest(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        latest_first = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc, LOAD_ORDER)
        )
        return df.withColumn("is_latest", F.row_number().over(latest_first) == 1)

    return flag_latest(split.ordinary, keys).unionByName(
        _mark_latest_in_slices(split.hot, keys, flag_latest)
    )


def line_history(days: Split) -> DataFrame:
    """Deduplicate lines and set ``is_latest`` on the current line for each outlet and day.

    Input rows carry the ``first_load`` and ``last_load`` they appeared in. For a current line, the
    output values span all lines of that day, and ``versions`` is the day's distinct line count.
    """
    load_aggs = {"first_load": F.min("first_load"), "last_load": F.max("last_load")}

    def deduplicate_and_flag(
        df: DataFrame, partition_cols: Sequence[str], versions: Column
    ) -> DataFrame:
        running_window = Window.partitionBy(*partition_cols).orderBy(*LOAD_ORDER)
        window_exprs = {
            **load_aggs,
            "versions": versions,
            "next_line": F.lead("line_id"),
        }
        return (
            df.withColumns(
                {name: expr.over(running_window) for name, expr in window_exprs.items()}
            )
            .filter("next_line IS DISTINCT FROM line_id")
            .withColumn("is_latest", F.isnull("next_line"))
            .drop("next_line")
        )

    # Deduplicate hot outlets' lines first so that the per-slice counts can be summed.
    hot_lines = (
        days.hot.groupBy(*days.hot.drop(*load_aggs).columns)
        .agg(*(expr.alias(name) for name, expr in load_aggs.items()))
        .withColumn("versions", F.lit(1))
    )
    hot = _mark_latest_in_slices(
        hot_lines,
        _DAY_AND_OUTLET,
        partial(deduplicate_and_flag, versions=F.sum("versions")),
    )
    ordinary = deduplicate_and_flag(
        _repartition_by_cell(days.ordinary), (*OUTLET_DAY, "cell"), F.dense_rank()
    )
    lines = ordinary.drop("cell").unionByName(hot)
    return lines.withColumn("versions", F.when(F.col("is_latest"), F.col("versions")))


def consolidate_days(df: DataFrame) -> DataFrame:
    """Sum each amount across the whole portfolio, returning one raw row per day.

    Rows are pre-aggregated by date string so that each distinct string is parsed only once.
    """
    days = _sum_amounts(filter_valid_dates(_sum_amounts(df, "datum")), "day")
    return days.select(
        format_day("day").alias("datum"),
        *PRODUCT_CODES,
        F.year("day").alias("sale_year"),
        F.month("day").alias("sale_month"),
        weekday_name_of("day").alias("weekday_name"),
    )


def _repartition_by_cell(days: DataFrame) -> DataFrame:
    """Repartition into bounded-size partitions by ``cell``, a hash of quarter and outlet bucket.

    Co-locating an outlet's consecutive days improves compression in the shuffle and output files.
    """
    num_partitions = estimate_sort_partitions(days)
    num_buckets = math.ceil(num_partitions / _PARTITIONS_PER_OUTLET_GROUP)
    cell = F.xxhash64(
        quarter_key("day"), F.pmod(F.xxhash64(*OUTLET_KEY), F.lit(num_buckets))
    )
    return days.withColumn("cell", cell).repartition(num_partitions, "cell")


def _mark_latest_in_slices(
    hot: DataFrame,
    keys: Sequence[str],
    flag_latest: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Set ``is_latest`` on each key's latest row, using salting to spread hot keys across tasks.

    ``flag_latest`` runs in two stages: first within salted slices of each input partition, then
    across the latest rows of those slices.
    """
    salted_keys = [*keys, "slice"]

    def flag_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return flag_latest(
            repartition_without_coalescing(df.withColumn("slice", salt), salted_keys),
            salted_keys,
        )

    salt_offset = F.pmod(F.hash("line_id"), _SLICES_PER_PARTITION)
    first_pass = flag_with_salt(
        hot, F.spark_partition_id() * _SLICES_PER_PARTITION + salt_offset
    )
    second_pass = flag_with_salt(
        first_pass, F.when(F.col("is_latest"), _FINAL_SLICE).otherwise(F.col("slice"))
    )
    is_global_latest = F.col("is_latest") & (F.col("slice") == _FINAL_SLICE)
    return second_pass.withColumn("is_latest", is_global_latest).drop("slice")


def _sum_amounts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *(fast_sum(df, code).alias(code) for code in PRODUCT_CODES)
    )
