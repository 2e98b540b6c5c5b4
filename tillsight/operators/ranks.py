"""Exact ranks, medians and running totals within groups that are too large for one task.

A window partitioned by chain would send all of a chain's rows to one task. Instead, rows are first
aggregated to one per distinct value. The values are bucketed into fixed-width bands, each band is
summed independently, and the group-level window processes only one total per band.

Keys and values must not be null.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.skew import salted_join

# With three decimal places, a band holds at most 100,000 distinct values.
BAND_WIDTH = 100.0


def with_rank(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rank`` in descending order of value, and ``group_size``. Ties share a rank."""
    ranks_df = _positions(df, by, value_col).select(
        *by,
        value_col,
        "count",
        (F.col("group_total") - F.col("up_to") + 1).cast("int").alias("rank"),
        F.col("group_total").alias("group_size"),
    )
    return salted_join(df, ranks_df, [*by, value_col], "left", row_count="count").drop(
        "count"
    )


def medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each ``group_size`` and ``median``, averaging the middle two values for even sizes."""
    return (
        _positions(df, by, value_col)
        .filter("group_total BETWEEN 2 * (up_to - count) AND 2 * up_to")
        .groupBy(*by, F.col("group_total").alias("group_size"))
        .agg(((F.min(value_col) + F.max(value_col)) * Decimal("0.5")).alias("median"))
    )


def with_running_total(
    df: DataFrame, by: Sequence[str], value_col: str, measure_col: str
) -> DataFrame:
    """Add a measure's inclusive running total in value order as ``up_to``, and its ``group_total``.

    ``df`` must have one row per group and distinct value.
    """
    # A non-nullable band avoids an inferred null filter, so both sides of the join reuse ``df``.
    banded_df = df.withColumn(
        "band", F.coalesce(F.floor(F.col(value_col) / BAND_WIDTH), F.lit(0))
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_totals_df = (
        banded_df.groupBy(*by, "band")
        .agg(F.sum(measure_col).alias("band_total"))
        .withColumn(
            "below_band", F.zeroifnull(F.sum("band_total").over(preceding_window))
        )
        .withColumn("group_total", F.sum("band_total").over(group_window))
    )
    band_running_total = F.sum(measure_col).over(
        Window.partitionBy(*by, "band").orderBy(value_col)
    )
    return (
        banded_df.withColumn("within_band", band_running_total)
        .join(band_totals_df, [*by, "band"])
        .withColumn("up_to", F.col("below_band") + F.col("within_band"))
        .select(*df.columns, "up_to", "group_total")
    )


def _positions(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the row ``count`` and cumulative count for each distinct value in a group."""
    return with_running_total(
        df.groupBy(*by, value_col).count(), by, value_col, "count"
    )
