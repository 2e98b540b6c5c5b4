"""Enrich raw daily rows with totals, classifications and the performance flag."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillsight.config import (
    AREA_TOTALS,
    LONG_TOTAL,
    THERAPY_AREAS,
    TOTAL,
    UNDERPERFORMANCE_FACTOR,
)
from tillsight.functions.columns import ColumnOrName, add_columns
from tillsight.functions.dates import day_type_of, quarter_of
from tillsight.functions.exact import fast_sum, rounded_sum, underperforms
from tillsight.functions.long_decimals import LARGEST_AMOUNT, nearest_amount
from tillsight.functions.therapy import dominant_therapy
from tillsight.operators.skew import estimate_sort_partitions, salted_join

UNDERPERFORMING = "Underperforming"
ON_TRACK = "On Track"
# The mean daily total is stored as a sum and a count so that comparisons against it are exact.
BASELINE_COLUMNS = ("baseline_sales", "baseline_days")


def enrich(
    df: DataFrame,
    by: Sequence[str] = (),
    baselines: DataFrame | None = None,
    factor: Decimal = UNDERPERFORMANCE_FACTOR,
    partitioned: bool = False,
) -> DataFrame:
    """Classify rows and flag those below ``factor`` times their key's mean, keeping raw columns.

    Keys must not be null. Pass precomputed ``baselines`` to skip the aggregation pass. Rows with
    no matching baseline are then dropped; filter out unmatched hot keys beforehand.
    If the input is already ``partitioned`` by the keys, means use a window instead of a join.
    """
    if baselines is not None:
        # The join may shuffle, so run it before adding derived columns that widen the rows.
        return flag_performance(classify(_with_baseline(df, baselines, by)), factor)
    daily_df = classify(df)
    if partitioned:
        baseline_exprs = baseline_over(Window.partitionBy(*by))
        return flag_performance(
            daily_df.dropna(subset=list(by)).withColumns(baseline_exprs), factor
        )
    return flag_performance(
        _with_baseline(daily_df, sales_baselines(daily_df, by), by), factor
    )


def with_totals(df: DataFrame) -> DataFrame:
    """Add each therapy area's total and the daily total. Null amounts propagate to the totals."""
    area_totals = {area.total: add_columns(area.codes) for area in THERAPY_AREAS}
    total = add_columns(AREA_TOTALS)
    if LONG_TOTAL in df.columns:
        total = F.when(F.isnull(LONG_TOTAL), total).otherwise(
            nearest_amount(F.col(LONG_TOTAL))
        )
    return df.withColumns(area_totals).withColumn(TOTAL, total)


def unrounded_sales(daily_df: DataFrame) -> Column:
    """Return an aggregate summing totals as a double, including those beyond column precision."""
    if LONG_TOTAL not in daily_df.columns:
        return fast_sum(daily_df, TOTAL).cast("double")
    regular_sum = F.sum(F.when(F.isnull(LONG_TOTAL), F.col(TOTAL))).cast("double")
    long_decimal_sum = F.sum(F.col(LONG_TOTAL).cast("double"))
    return F.coalesce(regular_sum + long_decimal_sum, regular_sum, long_decimal_sum)


def rounded_sales(daily_df: DataFrame) -> Column:
    """Return an aggregate summing totals to two decimal places, as a string to avoid overflow."""
    all_in_range = F.max(F.abs(TOTAL)) < LARGEST_AMOUNT
    overflow_fallback = unrounded_sales(daily_df).cast("string")
    return F.when(all_in_range, rounded_sum(TOTAL).cast("string")).otherwise(
        overflow_fallback
    )


def classify(df: DataFrame) -> DataFrame:
    """Add row-level derived columns: totals, dominant therapy, day type and quarter."""
    return with_totals(df).withColumns(
        {
            "dominant_therapy": dominant_therapy(),
            "day_type": day_type_of("weekday_name"),
            "quarter": quarter_of("sale_month"),
        }
    )


def sales_baselines(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the baseline (mean daily total) and record count for each key."""
    return daily_df.groupBy(*by).agg(
        *baseline_of_group(daily_df), F.count("*").alias("total_records")
    )


def baseline_of_group(daily_df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the baseline columns."""
    return [
        fast_sum(daily_df, TOTAL).alias("baseline_sales"),
        F.count(TOTAL).alias("baseline_days"),
    ]


def baseline_over(window: WindowSpec, total: ColumnOrName = TOTAL) -> dict[str, Column]:
    """Return window expressions for the baseline columns. The window must be of bounded size."""
    return {
        "baseline_sales": F.sum(total).over(window),
        "baseline_days": F.count(total).over(window),
    }


def is_below_baseline(factor: Decimal = UNDERPERFORMANCE_FACTOR) -> Column:
    """Return whether a row's total is below ``factor`` times its baseline."""
    return underperforms(TOTAL, *BASELINE_COLUMNS, factor)


def performance_flag(factor: Decimal = UNDERPERFORMANCE_FACTOR) -> Column:
    """Derive the flag from a row's baseline columns. A missing total or mean yields On Track."""
    return F.when(is_below_baseline(factor), UNDERPERFORMING).otherwise(ON_TRACK)


def flag_performance(
    daily_df: DataFrame, factor: Decimal = UNDERPERFORMANCE_FACTOR
) -> DataFrame:
    """Add ``performance_flag`` and drop the baseline columns."""
    return daily_df.withColumn("performance_flag", performance_flag(factor)).drop(
        *BASELINE_COLUMNS
    )


def is_flagged() -> Column:
    """Return whether a row is flagged as underperforming."""
    return F.col("performance_flag") == UNDERPERFORMING


def _with_baseline(
    daily_df: DataFrame, baselines: DataFrame, by: Sequence[str]
) -> DataFrame:
    if not by:
        baseline = baselines.select(F.struct(*BASELINE_COLUMNS)).scalar()
        return (
            daily_df.withColumn("baseline", baseline)
            .select("*", "baseline.*")
            .drop("baseline")
        )
    lookup_df = baselines.select(*by, *BASELINE_COLUMNS, "total_records")
    n_partitions = estimate_sort_partitions(daily_df)
    joined_df = salted_join(
        daily_df, lookup_df, by, row_count="total_records", min_partitions=n_partitions
    )
    return joined_df.select(*daily_df.columns, *BASELINE_COLUMNS)
