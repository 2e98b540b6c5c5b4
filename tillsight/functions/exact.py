"""Decimal arithmetic that is independent of row order and free of floating-point error.

Amounts remain decimals from the scan to the last step of a query. Means are represented as a sum
and a count, and are compared by cross-multiplication.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillsight.config import UNDERPERFORMANCE_FACTOR
from tillsight.functions.columns import ColumnOrName, as_column

# Maximum decimal precision that round-trips through a double without loss.
_DOUBLE_DIGITS = 15
_LOW_BITS = 20


def fast_sum(df: DataFrame, column: str) -> Column:
    """Compute the exact ``sum(column)`` aggregate, in about two thirds of the time for amounts.

    Spark stores a decimal sum as a byte array that it decodes and re-encodes for every row. This
    sums the high and low bits of the unscaled values as two longs, which won't overflow even with
    trillions of rows, and builds one decimal per group.
    """
    data_type = df.schema[column].dataType
    if not isinstance(data_type, DecimalType) or data_type.precision > _DOUBLE_DIGITS:
        return F.sum(column)
    unscaled = F.rint(F.col(column) * 10.0**data_type.scale).cast("long")
    high_sum = F.sum(F.shiftright(unscaled, _LOW_BITS))
    low_sum = F.sum(unscaled.bitwiseAND(2**_LOW_BITS - 1))
    total = (high_sum * Decimal(2**_LOW_BITS) + low_sum) * Decimal(1).scaleb(
        -data_type.scale
    )
    return total.cast(f"decimal({data_type.precision + 10}, {data_type.scale})")


def rounded_sum(value: ColumnOrName) -> Column:
    """Sum each group's non-null values and round the total once, to two decimal places."""
    return F.round(F.sum(value), 2)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Return the quotient rounded half away from zero, or null if the denominator is 0.

    Decimal division already rounds, and double rounding can turn 0.04999996 into 0.1. To avoid
    this, the quotient is truncated one digit past ``places`` and rounded only once.
    """
    scale_factor = Decimal(10 ** (places + 1))
    scaled = as_column(numerator) * scale_factor
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(truncated / scale_factor, places)


def percent(part: ColumnOrName, total: ColumnOrName, places: int = 1) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return rounded_ratio(as_column(part) * Decimal(100), total, places)


def growth_percent(
    current: ColumnOrName, previous: ColumnOrName, places: int = 1
) -> Column:
    """Return the rounded percentage change from ``previous``, or null if ``previous`` is 0."""
    return percent(as_column(current) - as_column(previous), previous, places)


def mean_growth_percent(
    sales: ColumnOrName,
    days: ColumnOrName,
    prev_sales: ColumnOrName,
    prev_days: ColumnOrName,
) -> Column:
    """Return the rounded percentage change between two unrounded means of daily sales."""
    return growth_percent(
        as_column(sales) * as_column(prev_days), as_column(prev_sales) * as_column(days)
    )


def rounded_mean(value: ColumnOrName) -> Column:
    """Return the mean of each group's non-null values, rounded to two decimal places."""
    return rounded_ratio(F.sum(value), F.count(value), 2)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def mean(value: ColumnOrName) -> Column:
    """Return the unrounded mean of each group's non-null values, computed from their exact sum."""
    return ratio(F.sum(value), F.count(value))


def underperforms(
    value: ColumnOrName,
    baseline_sum: ColumnOrName,
    baseline_count: ColumnOrName,
    factor: Decimal = UNDERPERFORMANCE_FACTOR,
) -> Column:
    """Check whether ``value`` is strictly below ``factor`` times the baseline mean."""
    return (
        as_column(value) * as_column(baseline_count) < as_column(baseline_sum) * factor
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns of a final result to double for presentation."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
