"""Mean daily sales per outlet after iterative outlier removal (sigma clipping).

Each iteration drops totals more than three standard deviations from the mean of the remaining
totals, until no outliers are left. The retained intervals are nested, and their bounds are derived
from the count, sum and sum of squares. These moments are computed on unscaled integers, so totals
exactly on a bound are classified correctly.

A regular outlet is trimmed in a single task. A hot outlet, which is too large for one task, is
trimmed by iterative distributed aggregation. Both paths give the same result.
"""

import math
import sys
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tillsight.config import OUTLET_KEY, TOTAL, UNDERPERFORMANCE_FACTOR
from tillsight.operators.skew import find_hot_keys, split_by_hot_keys
from tillsight.sources.storage import staged

MAX_DEVIATIONS = 3

_TRIM_STATS_SCHEMA = (
    "days BIGINT, kept_days BIGINT, rounds INT, plain_mean DOUBLE, robust_mean DOUBLE"
)
_LONG_DIGITS = 18
# Totals are split into groups of this many digits so decimal sums of their products can't overflow.
_GROUP_DIGITS = 9

# (count, sum, sum of squares) of a set of totals.
Moments = tuple[int, int, int]

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def robust_baselines(days: DataFrame) -> DataFrame:
    """Compute each outlet's plain mean, trimmed mean and resulting underperformance threshold."""
    totals = days.select(*OUTLET_KEY, TOTAL)
    hot_outlets = find_hot_keys(days, OUTLET_KEY)
    if hot_outlets.isEmpty():
        trimmed = _trim_regular_outlets(totals)
    else:
        regular_totals, hot_totals = split_by_hot_keys(totals, hot_outlets)
        trimmed = _trim_regular_outlets(regular_totals).unionByName(
            _trim_hot_outlets(hot_totals)
        )
    return trimmed.withColumn(
        "threshold", F.col("robust_mean") * UNDERPERFORMANCE_FACTOR
    )


def _inlier_bounds(count: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return the inclusive integer bounds within ``MAX_DEVIATIONS`` sigmas of the mean."""
    scaled_margin = math.isqrt(
        MAX_DEVIATIONS**2 * (count * sum_squares - total * total)
    )
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _moments(values: np.ndarray) -> np.ndarray:
    """Return the count, sum and sum of squares as Python integers to avoid overflow."""
    exact_values = values.astype(object)
    return np.array(
        [len(exact_values), exact_values.sum(), (exact_values * exact_values).sum()],
        dtype=object,
    )


def _trim_stats(initial: Moments, final: Moments, iterations: int, scale: int) -> tuple:
    """Build a ``_TRIM_STATS_SCHEMA`` row from the moments before and after trimming."""
    plain_mean, robust_mean = (
        total / (count * 10**scale) for count, total, _ in (initial, final)
    )
    return initial[0], final[0], iterations, plain_mean, robust_mean


def _trim_outliers(values: np.ndarray, scale: int) -> tuple:
    """Trim one outlet's totals, given as unscaled longs or as decimals if too wide for a long."""
    if values.dtype == object:
        values = np.array(
            [int(Fraction(value) * 10**scale) for value in values], dtype=object
        )
    initial = moments = _moments(values)
    iterations = 0
    while True:
        low, high = _inlier_bounds(*moments)
        is_inlier = (low <= values) & (values <= high)
        if is_inlier.all():
            return _trim_stats(initial, moments, iterations, scale)
        moments, values = moments - _moments(values[~is_inlier]), values[is_inlier]
        iterations += 1


def _trim_regular_outlets(totals: DataFrame) -> DataFrame:
    """Trim non-hot outlets with a pandas UDF; each outlet's totals must fit in one array."""
    decimal_type = totals.schema[TOTAL].dataType
    value = F.col(TOTAL)
    if decimal_type.precision <= _LONG_DIGITS:
        value = (value * 10**decimal_type.scale).cast("long")

    @F.pandas_udf(_TRIM_STATS_SCHEMA)
    def trim(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            _trim_outliers(values, decimal_type.scale) for values in batch
        )

    outlets = totals.groupBy(*OUTLET_KEY).agg(F.collect_list(value).alias("totals"))
    trimmed = outlets.where("size(totals) > 0").withColumn("trimmed", trim("totals"))
    return trimmed.select(*OUTLET_KEY, "trimmed.*")


def _trim_hot_outlets(totals: DataFrame) -> DataFrame:
    """Trim hot outlets with one aggregation per iteration over the value counts of their totals.

    Each iteration collects and broadcasts one row per hot outlet, which is safe because the number
    of hot outlets is bounded.
    """
    spark = totals.sparkSession
    scale = totals.schema[TOTAL].dataType.scale
    bound_type = DecimalType(38, scale)
    interval_schema = (
        StructType()
        .add(*OUTLET_KEY, "long")
        .add("low", bound_type)
        .add("high", bound_type)
    )
    with staged(
        totals.dropna().groupBy(*OUTLET_KEY, TOTAL).count(), "distinct-totals"
    ) as value_counts:
        initial = _moments_per_outlet(value_counts)
        current, iterations, unconverged = (
            dict(initial),
            dict.fromkeys(initial, 0),
            initial,
        )
        while unconverged:
            intervals = [
                (
                    outlet,
                    *(
                        Decimal(f"{bound}E-{scale}")
                        for bound in _inlier_bounds(*moments)
                    ),
                )
                for outlet, moments in unconverged.items()
            ]
            bounds = F.broadcast(spark.createDataFrame(intervals, interval_schema))
            inliers = value_counts.join(bounds, list(OUTLET_KEY)).where(
                f"{TOTAL} BETWEEN low AND high"
            )
            updated = _moments_per_outlet(inliers)
            unconverged = {
                key: moments
                for key, moments in updated.items()
                if moments != current[key]
            }
            current |= unconverged
            iterations |= {outlet: iterations[outlet] + 1 for outlet in unconverged}
    rows = [
        (key, *_trim_stats(initial[key], current[key], iterations[key], scale))
        for key in initial
    ]
    return spark.createDataFrame(rows, f"outlet_id BIGINT, {_TRIM_STATS_SCHEMA}")


def _moments_per_outlet(value_counts: DataFrame) -> dict[int, Moments]:
    """Compute the exact moments of each outlet's totals, weighted by the ``count`` column."""
    decimal_type = value_counts.schema[TOTAL].dataType
    digit_groups = {}
    for offset in range(0, decimal_type.precision, _GROUP_DIGITS):
        divisor, modulus = (
            Decimal(f"1E{pos - decimal_type.scale}")
            for pos in (offset, offset + _GROUP_DIGITS)
        )
        digit_groups[10**offset] = F.expr(f"{TOTAL} % {modulus:f}BD DIV {divisor:f}BD")
    weight_pairs = list(product(digit_groups, repeat=2))
    count = F.col("count").cast("decimal(19,0)")
    sums = value_counts.groupBy(*OUTLET_KEY).agg(
        F.sum("count"),
        F.array(*(F.sum(count * group) for group in digit_groups.values())),
        F.array(
            *(
                F.sum(count * (digit_groups[a] * digit_groups[b]))
                for a, b in weight_pairs
            )
        ),
    )
    return {
        outlet: (
            day_count,
            sum(weight * int(part) for weight, part in zip(digit_groups, group_sums)),
            sum(a * b * int(part) for (a, b), part in zip(weight_pairs, product_sums)),
        )
        for outlet, day_count, group_sums, product_sums in sums.collect()
    }
