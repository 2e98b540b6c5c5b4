"""Helpers to aggregate, compare and unpivot therapy area columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import AREA_COLUMNS, THERAPY_AREAS, TherapyArea
from tillsight.functions.columns import first_matching_label
from tillsight.functions.exact import fast_sum


def area_sums(daily_df: DataFrame) -> list[Column]:
    """Return one aggregate expression per area for the exact sum of its daily sales."""
    return [fast_sum(daily_df, area.total).alias(area.column) for area in THERAPY_AREAS]


def area_sales_and_days(daily_df: DataFrame) -> list[Column]:
    """Return one aggregate struct per area: total ``sales`` and the count of non-null ``days``."""
    return [
        F.struct(
            fast_sum(daily_df, area.total).alias("sales"),
            F.count(area.total).alias("days"),
        ).alias(area.column)
        for area in THERAPY_AREAS
    ]


def dominant_therapy() -> Column:
    """Return the first area whose daily total is at least that of every subsequent area.

    Comparisons with null never match, so days with null totals are biased towards the last area.
    """
    totals = [F.col(area.total) for area in THERAPY_AREAS]
    conditions = {
        area.name: reduce(and_, (totals[i] >= other for other in totals[i + 1 :]))
        for i, area in enumerate(THERAPY_AREAS[:-1])
    }
    return first_matching_label(conditions).otherwise(THERAPY_AREAS[-1].name)


def highest_area() -> Column:
    """Return the name of the area with the highest non-null value, breaking ties alphabetically."""
    sorted_areas = sorted(THERAPY_AREAS, key=lambda area: area.name)
    return _first_matching_area(F.greatest(*AREA_COLUMNS), sorted_areas)


def lowest_area() -> Column:
    """Return the name of the area with the lowest non-null value, breaking ties in config order."""
    return _first_matching_area(F.least(*AREA_COLUMNS), THERAPY_AREAS)


def unpivot_areas(wide_df: DataFrame, value_name: str) -> DataFrame:
    """Unpivot the four area columns into four rows, each with a ``therapy`` name and its value.

    Unlike ``DataFrame.unpivot``, this preserves partitioning so a downstream window can reuse it.
    """
    area_structs = (
        F.struct(
            F.lit(area.name).alias("therapy"), F.col(area.column).alias(value_name)
        )
        for area in THERAPY_AREAS
    )
    return wide_df.select("*", F.inline(F.array(*area_structs))).drop(*AREA_COLUMNS)


def _first_matching_area(value: Column, areas: Iterable[TherapyArea]) -> Column:
    return first_matching_label(
        {area.name: F.col(area.column) == value for area in areas}
    )
