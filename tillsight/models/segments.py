"""Segments of outlets with a similar therapy mix, by k-means on their revenue shares.

The search starts from grouping outlets by their largest share and can only improve on that. MLlib's
k-means takes no starting point, and its random one changes with the partitioning; here a rerun
gives the same segments on any cluster. Each step is one aggregation over the outlets.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillsight.config import AREA_COLUMNS, OUTLET_KEY, TOTAL
from tillsight.functions.columns import add_columns
from tillsight.functions.exact import mean, ratio
from tillsight.functions.therapy import area_sums
from tillsight.sources.storage import materialise

SEGMENTS = range(1, 5)
SHARES = tuple(f"{area}_share" for area in AREA_COLUMNS)
# Once no centre moves further than this, no other centre is nearer to an outlet by twice as much.
_CONVERGENCE_TOLERANCE = 0.002

# The mean shares of each segment that is in use.
Centroids = dict[int, list[float]]


def segment_by_therapy_mix(days: DataFrame) -> DataFrame:
    """Each selling outlet's shares, its ``segment`` and its ``distance`` from that one's centre."""
    outlets = materialise(_revenue_shares(days), "segments")
    description = _segment_aggregates()
    segment = F.array_position(F.array(*SHARES), F.greatest(*SHARES)).cast("int")
    seeds: Centroids = {}
    while True:
        groups = sorted(
            outlets.groupBy(segment.alias("segment")).agg(*description).collect()
        )
        centres = {group.segment: group.centre for group in groups}
        next_seeds = _fill_unused_segments(centres, groups)
        if next_seeds == centres and _has_converged(seeds, centres):
            break
        seeds = next_seeds
        distances = _centroid_distances(seeds)
        segment = F.array_position(distances, F.array_min(distances)).cast("int")
    distance = F.element_at(_centroid_distances(centres), F.col("segment"))
    return outlets.withColumn("segment", segment).withColumn("distance", distance)


def _revenue_shares(days: DataFrame) -> DataFrame:
    sums = days.filter(F.isnotnull(TOTAL)).groupBy(*OUTLET_KEY).agg(*area_sums(days))
    revenue = add_columns(AREA_COLUMNS)
    shares = (
        ratio(area, revenue).alias(share) for area, share in zip(AREA_COLUMNS, SHARES)
    )
    return sums.filter(revenue > 0).select(*OUTLET_KEY, *shares)


def _segment_aggregates() -> list[Column]:
    """Aggregates: a segment's size, centre and variances, whatever the order of its rows."""
    means = (mean(F.col(share).cast("decimal(38,15)")) for share in SHARES)
    variances = (F.round(F.var_pop(share), 10) for share in SHARES)
    return [
        F.count("*").alias("outlets"),
        F.array(*means).alias("centre"),
        F.array(*variances).alias("variances"),
    ]


def _fill_unused_segments(centres: Centroids, groups: list[Row]) -> Centroids:
    """Halve the most scattered segments, across their widest share, while numbers are unused."""
    unused = (number for number in SEGMENTS if number not in centres)
    scattered = [group for group in groups if max(group.variances) > 0]
    scattered.sort(key=lambda group: -group.outlets * sum(group.variances))
    seeds = dict(centres)
    for number, group in zip(unused, scattered):
        widest = group.variances.index(max(group.variances))
        nudge = math.sqrt(group.variances[widest]) / 100
        for half, direction in ((group.segment, -1), (number, 1)):
            seeds[half] = list(group.centre)
            seeds[half][widest] += direction * nudge
    return seeds


def _has_converged(seeds: Centroids, centres: Centroids) -> bool:
    return seeds.keys() == centres.keys() and all(
        math.dist(seeds[number], centre) <= _CONVERGENCE_TOLERANCE
        for number, centre in centres.items()
    )


def _centroid_distances(centres: Centroids) -> Column:
    """An array of an outlet's distance to each segment's centre; null for an unused segment."""

    def distance(centre: list[float] | None) -> Column:
        if centre is None:
            return F.lit(None)
        return F.sqrt(
            add_columns([(F.col(share) - at) ** 2 for share, at in zip(SHARES, centre)])
        )

    return F.array(*(distance(centres.get(number)) for number in SEGMENTS))
