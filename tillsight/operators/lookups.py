"""Key lookups and point-in-time (as-of) joins on large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.skew import salted_join

# Maximum number of values in a pushed-down IN filter, which lets the scan skip non-matching pages.
MAX_PUSHED_VALUES = 200


def push_down_filter(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``column`` to the values in ``keys_df`` to enable predicate pushdown.

    This only reduces I/O and must be followed by a join: too many values or a null disables it.
    """
    values = [
        value
        for (value,) in keys_df.select(column).distinct().head(MAX_PUSHED_VALUES + 1)
    ]
    if len(values) > MAX_PUSHED_VALUES or None in values:
        return df
    return df.filter(F.col(column).isin(values))


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join against ``keys_df``."""
    lookup_df = keys_df.select(
        *(F.col(key).alias(f"wanted_{key}") for key in keys)
    ).distinct()
    return df.join(
        lookup_df, [F.col(key).eqNullSafe(F.col(f"wanted_{key}")) for key in keys], how
    )


def as_of_join(
    events_df: DataFrame, versions: DataFrame, key: str, ts_col: str
) -> DataFrame:
    """Add the latest ``version`` of each event's key as of its timestamp, or null if none exists.

    Both inputs need non-null ``key`` and ``ts_col`` columns. ``versions`` also needs a ``version``
    struct whose first field is the timestamp. Timestamp ties resolve to the greatest struct.

    Events and versions are merged in time order within hourly buckets. The window over a key's
    full history processes only one row per hour, and hot keys do not produce a Cartesian product.
    """
    union_df = events_df.select(key, ts_col).unionByName(
        versions, allowMissingColumns=True
    )
    hour_bucket = F.struct(F.to_date(ts_col).alias("day"), F.hour(ts_col).alias("hour"))
    timeline_df = union_df.groupBy(key, ts_col).agg(F.max("version").alias("version"))
    timeline_df = timeline_df.withColumn("hour", hour_bucket)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_versions_df = (
        timeline_df.groupBy(key, "hour")
        .agg(F.max("version").alias("version"))
        .select(key, "hour", F.max("version").over(preceding_window).alias("carried"))
    )
    latest_in_hour = F.max("version").over(
        Window.partitionBy(key, "hour").orderBy(ts_col)
    )
    as_of_df = timeline_df.join(prev_versions_df, [key, "hour"]).select(
        key, ts_col, F.coalesce(latest_in_hour, "carried").alias("version")
    )
    return salted_join(events_df, as_of_df, [key, ts_col], "left")
