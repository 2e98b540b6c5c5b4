"""Fast approximate metrics from sketches and samples. The quality gate does not use them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import AREA_COLUMNS, TOTAL
from tillsight.functions.columns import add_columns
from tillsight.functions.exact import ratio
from tillsight.functions.therapy import area_sums, unpivot_areas
from tillsight.operators.enrich import with_totals
from tillsight.operators.periods import HAS_YEAR, group_by_month, group_by_year

PERCENTILES = (10, 50, 90, 99)
SAMPLE_ONE_IN = 10

# Limits a quantile's rank error to 1/500 of the group size.
_QUANTILE_ACCURACY = 500
# 2^15 HyperLogLog registers take 16 KB and have a standard error of 0.6 percent.
_SKETCH_BITS = 15


def sales_quantiles(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate percentiles of the daily total per year using sketches merged across tasks."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx(
        F.col(TOTAL).cast("double"), fractions, _QUANTILE_ACCURACY
    )
    return (
        daily_df.groupBy(*by, F.col("sale_year").alias("year"))
        .agg(
            F.count(TOTAL).alias("days"),
            *(
                quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(PERCENTILES)
            ),
        )
        .filter("days > 0")
    )


def reporting_outlets(df: DataFrame) -> DataFrame:
    """Estimate distinct counts of outlets and outlet-days per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    sketch_keys = {
        "outlets": F.col("outlet_id"),
        "outlet_days": F.xxhash64("outlet_id", "datum"),
    }
    monthly_df = group_by_month(df.filter("datum IS NOT NULL")).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    rollup_df = monthly_df.rollup("year", "month").agg(
        F.sum("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_keys),
    )
    # An unmerged sketch's estimate depends on input order. Union each sketch with itself so that
    # the estimate depends only on the set of values.
    return rollup_df.filter("row_count > 0").withColumns(
        {name: F.hll_sketch_estimate(F.hll_union(name, name)) for name in sketch_keys}
    )


def sample_lines(df: DataFrame) -> DataFrame:
    """Return a deduplicated sample of about 10% of lines, hashing ``line_id`` for determinism."""
    is_sampled = F.pmod(F.xxhash64("line_id"), SAMPLE_ONE_IN) == 0
    return df.filter(HAS_YEAR).filter(is_sampled).distinct()


def estimate_revenue_from_sample(df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Extrapolate yearly revenue and share per therapy area from :func:`sample_lines` output."""
    line_counts_df = group_by_year(df).agg(F.count_distinct("line_id").alias("lines"))
    daily_df = with_totals(sample_df)
    sums_df = group_by_year(daily_df).agg(
        F.count("*").alias("sampled_lines"), *area_sums(daily_df)
    )
    yearly_df = line_counts_df.join(sums_df, "year", "left").fillna(
        0, ["sampled_lines", *AREA_COLUMNS]
    )
    return unpivot_areas(
        yearly_df.withColumn("all_areas", add_columns(AREA_COLUMNS)), "sales"
    ).select(
        "year",
        "therapy",
        "lines",
        "sampled_lines",
        (F.col("sales") * SAMPLE_ONE_IN).alias("estimated_revenue"),
        ratio(F.col("sales") * 100, "all_areas").alias("share_pct"),
    )
