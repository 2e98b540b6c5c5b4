"""Approximate aggregations and fitted models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import CHAIN_KEY
from tillsight.functions.exact import cast_decimals_to_double
from tillsight.models.forecast import backtest, forecast_sales
from tillsight.models.risk import next_week_risk, underperformance_risk
from tillsight.models.robust_baseline import robust_baselines
from tillsight.models.seasonality import seasonal_indexes
from tillsight.models.segments import segment_by_therapy_mix
from tillsight.operators import estimates
from tillsight.operators.versions import get_latest_sales_day
from tillsight.plans.inputs import read_raw_rows, read_sales_days
from tillsight.plans.processing import folder_writer
from tillsight.sources.storage import new_scratch_path


def approx_daily_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily sales per chain and year.

    These show where the underperformance threshold falls in a chain's daily sales distribution.
    """
    return estimates.sales_quantiles(read_sales_days(spark, data_dir), CHAIN_KEY)


def approx_reporting_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct outlet and outlet-day counts per month, per year and overall.

    Yearly subtotal rows have a null month. The grand total row also has a null year.
    """
    return estimates.reporting_outlets(read_raw_rows(spark, data_dir))


def sampled_revenue_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10 percent ``sample`` and estimate yearly revenue per area from it.

    Redelivered lines are deduplicated. The sample is retained for ad hoc queries.
    """
    write = folder_writer(output_dir or new_scratch_path(spark, "sample"))
    raw_df = read_raw_rows(spark, data_dir)
    sample_df = write("sample", estimates.sample_lines(raw_df))
    return cast_decimals_to_double(
        estimates.estimate_revenue_from_sample(raw_df, sample_df)
    )


def seasonal_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit monthly seasonal indexes per therapy area, controlling for reporting outlet size.

    An index of 1.2 means daily sales in that month are 20 percent higher than in an average month.
    """
    return seasonal_indexes(read_sales_days(spark, data_dir))


def robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-outlet underperformance thresholds robust to data entry errors and closures.

    Iteratively drops totals more than three standard deviations from the mean until none remain.
    """
    return robust_baselines(read_sales_days(spark, data_dir))


def outlet_mix_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets into four segments by therapy mix, for assortment and stock planning."""
    return segment_by_therapy_mix(read_sales_days(spark, data_dir))


def monthly_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025, months: int = 9
) -> DataFrame:
    """Backtest daily demand forecasts per outlet and therapy area on the first months of a year.

    The model is trained only on deduplicated daily rows from earlier years. Each forecast is
    returned with the actual demand and a historical mean baseline to evaluate its accuracy.
    """
    return backtest(read_raw_rows(spark, data_dir), year, months)


def demand_outlook(
    spark: SparkSession, data_dir: str, start: date | None = None, months: int = 6
) -> DataFrame:
    """Forecast demand per outlet and therapy area from ``start`` onward, for stock planning.

    Applies the model backtested by ``monthly_demand_forecast`` to future months, by default those
    after the latest sales date. ``forecast`` is daily demand. New outlets are included, and
    outlets that have stopped reporting are excluded.
    """
    raw_df = read_raw_rows(spark, data_dir)
    forecast_start = start or (
        _reference_date(raw_df).replace(day=1) + timedelta(days=31)
    ).replace(day=1)
    return forecast_sales(raw_df, forecast_start, months)


def underperformance_risk_model(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 1, 1)
) -> DataFrame:
    """Return week-ahead underperformance risk and the actual outcome per deduplicated daily row.

    The model is trained on days before ``first_day`` and scores days on or after it.
    """
    return underperformance_risk(read_raw_rows(spark, data_dir), first_day)


def week_ahead_risk(
    spark: SparkSession, data_dir: str, first_day: date | None = None
) -> DataFrame:
    """Predict each active outlet's underperformance risk for the seven days from ``first_day``.

    Applies the model from ``underperformance_risk_model`` to future days, by default those after
    the latest sales date, so that managers have time to act. New outlets get a ``pooled`` estimate
    based on the other outlets.
    """
    raw_df = read_raw_rows(spark, data_dir)
    return next_week_risk(
        raw_df, first_day or _reference_date(raw_df) + timedelta(days=1)
    )


def _reference_date(raw_df: DataFrame) -> date:
    """Return the latest sales date. If there is none, no outlet is active, so any default works."""
    return get_latest_sales_day(raw_df) or date(1970, 1, 1)
