"""Forecast an outlet's mean daily demand per therapy area and month.

The forecast is the outlet's recent level times the month's seasonal factor. The factors are pooled
over all outlets, because a single outlet's few years of history are too noisy. The level is an
exponentially weighted mean of deseasonalised past months. Months without sales are closures and
don't reflect demand, so they are excluded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import AREA_TOTALS, OUTLET_KEY
from tillsight.functions.dates import month_index
from tillsight.functions.exact import ratio
from tillsight.functions.therapy import area_sales_and_days, unpivot_areas
from tillsight.operators.periods import group_by_calendar_month
from tillsight.operators.versions import current_days
from tillsight.sources.storage import materialise

MIN_HISTORY_DAYS = 180
# Weight of each month relative to the following month.
MONTHLY_DECAY = 0.7
# An outlet with no data for longer than this is assumed closed and gets no forecast.
MAX_INACTIVE_MONTHS = 3


def backtest(df: DataFrame, year: int, horizon_months: int) -> DataFrame:
    """Forecast the first months of ``year`` from earlier years, alongside the actual sales.

    ``naive`` is the unweighted mean of the same history, the baseline that the forecast must beat.
    Only series with at least ``MIN_HISTORY_DAYS`` days of history are evaluated.
    """
    series, factors = _fit(df, date(year, 1, 1))
    held_out = series.filter("is_long").filter(
        (F.col("year") == year) & (F.col("month") <= horizon_months)
    )
    return _with_forecast(held_out, factors).select(
        *OUTLET_KEY,
        "therapy",
        "month",
        ratio("sales", "days").alias("actual"),
        "naive",
        "forecast"
    )


def forecast_sales(df: DataFrame, start: date, horizon_months: int) -> DataFrame:
    """Forecast daily and monthly demand from the month of ``start`` onwards, using earlier months.

    Series with a short history get a best-effort level; seasonal factors come from long series.
    """
    series, factors = _fit(df, start)
    recent = series.filter(_months_before(start).between(1, MAX_INACTIVE_MONTHS))
    month_ends = (
        F.last_day(F.add_months(F.lit(start), offset))
        for offset in range(horizon_months)
    )
    future_df = (
        recent.select(*OUTLET_KEY, "therapy", "level")
        .distinct()
        .withColumn("month_end", F.explode(F.array(*month_ends)))
        .withColumns({"year": F.year("month_end"), "month": F.month("month_end")})
    )
    monthly_demand = F.col("forecast") * F.dayofmonth("month_end")
    return _with_forecast(future_df, factors).select(
        *OUTLET_KEY,
        "therapy",
        "year",
        "month",
        "forecast",
        monthly_demand.alias("monthly_demand")
    )


def _fit(df: DataFrame, start: date) -> tuple[DataFrame, DataFrame]:
    """Return the monthly series with their ``level``, and the seasonal factors.

    Levels and factors are fitted only on data before the month of ``start``.
    """
    series = materialise(_monthly_series(df, start), "forecast")
    sales = F.col("sales")
    age_months = _months_before(start)
    is_training = (age_months > 0) & (sales > 0)
    factors = _seasonal_factors(series.filter(is_training & F.col("is_long")))
    weight = F.when(is_training, F.pow(MONTHLY_DECAY, age_months))
    seasonal_days = F.col("days") * F.col("factor")
    level = F.try_divide(
        _series_sum(weight * sales), _series_sum(weight * seasonal_days)
    )
    return (
        _with_factor(series, factors).withColumn("level", F.zeroifnull(level)),
        factors,
    )


def _with_forecast(monthly_df: DataFrame, factors: DataFrame) -> DataFrame:
    seasonal_df = _with_factor(monthly_df.drop("factor"), factors)
    return seasonal_df.withColumn("forecast", F.col("level") * F.col("factor"))


def _with_factor(monthly_df: DataFrame, factors: DataFrame) -> DataFrame:
    # Safe to broadcast: at most one factor for each of the four areas and twelve months.
    return monthly_df.join(F.broadcast(factors), ["therapy", "month"], "left").fillna(
        1.0, ["factor"]
    )


def _months_before(start: date) -> Column:
    return month_index(F.lit(start.year), F.lit(start.month)) - month_index()


def _monthly_series(df: DataFrame, start: date) -> DataFrame:
    """Aggregate monthly sales and days per outlet and area; ``is_long`` flags enough history."""
    daily_df = current_days(df, *AREA_TOTALS)
    monthly_df = group_by_calendar_month(daily_df, OUTLET_KEY).agg(
        *area_sales_and_days(daily_df)
    )
    is_history = _months_before(start) > 0
    return (
        unpivot_areas(monthly_df, "demand")
        .select(*OUTLET_KEY, "therapy", "year", "month", "demand.*")
        .withColumn("history_sales", _series_sum(F.when(is_history, F.col("sales"))))
        .withColumn("history_days", _series_sum(F.when(is_history, F.col("days"))))
        .filter("days > 0 AND history_days > 0")
        .withColumn("is_long", F.col("history_days") >= MIN_HISTORY_DAYS)
        .withColumn("naive", ratio("history_sales", "history_days"))
        .drop("history_sales", "history_days")
    )


def _seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute the ratio of total sales to sales predicted by outlet means, per area and month."""
    # Rounding before the sum makes the factors independent of row order.
    predicted = (F.col("days") * F.col("naive")).cast("decimal(28,6)")
    factor = ratio(F.sum("sales"), F.sum(predicted))
    return (
        history.filter("naive > 0")
        .groupBy("therapy", "month")
        .agg(factor.alias("factor"))
    )


def _series_sum(value: Column) -> Column:
    """Sum ``value`` over all months of an outlet and area, always in chronological order."""
    series_window = Window.partitionBy(*OUTLET_KEY, "therapy").orderBy("year", "month")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(unbounded_window)
