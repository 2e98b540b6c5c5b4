"""Predict a week ahead whether an outlet will underperform on a given day.

A logistic regression uses the outlet's recent, yearly and same-weekday underperformance rates, plus
the time of year. The rates are discretised to a coarse grid, so that days with identical features
can be aggregated: training makes one pass over the daily rows, and then iterates on one weighted
row per grid cell, regardless of input size.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import OUTLET_KEY, TOTAL
from tillsight.operators.day_series import trailing_aggregate
from tillsight.operators.enrich import baseline_over, is_below_baseline
from tillsight.operators.skew import shuffles_sized_for
from tillsight.operators.versions import OUTLET_DAY, current_days
from tillsight.sources.storage import materialise, staged

LEAD_DAYS = 7
MIN_HISTORY_DAYS = 100
# An outlet with no reported total for longer than this is assumed closed and gets no forecast.
MAX_INACTIVE_DAYS = 28
FEATURES = ("recent_odds", "yearly_odds", "weekday_odds", "season_sin", "season_cos")

_GRID_STEPS_PER_UNIT = 4


def underperformance_risk(df: DataFrame, start: date) -> DataFrame:
    """Train on the days before ``start`` and return the ``risk`` and outcome of the remaining days.

    Only outlets with enough history are scored, since the outcome depends on their historical mean.
    """
    daily_df = _label_outcomes(
        current_days(df, TOTAL).filter(F.isnotnull(TOTAL)), start
    )
    return _score(daily_df, start).filter("NOT pooled").drop("pooled")


def next_week_risk(df: DataFrame, start: date) -> DataFrame:
    """Train on the days before ``start`` and predict daily ``risk`` for the week starting then.

    Outlets with too little history are flagged ``pooled`` and fall back to the underperformance
    rate of the other outlets.
    """
    day = F.col("day")
    last_day = F.max(day).over(Window.partitionBy(*OUTLET_KEY))
    should_extend = (day == last_day) & (day >= start - timedelta(MAX_INACTIVE_DAYS))
    future_days = [F.lit(start + timedelta(offset)) for offset in range(LEAD_DAYS)]
    # Append unlabelled rows for the forecast week after each active outlet's last day.
    daily_df = (
        _label_outcomes(current_days(df, TOTAL).filter(day < start), start)
        .withColumn(
            "dates",
            F.when(should_extend, F.array(day, *future_days)).otherwise(F.array(day)),
        )
        .select(
            *OUTLET_KEY, F.explode("dates").alias("day"), "underperformed", "pooled"
        )
        .withColumn("underperformed", F.when(day < start, F.col("underperformed")))
    )
    return _score(daily_df, start).drop("underperformed")


def _label_outcomes(daily_df: DataFrame, start: date) -> DataFrame:
    """Label whether each deduplicated day underperformed, and flag outlets with too little history.

    The rows are already sorted by outlet, so the window for their means needs no extra sort.
    """
    past_total = F.when(F.col("day") < start, F.col(TOTAL))
    return daily_df.withColumns(
        baseline_over(Window.partitionBy(*OUTLET_KEY), past_total)
    ).select(
        *OUTLET_DAY,
        is_below_baseline().alias("underperformed"),
        (F.col("baseline_days") < MIN_HISTORY_DAYS).alias("pooled"),
    )


def _score(daily_df: DataFrame, start: date) -> DataFrame:
    with shuffles_sized_for(daily_df), staged(
        _with_features(daily_df), "risk-examples"
    ) as examples:
        is_history = F.col("day") < start
        history = examples.filter(
            is_history & ~F.col("pooled") & F.isnotnull("underperformed")
        )
        model_risk, pooled_risk = _fit(history)
        risk = F.when(F.col("pooled"), pooled_risk).otherwise(model_risk).alias("risk")
        scored = examples.filter(~is_history).select(
            *OUTLET_DAY, "underperformed", risk, "pooled"
        )
        return materialise(scored, "risk")


def _with_features(daily_df: DataFrame) -> DataFrame:
    """Add the feature columns to labelled daily rows."""
    month_angle = F.month("day") * (math.tau / 12)
    return daily_df.withColumn("weekday", F.weekday("day")).select(
        *daily_df.columns,
        _log_odds(28, OUTLET_KEY).alias("recent_odds"),
        _log_odds(364, OUTLET_KEY).alias("yearly_odds"),
        _log_odds(364, (*OUTLET_KEY, "weekday")).alias("weekday_odds"),
        F.sin(month_angle).alias("season_sin"),
        F.cos(month_angle).alias("season_cos"),
    )


def _log_odds(window_days: int, partition_cols: Sequence[str]) -> Column:
    """Return smoothed log odds of underperformance in a trailing window lagged by ``LEAD_DAYS``."""
    underperformed = F.col("underperformed")
    n_positive, n_negative = (
        trailing_aggregate(
            F.count_if(outcome), LEAD_DAYS + window_days - 1, LEAD_DAYS, partition_cols
        )
        for outcome in (underperformed, ~underperformed)
    )
    return (
        F.rint(F.log((n_positive + 0.5) / (n_negative + 0.5)) * _GRID_STEPS_PER_UNIT)
        / _GRID_STEPS_PER_UNIT
    )


def _fit(history: DataFrame) -> tuple[Column, float]:
    """Return the fitted regression as a column expression, and the underperformance base rate."""
    cells = history.groupBy(*FEATURES, "underperformed").agg(F.count("*").alias("days"))
    # One neutral pseudo-observation per class keeps the fit finite if either class is missing.
    prior = history.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0).alias(feature) for feature in FEATURES),
        (F.col("id") == 1).alias("underperformed"),
        F.lit(1).alias("days"),
    )
    # The grid bounds the number of cells. A single sorted file makes the sums deterministic.
    sorted_cells = (
        cells.unionByName(prior).repartition(1).sortWithinPartitions(*cells.columns)
    )
    with staged(sorted_cells, "risk-cells") as staged_cells:
        examples = staged_cells.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.col("underperformed").cast("double").alias("label"),
            "days",
        )
        model = LogisticRegression(weightCol="days", regParam=1e-4, tol=1e-5).fit(
            examples
        )
        (base_rate,) = examples.selectExpr("sum(label * days) / sum(days)").first()
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), base_rate
