"""Monthly seasonal indexes that are independent of which outlets report in each month.

The model is ``daily sales = outlet level * monthly index``, fitted so that its sums match the actual
sums for every outlet and every month. Given the indexes, each outlet's level has a closed form,
which leaves twelve unknowns per therapy area. Newton's method converges in a few iterations, whereas
alternating between levels and indexes can take thousands. Each iteration runs one aggregation over
the outlets and collects at most 48 rows to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillsight.config import AREA_TOTALS, OUTLET_KEY, THERAPY_AREAS
from tillsight.functions.columns import add_columns
from tillsight.functions.therapy import area_sales_and_days, unpivot_areas
from tillsight.sources.storage import materialise

_MONTHS = 12
# Convergence is quadratic near the solution, so a step this small leaves an error of about 1e-7.
_CONVERGENCE_TOLERANCE = 3e-4
_MAX_ITERATIONS = 500

# Maps each therapy area to its twelve monthly indexes, with January at position 0.
Indexes = dict[str, np.ndarray]


def seasonal_indexes(days: DataFrame) -> DataFrame:
    """Compute each area's monthly indexes from days with positive sales, normalised to mean 1."""
    profiles = materialise(_outlet_profiles(days), "seasonality")
    indexes = _fit(profiles)
    return (
        profiles.select("therapy", F.posexplode("days").alias("slot", "days"))
        .groupBy("therapy", (F.col("slot") + 1).alias("month"))
        .agg(F.sum("days").alias("days"))
        .filter("days > 0")
        .withColumn(
            "seasonal_index",
            F.element_at(_lookup_therapy_indexes(indexes), F.col("month")),
        )
    )


def _outlet_profiles(days: DataFrame) -> DataFrame:
    """Aggregate positive sales into 12-month ``days`` and ``sales`` arrays per outlet and area."""
    month = F.col("sale_month")
    positive_sales = days.filter(month.between(1, _MONTHS)).withColumns(
        {total: F.when(F.col(total) > 0, F.col(total)) for total in AREA_TOTALS}
    )
    monthly = positive_sales.groupBy(*OUTLET_KEY, "sale_month").agg(
        *area_sales_and_days(positive_sales)
    )
    month_conditions = [month == slot + 1 for slot in range(_MONTHS)]

    def pivot_by_month(value: Column) -> Column:
        return F.array(
            *(
                F.max(F.when(condition, value).otherwise(0))
                for condition in month_conditions
            )
        )

    return (
        unpivot_areas(monthly, "cell")
        .filter("cell.days > 0")
        .groupBy(*OUTLET_KEY, "therapy")
        .agg(
            pivot_by_month(F.col("cell.days")).alias("days"),
            pivot_by_month(F.col("cell.sales").cast("double")).alias("sales"),
        )
    )


def _fit(profiles: DataFrame) -> Indexes:
    """Fit the indexes with Newton's method, iterating from all ones until convergence.

    For each area and month, a step needs the residual (actual minus fitted sales) and ``links``,
    the Hessian terms that couple the month to each other month through shared outlets.
    """
    weights = [F.col("days")[slot] * F.col("index")[slot] for slot in range(_MONTHS)]
    outlet_sums = {
        "weights": F.array(*weights),
        "exposure": add_columns(weights),
        "outlet_sales": add_columns([F.col("sales")[slot] for slot in range(_MONTHS)]),
    }
    fitted = F.col("outlet_sales") * (F.get("weights", "slot") / F.col("exposure"))
    residual = F.sum(F.col("actual") - fitted)
    couplings = [
        F.sum(fitted * F.get("weights", slot) / F.col("exposure"))
        for slot in range(_MONTHS)
    ]

    indexes = {area.name: np.ones(_MONTHS) for area in THERAPY_AREAS}
    for _ in range(_MAX_ITERATIONS):
        residual_rows = (
            profiles.withColumn("index", _lookup_therapy_indexes(indexes))
            .withColumns(outlet_sums)
            .select("*", F.posexplode("sales").alias("slot", "actual"))
            .filter("actual > 0")
            .groupBy("therapy", "slot")
            .agg(residual.alias("residual"), F.array(*couplings).alias("links"))
            .collect()
        )
        largest_step = 0.0
        for therapy in {row.therapy for row in residual_rows}:
            month_rows = [row for row in residual_rows if row.therapy == therapy]
            step = _newton_step(month_rows)
            updated = indexes[therapy] * np.exp(step)
            indexes[therapy] = (
                updated / updated[[row.slot for row in month_rows]].mean()
            )
            largest_step = max(largest_step, np.ptp(step))
        if largest_step < _CONVERGENCE_TOLERANCE:
            return indexes
    raise ArithmeticError(
        f"The seasonal indexes did not settle within {_MAX_ITERATIONS} steps"
    )


def _newton_step(month_rows: list[Row]) -> np.ndarray:
    """Compute the Newton step for one area's log indexes, damped to prevent overshooting."""
    residuals = np.zeros(_MONTHS)
    couplings = np.zeros((_MONTHS, _MONTHS))
    for row in month_rows:
        residuals[row.slot], couplings[row.slot] = row.residual, row.links
    np.fill_diagonal(couplings, 0)
    diagonal = couplings.sum(axis=1)
    scale = np.sqrt(np.where(diagonal > 0, diagonal, 1))
    scaled_hessian = (np.diag(diagonal) - couplings) / np.outer(scale, scale)
    # Months not coupled by any outlet make the system singular; least squares picks one solution.
    step = np.linalg.lstsq(scaled_hessian, residuals / scale, rcond=1e-12)[0] / scale
    step_range = np.ptp(step)
    return step * np.log1p(step_range) / step_range if step_range else step


def _lookup_therapy_indexes(indexes: Indexes) -> Column:
    """Look up the array of twelve monthly indexes for each row's ``therapy``."""
    arrays = F.array(*(F.lit(index.tolist()) for index in indexes.values()))
    return F.map_from_arrays(F.lit(list(indexes)), arrays)[F.col("therapy")]
