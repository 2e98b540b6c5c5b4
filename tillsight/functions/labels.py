"""Display labels for the dashboard. Numeric inputs must be decimals that are already rounded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName, as_column, first_matching_label

# Dashboard symbols, month names and status colours.
RISING = "📈"
FALLING = "📉"
RISK = "⚠️"
NO_VALUE = "—"
CURRENCY = "₹"
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
STATUS_COLOURS = {"PASS": "green", "FAIL": "red", "WARN": "yellow", "INFO": "blue"}


def growth_label(pct: ColumnOrName) -> Column:
    """Format a growth percentage with a trend icon. Zero growth is shown as falling."""
    direction = F.when(as_column(pct) > 0, f"{RISING} +").otherwise(f"{FALLING} ")
    return F.coalesce(F.concat(direction, pct, F.lit("%")), F.lit(NO_VALUE))


def risk_label(pct: ColumnOrName) -> Column:
    """Format the percentage of underperforming days, prefixed with a warning icon."""
    return F.concat(F.lit(f"{RISK} "), pct, F.lit("%"))


def money_label(amount: ColumnOrName) -> Column:
    """Format an amount with the currency symbol, thousands separators and two decimal places."""
    return F.concat(F.lit(CURRENCY), F.format_number(amount, 2))


def quarter_label(
    year: ColumnOrName = "year", quarter: ColumnOrName = "quarter"
) -> Column:
    """Format a year and quarter, e.g. ``2023 Q2``."""
    return F.concat(year, F.lit(" "), quarter)


def month_name(month: ColumnOrName) -> Column:
    """Return the abbreviated month name (Jan to Dec), or null for an invalid month number."""
    return F.get(F.lit([None, *MONTH_NAMES]), as_column(month))


def status_colour(status: ColumnOrName) -> Column:
    """Map a quality check status to its colour, or to an empty string if it is unknown."""
    status = as_column(status)
    conditions = {colour: status == name for name, colour in STATUS_COLOURS.items()}
    return first_matching_label(conditions).otherwise("")
