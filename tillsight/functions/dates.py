"""Sales date parsing and the calendar attributes that reports group by."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName, as_column

# English weekday names (Monday first), quarter labels and day type labels.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
QUARTERS = ("Q1", "Q2", "Q3", "Q4")
WEEKDAY, WEEKEND = "Weekday", "Weekend"

# Matches M/d/yyyy in ASCII digits, with no leading or trailing characters.
_DAY_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_EPOCH = datetime(1970, 1, 1)


def parse_day(text: ColumnOrName) -> Column:
    """Parse an M/d/yyyy string as a date, returning null for other formats or invalid dates.

    The string is rearranged for a plain cast which, unlike a format pattern, is independent of the
    session's time zone and time parser policy.
    """
    year = F.substring_index(text, "/", -1)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    iso_date = F.concat_ws("-", year, month_and_day)
    return F.when(as_column(text).rlike(_DAY_PATTERN), iso_date.try_cast("date"))


def format_day(date_col: ColumnOrName) -> Column:
    """Format a date as M/d/yyyy, the format that :func:`parse_day` accepts."""
    return F.format_string(
        "%d/%d/%04d", F.month(date_col), F.dayofmonth(date_col), F.year(date_col)
    )


def quarter_of(month: ColumnOrName) -> Column:
    """Map a month number to Q1 through Q4. Null or invalid months map to Q4."""
    month = as_column(month)
    return (
        F.when(month.between(1, 3), "Q1")
        .when(month.between(4, 6), "Q2")
        .when(month.between(7, 9), "Q3")
        .otherwise("Q4")
    )


def days_in_quarter(date_col: ColumnOrName) -> Column:
    """Return the number of days in a date's calendar quarter."""
    quarter_start = F.trunc(date_col, "quarter")
    return F.date_diff(F.add_months(quarter_start, 3), quarter_start)


def weekday_name_of(date_col: ColumnOrName) -> Column:
    """Return the English weekday name for a date."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(date_col))


def day_type_of(weekday_name: ColumnOrName) -> Column:
    """Return Weekend for an exact match on Saturday or Sunday, else Weekday (including for null)."""
    return F.when(
        as_column(weekday_name).isin("Saturday", "Sunday"), WEEKEND
    ).otherwise(WEEKDAY)


def month_index(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Return a sequential index in which consecutive calendar months differ by 1."""
    return as_column(year).cast("long") * 12 + as_column(month)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, since ``lit`` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to Unix epoch microseconds, regardless of the session time zone."""
    elapsed = as_column(timestamp) - timestamp_ntz_literal(_EPOCH)
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("long")


def quarter_key(date_col: ColumnOrName) -> Column:
    """Return the calendar quarter of a date or timestamp as a key such as 20234, or 0 for null.

    Stored state is partitioned by this key, so a load reads and rewrites only the affected quarters.
    """
    return F.coalesce(F.year(date_col) * 10 + F.quarter(date_col), F.lit(0))
