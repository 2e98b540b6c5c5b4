"""General-purpose helpers for column expressions."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def add_columns(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null.

    Columns are added pairwise because decimal precision grows by one digit with each level of
    addition, and high-precision decimals are much slower than low-precision ones.
    """
    if len(columns) == 1:
        return as_column(columns[0])
    mid = len(columns) // 2
    return add_columns(columns[:mid]) + add_columns(columns[mid:])


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, else null unless ``otherwise`` is chained."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text, avoiding ``lower`` for ASCII as its first use stalls an executor for seconds."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, translated).otherwise(F.lower(text))


def sum_aggregates(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]
