"""Parse and cast CSV text stored in a string column.

Spark's CSV reader maps columns by position using one schema for all files. Each upload has its
own header, so its text is parsed with built-in string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName, as_column, lower_case

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_PLAIN_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# Matches a comma and the following field. An unclosed quote extends to the end of the line.
_FIELD = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
# Matches quoted text at the start of a field, or its continuation after an escaped (doubled) quote.
_QUOTED_TEXT = r'(?:(?<=\n)"|\G("))([^"]*+)"?'


def non_empty_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte order mark."""
    text = as_column(text)
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.array_remove(
        F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted, untrimmed fields.

    Only lines containing a quote need regex parsing. Their delimiters are replaced with newlines,
    which no field contains, so that all fields can be unquoted in one pass.
    """
    line = as_column(line)
    newline_delimited = F.regexp_replace(F.concat(F.lit(","), line), _FIELD, "\n$1")
    unquoted = F.substr(
        F.regexp_replace(newline_delimited, _QUOTED_TEXT, "$1$2"), F.lit(2)
    )
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def parse_header(line: ColumnOrName) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return F.transform(split_fields(line), lambda name: lower_case(F.trim(name)))


def field_at(fields: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the trimmed field at a zero-based index, or null if it is missing or empty."""
    return F.nullif(F.trim(F.get(fields, index)), F.lit(""))


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check whether the text is digits with an optional minus sign and optional fractional part."""
    return as_column(text).rlike(_PLAIN_DECIMAL)


def parse_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Cast a plain decimal string to ``data_type``, or return null if it is invalid or overflows."""
    text = as_column(text)
    return F.when(is_plain_decimal(text), text.try_cast(data_type))


def shortest_form(text: Column) -> Column:
    """Strip redundant zeros so equal numbers match as strings; return null if not a plain decimal."""
    without_trailing = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    trimmed = F.when(text.contains("."), without_trailing).otherwise(text)
    unpadded = F.regexp_replace(trimmed, "^(-?)0+(?=[0-9])", "$1")
    return F.when(is_plain_decimal(text), F.regexp_replace(unpadded, r"^-0\z", "0"))


def parse_integer(text: ColumnOrName) -> Column:
    """Truncate a plain decimal string to an integer (month ``3.0`` becomes 3), or null if invalid."""
    return F.when(
        is_plain_decimal(text), F.substring_index(text, ".", 1).try_cast("int")
    )
