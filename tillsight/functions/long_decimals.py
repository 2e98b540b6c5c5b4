"""Parse and sum plain decimal strings that exceed Spark's decimal precision.

Input files declare no precision. Amounts of any length must still be included, especially in the
negative sales check, so the rare records with oversized amounts are summed in digit groups.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.csv_text import is_plain_decimal

WHOLE_DIGITS, PLACES = 18, 12
AMOUNT_TYPE = f"decimal({WHOLE_DIGITS + PLACES},{PLACES})"
# A plain decimal up to this length fits AMOUNT_TYPE regardless of the decimal point's position.
_SHORT_TEXT_LENGTH = PLACES + 2

SMALLEST_AMOUNT = Decimal(f"1E-{PLACES}")
LARGEST_AMOUNT = Decimal(f"{'9' * WHOLE_DIGITS}.{'9' * PLACES}")
_GROUP_DIGITS = 9


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal field to its :func:`nearest_amount`; return null for other input."""
    is_short = F.octet_length(text) <= _SHORT_TEXT_LENGTH
    amount = F.when(is_short, text.try_cast(AMOUNT_TYPE)).otherwise(
        nearest_amount(text)
    )
    return F.when(is_plain_decimal(text), amount)


def sum_if_long(fields: Sequence[Column]) -> Column:
    """Return the :func:`exact_sum` of the fields if any of them may not fit ``AMOUNT_TYPE``.

    Returns null if all fields are short or any field is not a plain decimal.
    """
    any_long = F.greatest(*map(F.octet_length, fields)) > _SHORT_TEXT_LENGTH
    numbers = F.array(*fields)
    return F.when(any_long & F.forall(numbers, is_plain_decimal), exact_sum(numbers))


def nearest_amount(number: Column) -> Column:
    """Cast a numeric string to the nearest ``AMOUNT_TYPE`` value with the same sign."""
    amount = number.try_cast(AMOUNT_TYPE)
    sign = F.when(number.startswith("-"), "-").otherwise("")

    def apply_sign(magnitude: Decimal) -> Column:
        return F.concat(sign, F.lit(f"{magnitude:f}")).cast(AMOUNT_TYPE)

    return (
        F.when(~number.rlike("^[^E]*[1-9]"), F.lit(0).cast(AMOUNT_TYPE))
        .when(amount == 0, apply_sign(SMALLEST_AMOUNT))
        .when(number.isNotNull(), F.coalesce(amount, apply_sign(LARGEST_AMOUNT)))
    )


def exact_sum(numbers: Column) -> Column:
    """Sum an array of arbitrary-length plain decimals, returning a string such as ``-125E-2``.

    Values are aligned on the decimal point and added left to right in groups of nine digits. The
    sum is exact if it has fewer than 28 digits. Beyond that, the remaining digits cannot affect
    its sign or its first 26 digits, and only contribute to the exponent.
    """

    def split_decimal(number: Column) -> Column:
        unsigned = F.ltrim(number, F.lit("-"))
        return F.struct(
            F.when(number.startswith("-"), -1).otherwise(1).alias("sign"),
            F.split_part(unsigned, F.lit("."), F.lit(1)).alias("whole"),
            F.split_part(unsigned, F.lit("."), F.lit(2)).alias("fraction"),
        )

    def sum_terms(terms: Column) -> Column:
        int_width, scale = (
            _padded_width(terms[field]) for field in ("whole", "fraction")
        )

        def to_digit_groups(term: Column) -> Column:
            padded = F.lpad(term["whole"], int_width, "0"), F.rpad(
                term["fraction"], scale, "0"
            )
            groups = F.regexp_extract_all(
                F.concat(*padded), F.lit(f".{{{_GROUP_DIGITS}}}"), 0
            )
            return F.transform(
                groups, lambda digits: digits.cast("long") * term["sign"]
            )

        def add_groups(sums: Column, term: Column) -> Column:
            return F.zip_with(
                sums, to_digit_groups(term), lambda acc, x: F.zeroifnull(acc) + x
            )

        sums = F.aggregate(terms, F.array().cast("array<long>"), add_groups)
        return F.aggregate(
            sums, _number(F.lit(0), -scale), _append_digit_group, _format_scientific
        )

    # Bind the parsed terms through a single-element transform so they are evaluated only once.
    return F.transform(F.array(F.transform(numbers, split_decimal)), sum_terms)[0]


def _padded_width(digit_strings: Column) -> Column:
    """Return the maximum string length, rounded up to a multiple of the digit group size."""
    max_length = F.array_max(F.transform(digit_strings, F.length))
    return (F.ceil(max_length / _GROUP_DIGITS) * _GROUP_DIGITS).cast("int")


def _append_digit_group(number: Column, group: Column) -> Column:
    digits = number["digits"]
    exponent = number["exponent"]
    can_append = F.abs(digits) < Decimal(10**27)
    appended = _number(digits * 10**_GROUP_DIGITS + group, exponent)
    return F.when(can_append, appended).otherwise(
        _number(digits, exponent + _GROUP_DIGITS)
    )


def _format_scientific(number: Column) -> Column:
    return F.concat_ws("E", number["digits"], number["exponent"])


def _number(digits: Column, exponent: Column) -> Column:
    return F.struct(
        digits.cast("decimal(38,0)").alias("digits"), exponent.alias("exponent")
    )
