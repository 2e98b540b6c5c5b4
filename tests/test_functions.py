"""Tests comparing column expressions with plain Python. Malformed inputs are synthetic."""

import csv
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from urllib.parse import unquote_plus

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillsight.config import AREA_TOTALS
from tillsight.functions import csv_text, dates, exact, labels, object_keys, therapy


def evaluate(spark, expression, **columns):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def generate_random_texts(tokens, count=3000):
    rng = random.Random(1)
    return ["".join(rng.choices(tokens, k=rng.randrange(1, 9))) for _ in range(count)]


@pytest.mark.parametrize("digits", [12, 15, 20])
def test_fast_sum_is_exact_even_when_long_would_overflow(spark, digits):
    rng = random.Random(digits)
    max_unscaled = 10**digits - 1
    unscaled_values = [max_unscaled] * 10_000 + [
        rng.randint(-max_unscaled, max_unscaled) for _ in range(10_000)
    ]
    amounts = [Decimal(value).scaleb(-3) for value in unscaled_values]
    table = pa.table({"amount": pa.array([*amounts, None], pa.decimal128(digits, 3))})
    df = spark.createDataFrame(table)
    assert df.agg(exact.fast_sum(df, "amount")).first()[0] == sum(amounts)
    assert (
        df.filter("amount IS NULL").agg(exact.fast_sum(df, "amount")).first()[0] is None
    )


@pytest.mark.parametrize("places", [1, 2])
def test_rounded_ratio_rounds_half_away_from_zero(spark, places):
    rng = random.Random(places)
    divisors = [-8, 3, 16, 40, 200]
    pairs = [(rng.randint(-4000, 4000), rng.choice(divisors)) for _ in range(2000)]
    pairs += [(5 * 10**18 - 1, 10**20), (5 * 10**18, 10**20), (-(10**21), 1)]
    numerators, denominators = (
        [Decimal(n).scaleb(-3) for n in operands] for operands in zip(*pairs)
    )

    def compute_expected_ratio(numerator, denominator):
        quotient = Fraction(numerator, denominator)
        magnitude = math.floor(abs(quotient) * 10**places + Fraction(1, 2))
        return Decimal(magnitude if quotient > 0 else -magnitude).scaleb(-places)

    actual = evaluate(
        spark, exact.rounded_ratio("n", "d", places), n=numerators, d=denominators
    )
    assert actual == [compute_expected_ratio(*pair) for pair in pairs]


def test_growth_is_null_when_previous_value_is_zero_or_null(spark):
    growth = exact.growth_percent(F.lit(10), "previous")
    assert evaluate(spark, growth, previous=[Decimal(0), None, Decimal(8)]) == [
        None,
        None,
        25,
    ]


def test_total_equal_to_threshold_does_not_underperform(spark):
    totals = [Decimal("0.079"), Decimal("0.080"), None]
    is_underperforming = exact.underperforms("total", F.lit(Decimal("0.3")), F.lit(3))
    assert evaluate(spark, is_underperforming, total=totals) == [True, False, None]


def test_parse_day_accepts_only_valid_dates_in_expected_format(spark):
    valid_cases = {
        "3/7/2023": date(2023, 3, 7),
        "02/29/2024": date(2024, 2, 29),
        "1/1/0001": date(1, 1, 1),
    }
    out_of_range = ["2/29/2023", "1/1/0000"]
    invalid_inputs = [
        *out_of_range,
        " 3/7/2023",
        "3/7/2023\n",
        "3/7/23",
        "３/７/２０２３",
        "",
        None,
    ]
    parsed_dates = evaluate(
        spark, dates.parse_day("text"), text=[*valid_cases, *invalid_inputs]
    )
    assert parsed_dates == [*valid_cases.values()] + [None] * len(invalid_inputs)


def test_epoch_micros_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    micros = dates.epoch_micros(F.col("text").cast("timestamp_ntz"))
    assert evaluate(spark, micros, text=[ts.isoformat() for ts in timestamps]) == [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]


def test_null_and_invalid_months_default_to_q4(spark):
    quarters = evaluate(
        spark, dates.quarter_of("month"), month=[1, 3, 4, 6, 7, 9, 10, 0, 13, None]
    )
    assert quarters == ["Q1", "Q1", "Q2", "Q2", "Q3", "Q3", "Q4", "Q4", "Q4", "Q4"]


def test_weekend_requires_exact_day_name_match(spark):
    names = ["Saturday", "Sunday", "Friday", "Sun", "sunday", "Sunday ", None]
    day_types = evaluate(spark, dates.day_type_of("name"), name=names)
    assert day_types == ["Weekend"] * 2 + ["Weekday"] * 5


def test_dominant_therapy_with_ties_and_null_totals(spark):
    cases = {
        (0, 0, 0, 0): "Anti-Inflammatory",
        (1, 5, 5, 2): "Analgesics",
        (None, None, None, None): "Respiratory",
        (5, 1, None, 2): "Respiratory",
        (1, 1, 5, None): "Respiratory",
        (None, 5, 1, 2): "Analgesics",
        (1, None, 0, 0): "CNS Drugs",
    }
    totals = dict(zip(AREA_TOTALS, zip(*cases)))
    assert evaluate(spark, therapy.dominant_therapy(), **totals) == list(cases.values())


def test_split_fields_matches_csv_module(spark):
    long_line = '"' + 'x""' * 50_000 + '",1'
    lines = [
        *generate_random_texts(['"', '""', ",", ",", " ", "a", "é", "\\", "$1"]),
        long_line,
    ]
    assert evaluate(spark, csv_text.split_fields("line"), line=lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_parse_header_trims_and_lowercases_unicode_names(spark):
    names = evaluate(
        spark, csv_text.parse_header("line"), line=[' M01AB ,"Weekday Name",GRÖSSE,']
    )
    assert names == [["m01ab", "weekday name", "grösse", ""]]


def test_numeric_parsers_accept_only_plain_decimals(spark):
    valid_inputs = ["3", "-3.9", "007", "2147483648"]
    invalid_inputs = ["3.", ".5", "+1", "1e3", "3,5", "NaN", "３", "3\n", None]
    decimals = evaluate(
        spark,
        csv_text.parse_decimal("text", "double"),
        text=valid_inputs + invalid_inputs,
    )
    assert decimals == [3, -3.9, 7, 2**31] + [None] * 9
    integers = evaluate(
        spark, csv_text.parse_integer("text"), text=valid_inputs + invalid_inputs
    )
    assert integers == [3, -3, 7] + [None] * 10


def test_decode_key_matches_urllib(spark):
    escapes = "%C3 %A9 %e2 %82 %AC %ED %A0 %9F %F0 %F4 %90 %80 %C0 %FF %E0 %25 %2B %00".split()
    keys = generate_random_texts([*escapes, "%", "+", "2", "b", "-", "é", "店"], 10_000)
    assert evaluate(spark, object_keys.decode_key("key"), key=keys) == list(
        map(unquote_plus, keys)
    )


def test_percentage_labels(spark):
    percentages = [Decimal("1234.5"), Decimal("0.0"), Decimal("-3.0"), None]
    growth_labels = evaluate(spark, labels.growth_label("pct"), pct=percentages)
    assert growth_labels == ["📈 +1234.5%", "📉 0.0%", "📉 -3.0%", "—"]
    risk_labels = evaluate(spark, labels.risk_label("pct"), pct=[Decimal("40.0")])
    assert risk_labels == ["\N{WARNING SIGN}\N{VARIATION SELECTOR-16} 40.0%"]


def test_money_month_and_status_labels(spark):
    amounts = [Decimal("1234.50"), Decimal("-3.00")]
    assert evaluate(spark, labels.money_label("amount"), amount=amounts) == [
        "₹1,234.50",
        "₹-3.00",
    ]
    months = evaluate(spark, labels.month_name("month"), month=[1, 12, 0, 13])
    assert months == ["Jan", "Dec", None, None]
    colours = evaluate(spark, labels.status_colour("status"), status=["WARN", "other"])
    assert colours == ["yellow", ""]
