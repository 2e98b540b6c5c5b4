"""Test reports and early warnings on small datasets with known results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import history, make_sale, write_tables
from tillsight.plans import analyses, etl, reports


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query on the given rows and returns the sorted result."""

    def run_query(query, rows, outlets=(), **options):
        folder = tmp_path_factory.mktemp("data")
        data_dir = write_tables(folder, daily_sales=rows, outlets=list(outlets))
        return sorted(query(spark, data_dir, **options).collect(), key=tuple)

    return run_query


def make_monthly_sales(year, totals, **columns):
    """Build one sales row per month, starting in January."""
    return [
        make_sale(date(year, month, 1), total, **columns)
        for month, total in enumerate(totals, 1)
    ]


def test_yoy_growth_and_crisis_recovery_over_six_years(run):
    # year -> (annual sales, year-over-year growth in percent)
    expected = {
        2014: (20238.34, None),
        2015: (22752.36, 12.4),
        2016: (25234.93, 10.9),
        2017: (19399.37, -23.1),
        2018: (22884.56, 18.0),
        2019: (17085.96, -25.3),
    }
    rows = [make_sale(date(year, 1, 2), sales) for year, (sales, _) in expected.items()]
    result = run(reports.yoy_growth, rows)
    assert {
        row.year: (row.annual_sales, row.yoy_growth_pct) for row in result
    } == expected
    crises = run(analyses.crisis_recovery, rows, min_days=1)
    assert [(row.year, row.recovery) for row in crises] == [
        (2017, "partial"),
        (2019, "pending"),
    ]


def test_mom_trend_at_thresholds_and_across_missing_months(run):
    rows = make_monthly_sales(2023, [100, 110, 110, "109.98", 0, 5]) + [
        make_sale(date(2023, 9, 1), "5.49")
    ]
    assert [
        (row.mom_growth_pct, row.mom_trend) for row in run(etl.mom_trends, rows)
    ] == [
        (None, "Stable"),
        (10, "Strong Growth"),
        (0, "Stable"),
        (-0.02, "Declining"),
        (-100, "Declining"),
        (None, "Stable"),
        (9.8, "Stable"),
    ]
    declining = [
        row.month for row in run(reports.mom_report, rows) if row.trend == "Declining"
    ]
    assert declining == [5]


def test_alert_threshold_defaults_to_over_half_of_days_and_is_configurable(run):
    rows = history(64, 5, date(2023, 4, 1)) + history(27, 20, date(2023, 6, 4))
    rows += history(5, 5) + history(5, 20, date(2023, 2, 1))

    def get_alerts(**options):
        result = run(reports.underperformance_alerts, rows, **options)
        return {row.quarter: row.pct_underperforming for row in result}

    assert get_alerts() == {"Q2": 70.3}
    assert get_alerts(alert_pct=49) == {"Q1": 50, "Q2": 70.3}
    assert get_alerts(factor=Decimal("0.5")) == {}


def test_extended_quality_report_adds_min_records_and_missing_totals_checks(run):
    rows = history(97) + history(2, None, date(2024, 1, 1)) + history(100, outlet_id=2)
    standard, extended = (
        set(run(etl.outlet_quality_report, rows, extended=flag))
        for flag in (False, True)
    )
    assert standard < extended
    assert extended - standard == {
        (1, "min_records", "99", "FAIL", "red"),
        (1, "missing_totals", "2", "INFO", "blue"),
        (2, "min_records", "100", "PASS", "green"),
        (2, "missing_totals", "0", "INFO", "blue"),
    }


def test_monthly_drop_is_hidden_only_if_quarter_does_not_decline(run):
    rows = make_monthly_sales(2023, [10, 10, 10, 8, 11, 11]) + make_monthly_sales(
        2023, [10, 10, 10, 8, 10], outlet_id=2
    )
    assert run(analyses.hidden_monthly_drops, rows) == [(1, 2023, 4, -20, 0, 8)]


def test_regional_shock_requires_most_outlets_to_drop_regardless_of_size(run):
    # One tuple per outlet: (region, January 2023 sales, January 2024 sales).
    outlet_sales = [("North", 10, 9), ("north ", 10, 5), ("North", 10, 90)]
    outlet_sales += [
        ("South", 900, 1),
        ("South", 10, "9.01"),
        ("South", 10, 10),
        ("West", 10, 1),
    ]
    rows, outlets = [], []
    for outlet, (region, before, after) in enumerate(outlet_sales):
        rows += [
            make_sale(date(2023, 1, 1), before, outlet),
            make_sale(date(2024, 1, 1), after, outlet),
        ]
        outlets.append({"outlet_id": outlet, "region_name": region})
    assert run(analyses.regional_shocks, rows, outlets, min_outlets=3) == [
        ("north", 2024, 1, 3, 2, 66.7, True),
        ("south", 2024, 1, 3, 1, 33.3, False),
        ("west", 2024, 1, 1, 1, 100, False),
    ]


def test_mid_year_review_extrapolates_first_half_using_prior_year_ratio(run):
    rows = make_monthly_sales(2023, [10] * 6 + [20] * 6) + make_monthly_sales(
        2024, [9] * 7
    )
    rows += make_monthly_sales(2023, [10] * 11, outlet_id=2) + make_monthly_sales(
        2024, [1] * 12, outlet_id=2
    )
    assert run(analyses.mid_year_review, rows) == [(1, 2024, 54, -10, 162, None, True)]


def test_day_counts_and_sales_reconcile_across_report_grains(spark, messy_dir):
    def sum_column(query, column, condition="true"):
        df = query(spark, messy_dir).filter("year IS NOT NULL").filter(condition)
        return df.agg(F.sum(column)).first()[0]

    days = sum_column(etl.monthly_summary, "trading_days")
    assert sum_column(reports.weekend_pattern, "total_days") == days
    assert sum_column(reports.underperformance, "total_days") == days
    assert sum_column(analyses.region_chain_rollup, "days", "level = 'region'") == days

    # Allow for rounding error: each of the few dozen values is rounded independently.
    sales = pytest.approx(
        sum_column(reports.yoy_growth, "annual_sales"), abs=0.5, rel=0
    )
    assert sum_column(etl.monthly_summary, "monthly_sales") == sales
    assert sum_column(reports.quarterly_rank, "quarterly_sales") == sales
