"""Test jobs, saved filters and analyses on small inputs against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.building import date_range, history, make_sale, write_tables
from tillsight.jobs import JOBS

PROCESSED_TABLES = ("daily_enriched", "monthly_summary", "mom_trends")


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on the given rows and filters, and return its result as sorted tuples."""

    def run_job(job_name, rows, filters=(), **options):
        saved_filters = [
            {"filter_id": filter_id, "outlet_id": 1, "selected_years": years}
            for filter_id, years in enumerate(filters)
        ]
        tmp_dir = tmp_path_factory.mktemp("data")
        data_dir = write_tables(
            tmp_dir, daily_sales=rows, dashboard_filters=saved_filters
        )
        return sorted(map(tuple, JOBS[job_name](spark, data_dir, **options).collect()))

    return run_job


def make_five_days_per_month(year, amounts, **columns):
    """Build five days of sales per month from January, one amount per month, skipping None."""
    month_amounts = (
        (month, amount) for month, amount in enumerate(amounts, 1) if amount is not None
    )
    return [
        row
        for month, amount in month_amounts
        for row in history(5, amount, date(year, month, 1), **columns)
    ]


def test_portfolio_etl_aggregates_by_day_and_publishes_tables(spark, run, tmp_path):
    rows = (
        history(100, 10)
        + history(31, 1, outlet_id=2, r03=2)
        + [make_sale(date.min, 9, datum="n/a")]
    )
    assert run("portfolio_etl_job", rows, output_dir=str(tmp_path)) == [
        (2023, 1, "Q1", 403, 31, None, None, "Stable"),
        (2023, 2, "Q1", 280, 28, 403, -30.52, "Declining"),
        (2023, 3, "Q1", 310, 31, 280, 10.71, "Strong Growth"),
        (2023, 4, "Q2", 100, 10, 310, -67.74, "Declining"),
    ]
    daily_df, monthly_df, trends_df = (
        spark.read.parquet(str(tmp_path / table)) for table in PROCESSED_TABLES
    )
    assert (daily_df.count(), trends_df.count()) == (100, 4)
    assert monthly_df["month", "anti_inflammatory", "respiratory"].first() == (
        1,
        341,
        62,
    )


@pytest.mark.parametrize(
    "rows", [history(99), history(100) + history(1, -11, outlet_id=2)]
)
def test_portfolio_etl_writes_only_quality_report_when_gate_fails(
    spark, run, tmp_path, rows
):
    assert run("portfolio_etl_job", rows, output_dir=str(tmp_path)) == []
    assert spark.read.parquet(str(tmp_path / "quality_reports")).count() == 9
    assert not any((tmp_path / table).exists() for table in PROCESSED_TABLES)


def test_invalid_years_share_one_partition(run, tmp_path):
    rows = [
        make_sale(day, sale_year=n)
        for n, day in enumerate(date_range(date(2022, 1, 1), 100))
    ]
    run("daily_etl_job", rows + history(1), output_dir=str(tmp_path))
    partitions = {path.name for path in (tmp_path / "daily_enriched").glob("*=*")}
    assert partitions == {"year_folder=0", "year_folder=2023"}


# Two quarters per year, one day each. Mean daily sales are 70, so days with sales of 40 underperform.
THREE_YEAR_SALES = [
    make_sale(date(year, month, 2), total)
    for year, totals in {2021: (100, 40), 2022: (40, 100), 2023: (100, 40)}.items()
    for month, total in zip((1, 4), totals)
]


def test_yoy_uses_prior_year_excluded_by_filter(run):
    rows = [
        make_sale(date(year, 1, 1), total)
        for year, total in {2021: 80, 2022: 90, 2023: 45}.items()
    ]
    assert run("filtered_yoy_table", rows, [[2023, 2021], []]) == [
        (0, "2021", 80, None, "—"),
        (0, "2023", 45, 90, "📉 -50.0%"),
    ]


def test_kpi_ties_resolve_to_earlier_period(run):
    assert run("dashboard_kpis", THREE_YEAR_SALES, [None, [2023, 2022], [2021]]) == [
        (0, 2021, 0, "Anti-Inflammatory", "2021 Q2", 100),
        (1, 2022, 0, "Anti-Inflammatory", "2022 Q1", 100),
        (2, 2021, None, "Anti-Inflammatory", "2021 Q2", 100),
    ]


def test_tied_quarters_are_ranked_chronologically(run):
    quarters = run("worst_quarters_top5", THREE_YEAR_SALES, [None, [2023]])
    assert [row[:3] for row in quarters] == [
        *((0, 1, "2021 Q2"), (0, 2, "2022 Q1"), (0, 3, "2023 Q2")),
        *((0, 4, "2021 Q1"), (0, 5, "2022 Q2")),
        *((1, 1, "2023 Q2"), (1, 2, "2023 Q1")),
    ]
    assert quarters[0][3:] == (1, 1, "⚠️ 100.0%")


def test_mom_decline_uses_prior_month_excluded_by_year_filter(run):
    totals = {date(2022, 12, 1): 4000, date(2023, 1, 1): 2000, date(2023, 2, 1): 1000}
    assert run(
        "worst_declining_months", [make_sale(*day) for day in totals.items()], [[2023]]
    ) == [
        (0, 1, "2023", "Jan", "₹2,000.00", "📉 -50.0%"),
        (0, 2, "2023", "Feb", "₹1,000.00", "📉 -50.0%"),
    ]


def test_day_type_summary_weights_selected_years_equally(run):
    weekdays = [*history(3, 10, date(2022, 1, 3)), make_sale(date(2023, 1, 2), "40.01")]
    rows = [
        *weekdays,
        make_sale(date(2023, 1, 7), 30),
        make_sale(date(2024, 1, 1), 900),
    ]
    assert run("day_type_summary", rows, [[2022, 2023]]) == [
        (0, "Weekday", 25.01, 25.01, 30),
        (0, "Weekend", 30, 30, 30),
    ]


def test_outlet_reports_exclude_outlets_that_fail_quality_gate(run):
    reports = run("outlet_reports_job", history(100, 2) + history(99, outlet_id=2))
    assert {row[0] for row in reports} == {1}
    values = {(report, item): value for _, report, _, item, value in reports}
    assert values["quarterly_rank", "Q1"] == 180 and values["mom", "4"] == 20
    assert values["revenue", "Anti-Inflammatory"] == 200 and ("mom", "1") not in values


def test_restated_day_changes_monthly_total(run):
    original_rows = history(2, 50)
    restated = make_sale(
        date(2023, 1, 2), 45, datum="01/02/2023", loaded_at=datetime(2023, 5, 1)
    )
    assert run("restatement_impact", [*original_rows, original_rows[0], restated]) == [
        (2023, 1, 2, 1, 100, 95, -5)
    ]


def test_closures_and_outages_require_consecutive_days(run):
    totals = {1: 0, 2: 0, 3: 0, 4: 5, 5: 0, 6: 0, 8: 0, 9: None, 10: None, 11: None}
    rows = [make_sale(date(2023, 1, day), total) for day, total in totals.items()]
    assert run("closure_periods", rows) == [(1, date(2023, 1, 1), date(2023, 1, 3), 3)]
    outages = run("product_code_outages", rows, min_days=3)
    assert outages == [(1, "M01AB", date(2023, 1, 9), date(2023, 1, 11), 3)]


def test_keying_error_baseline_excludes_suspect_row(run):
    suspect = make_sale(date(2023, 3, 1), 30)
    rows = [
        *history(30, 2),
        suspect,
        *history(30, 2, outlet_id=2),
        make_sale(date(2023, 3, 1), 29, 2),
    ]
    suspects = run("keying_error_suspects", rows)
    assert suspects == [(suspect["line_id"], 1, "3/1/2023", "M01AB", 30, 2)]


def test_pareto_class_uses_cumulative_revenue_of_higher_ranked_outlets(run):
    rows = [
        make_sale(date(2023, 1, 1), sales, n)
        for n, sales in enumerate([70, 10, 8, 8, 4])
    ]
    classes = [row[3:] for row in run("outlet_pareto_classes", rows)]
    assert classes == [(70, "A"), (80, "A"), (96, "B"), (96, "B"), (100, "C")]


def test_growth_bridge_reconciles_to_sales_change(run):
    sales_by_outlet = {1: (10, 15), 2: (10, 7), 3: (4, None), 4: (None, 9)}
    rows = [
        make_sale(date(year, 1, 1), total, outlet)
        for outlet, totals in sales_by_outlet.items()
        for year, total in zip((2022, 2023), totals)
    ]
    assert run("growth_bridge", rows) == [
        (2023, "closed", 1, 4, 0, -4),
        (2023, "grew", 1, 10, 15, 5),
        (2023, "opened", 1, 0, 9, 9),
        (2023, "shrank", 1, 10, 7, -3),
    ]


def test_weekday_index_is_relative_to_mean_daily_sales(run):
    rows = [
        make_sale(date(2023, 1, day), total)
        for day, total in {2: 4, 9: 8, 7: 18}.items()
    ]
    profile = [
        row[2:]
        for row in run("weekday_demand_profile", rows)
        if "Anti-Inflammatory" in row
    ]
    assert profile == [("Monday", 2, 6, 60), ("Saturday", 1, 18, 180)]


def test_partial_year_of_seasonal_outlet_is_not_flagged_as_crisis(run):
    seasonal_amounts = [5] * 6 + [20] * 6
    rows = make_five_days_per_month(2022, seasonal_amounts) + make_five_days_per_month(
        2023, seasonal_amounts[:7]
    )
    assert run("crisis_recovery", rows) == []


def test_crisis_recovery_classifies_each_outcome(run):
    amounts_by_outlet = {
        1: [100, 80, 100],
        2: [100, 80, 99],
        3: [100, 80, 80],
        4: [100, 80],
        5: [100, 80, None, 100],
        6: [None, None, 100, 80],
        7: [100, None, 50, 50],
    }
    rows = [
        row
        for outlet, amounts in amounts_by_outlet.items()
        for year, amount in enumerate(amounts, 2020)
        for row in make_five_days_per_month(year, [amount], outlet_id=outlet)
    ]
    assert run("crisis_recovery", rows) == [
        (1, 2021, 1, 80, 100, -20, 25, "full"),
        (2, 2021, 1, 80, 100, -20, 23.8, "partial"),
        (3, 2021, 1, 80, 100, -20, 0, "none"),
        (4, 2021, 1, 80, 100, -20, None, "closed"),
        (5, 2021, 1, 80, 100, -20, None, "unknown"),
        (6, 2023, 1, 80, 100, -20, None, "pending"),
    ]


def test_active_outlets_get_targets_for_next_year(run):
    rows = make_five_days_per_month(2022, [5] * 9 + [25] * 3)
    rows += history(5, 20, date(2022, 12, 1), outlet_id=2)
    rows += history(5, 9, date(2022, 1, 1), outlet_id=3)
    # Mean daily sales of 10 and 20, plus 10% growth, over 365 days give targets of 4,015 and 8,030.
    assert run("quarterly_sales_targets", rows, growth_pct=10) == [
        *((1, 2023, quarter, True, 12.5, 501.88) for quarter in ("Q1", "Q2", "Q3")),
        (1, 2023, "Q4", True, 62.5, 2509.38),
        *((2, 2023, quarter, False, 12.5, 1003.75) for quarter in ("Q1", "Q2", "Q3")),
        (2, 2023, "Q4", False, 62.5, 5018.75),
    ]
