"""Tests for report exports, the portfolio dashboard that loads them, and the executive summary."""

import shutil
from datetime import date

import pytest

from tests.building import date_range, history, make_sale, write_tables
from tests.comparing import assert_same_rows, table_to_rows, run_sql, select
from tillsight.expected_results import load_expected_sql
from tillsight.operators import dashboard
from tillsight.plans.dashboard import PortfolioDashboard, executive_summary_text
from tillsight.plans.reports import business_reports_job
from tillsight.sources.report_files import export_report, load_report


def read_output_text(report_dir):
    (csv_path,) = report_dir.glob("*.csv")
    return csv_path.read_text()


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("reports")
    rows = history(2, 2000, date(2022, 12, 30)) + history(
        2, 500, date(2023, 3, 31), r03=600
    )
    rows += history(1, 1000, date(2023, 4, 2))
    business_reports_job(
        spark, write_tables(base_dir / "data", daily_sales=rows), str(base_dir)
    )
    return base_dir / "exports"


def test_exports_are_sorted_and_quote_only_non_null_values(exports):
    assert read_output_text(exports / "yoy_growth").splitlines() == [
        '"year","annual_sales","prev_year","yoy_growth_pct"',
        '"2022","4000.00",,',
        '"2023","3200.00","4000.00","-20.0"',
    ]
    assert read_output_text(exports / "quarterly_rank").splitlines()[1:] == [
        '"2022","Q4","4000.00","1"',
        '"2023","Q2","2100.00","1"',
        '"2023","Q1","1100.00","2"',
    ]
    assert (
        read_output_text(exports / "underperformance").splitlines()[-1]
        == '"2022","Q4","2","0","0.0"'
    )
    assert (
        read_output_text(exports / "revenue").splitlines()[6]
        == '"2023","Respiratory","1200.00"'
    )


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_exported_quality_report_matches_etl_report(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    business_reports_job(spark, data_dir, str(tmp_path))
    expected = run_sql(data_dir, load_expected_sql()["daily_etl_job"]).drop_columns(
        "outcome"
    )
    exported_df = load_report(spark, str(tmp_path / "exports"), "quality")
    assert_same_rows(exported_df.collect(), table_to_rows(expected))


def test_export_overwrites_previous_output_and_round_trips(spark, tmp_path):
    schema = "check_name STRING, result STRING, status STRING"
    simple_rows = [("a", "1", "INFO"), ("b", "2", "INFO")]
    edge_case_rows = [('say "hi", \\ twice ', None, "PASS")]
    for rows in (simple_rows, edge_case_rows, []):
        export_report(spark.createDataFrame(rows, schema), str(tmp_path), "quality")
        assert load_report(spark, str(tmp_path), "quality").collect() == rows


def test_year_filter_applies_to_panels_but_not_quality_report(spark, exports):
    portfolio = PortfolioDashboard(spark, str(exports), years=[2023])
    panels = {name: panel_df.collect() for name, panel_df in portfolio.panels().items()}
    assert portfolio.available_years() == [2022, 2023]
    assert panels["headline_figures"] == [
        (2023, -20, "Anti-Inflammatory", "2023 Q1", 100)
    ]
    assert panels["yoy_table"] == [("2023", 3200, 4000, "📉 -20.0%")]
    assert panels["worst_months"] == [(1, "2023", "Mar", "₹1,100.00", "📉 -72.5%")]
    assert [row["Quarter"] for row in panels["worst_quarters"]] == [
        "2023 Q1",
        "2023 Q2",
    ]
    assert sorted(panels["quarter_year_pivot"]) == [("Q1", 1100), ("Q2", 2100)]
    assert sorted(panels["day_types"]) == [
        ("Weekday", 1100, 1100, 1100),
        ("Weekend", 1050, 1100, 1100),
    ]
    assert ("total_records", "5", "INFO", "blue") in panels["quality_checks"]
    assert panels["check_tally"] == [(4, 0, 0)]


def test_empty_year_filter_returns_empty_panels(spark, exports):
    panels = PortfolioDashboard(spark, str(exports), years=[]).panels()
    assert panels["headline_figures"].collect() == [(None,) * 5]
    assert panels["quarter_year_pivot"].isEmpty() and panels["yoy_table"].isEmpty()


def test_cached_dashboard_serves_multiple_selections_and_unpersists_on_exit(
    spark, exports
):
    with PortfolioDashboard(spark, str(exports)).cached() as portfolio:
        for year in (2022, 2023):
            assert (
                portfolio.showing([year]).headline_figures().first().peak_year == year
            )
        assert portfolio.report("yoy_growth").count() == 2
        assert portfolio.report("yoy_growth").storageLevel.useMemory
    assert not portfolio.report("yoy_growth").storageLevel.useMemory


def test_logs_missing_reports_and_accepts_nonstandard_headers(spark, tmp_path, caplog):
    for name, content in {
        "yoy_growth": " Annual_Sales ,YEAR,prev_year,yoy_growth_pct\n5.5,2020,,\n",
        "quality": "Check, Final Status \na,PASS\nb,WARN\nc,WARN\n",
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "by hand.csv").write_text(content)
    portfolio = PortfolioDashboard(spark, str(tmp_path))
    assert "Report revenue is missing" in caplog.text
    assert portfolio.headline_figures().collect() == [(2020, None, None, None, None)]
    assert portfolio.check_tally().collect() == [(1, 0, 2)]


def test_missing_or_empty_report_file_returns_empty_panels(
    spark, exports, tmp_path, caplog
):
    shutil.copytree(exports / "yoy_growth", tmp_path / "yoy_growth")
    for name, filename in {"revenue": "_SUCCESS", "mom": "part-0.csv"}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / filename).touch()
    rows = PortfolioDashboard(spark, str(tmp_path)).every_selection().collect()
    assert (
        "Report revenue is missing" in caplog.text
        and "Report mom is missing" in caplog.text
    )
    assert {row.panel for row in rows if row.value != 0} == {"annual", "growth"}


def test_all_selections_are_served_from_cache(spark, exports, tmp_path):
    shutil.copytree(exports, tmp_path / "exports")
    with PortfolioDashboard(spark, str(tmp_path / "exports")).cached() as portfolio:
        for csv_path in tmp_path.rglob("*.csv"):
            csv_path.write_text("overwritten by the test")
        rows = portfolio.every_selection().collect()
    panel_values = {row[:3]: row[3:] for row in rows}
    assert {row.selection for row in rows} == {"all", "2022", "2023"} and len(
        panel_values
    ) == len(rows)
    assert panel_values["all", "therapy", "Anti-Inflammatory"] == (6000, None)
    assert panel_values["2023", "therapy", "Anti-Inflammatory"] == (2000, None)
    assert panel_values["2022", "growth", "2022"] == (None, None)
    assert panel_values["2023", "growth", "2023"] == (-20, None)
    assert panel_values["all", "day_type", "Weekday"] == (1550, None)
    assert panel_values["all", "worst_quarters", "2022 Q4"] == (0, 3)
    assert panel_values["2022", "worst_quarters", "2022 Q4"] == (0, 1)
    assert panel_values["2023", "worst_months", "2023 Mar"] == (-72.5, 1)
    assert [
        panel_values["2022", "quality", status][0]
        for status in ("PASS", "FAIL", "WARN")
    ] == [4, 0, 0]


def test_quality_report_without_status_column_is_unchanged(spark):
    report_df = spark.sql("SELECT 'a' AS check_name")
    assert dashboard.coloured_checks(report_df).columns == ["check_name"]
    assert dashboard.check_tally(report_df).collect() == [(0, 0, 0)]
    assert dashboard.with_titles(report_df, ["One", "Too many"]).columns == [
        "check_name"
    ]


def test_executive_summary_renders_expected_text(spark, tmp_path):
    days = date_range(date(2022, 1, 1), 375)
    rows = [make_sale(day, 20 if day.month > 9 else 10, n02ba=5) for day in days]
    rows += [make_sale(date(2022, 1, 1), None, chain_id=None, outlet_id=2)]
    summary_df = executive_summary_text(spark, write_tables(tmp_path, daily_sales=rows))
    assert {row.chain_id: row.summary for row in summary_df.collect()} == {
        1: "The largest therapy area is Anti-Inflammatory with 71.4% of revenue, which is a "
        "concentration risk. Crisis year: 2023 (-97.7%, on 97.3% fewer reported days). "
        "Q1 was the strongest quarter in 1 of 2 years. "
        "The worst month was Jan 2023 (-80.6%, on 67.7% fewer reported days).",
        None: "No revenue was reported. No year fell by 10% or more. No month declined.",
    }


def test_executive_summary_metrics_match_reports(spark, messy_dir):
    lag_sql = "lag(cents) OVER series"
    growth_sql = f"round(1000 * (cents - {lag_sql}) / nullif({lag_sql}, 0)) / 10"
    expected = select(
        messy_dir,
        f"""WITH years AS (
                SELECT chain_id, year, {growth_sql} AS pct
                FROM (SELECT chain_id, year, round(sum(total) / 10) AS cents
                      FROM sales WHERE year IS NOT NULL GROUP BY ALL)
                WINDOW series AS (PARTITION BY chain_id ORDER BY year)
            ), months AS (
                SELECT chain_id, {growth_sql} AS month_pct
                FROM (SELECT chain_id, year, month, round(sum(total) / 10) AS cents
                      FROM sales WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL)
                WINDOW series AS (PARTITION BY chain_id ORDER BY year, month)
            )
            SELECT chain_id, coalesce(list(year ORDER BY year) FILTER (pct <= -10), []),
                   min(month_pct) FILTER (month_pct < 0)
            FROM (FROM years UNION ALL BY NAME FROM months) GROUP BY chain_id""",
    )
    summary_df = executive_summary_text(spark, messy_dir)
    metrics_df = summary_df.select("chain_id", "crisis_years", "worst_month_pct")
    assert_same_rows(metrics_df.collect(), expected)
