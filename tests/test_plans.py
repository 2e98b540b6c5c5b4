"""Test the physical plan properties that let queries scale to large tables."""

import re

import pytest

from tillsight.jobs import JOBS
from tillsight.operators.skew import HOT_KEY_ROWS_SETTING

# Queries that compare rows with a group aggregate or parse text.
COMPARISON_QUERIES = [
    "underperformance",
    "revenue_share",
    "dashboard_kpis",
    "outlet_league_table",
    "chain_peer_shortfall",
    "like_for_like_yoy",
    "csv_files_parsed",
    "file_event_reconciliation",
]


@pytest.fixture
def executed_plan(spark, sample_dir, capsys):
    """Return a function that runs a query and returns its final adaptive (AQE) plan."""

    def explain(name):
        result = JOBS[name](spark, sample_dir)
        result.toArrow()
        result.explain()
        return re.sub(r"(?ms)^(.- )== Initial Plan ==.*", "", capsys.readouterr().out)

    return explain


@pytest.fixture(autouse=True)
def unabridged(configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})


def get_scanned_columns(plan):
    """Return the columns read by each daily_sales scan in the plan."""
    schemas = re.findall(r"FileScan .*daily_sales.* ReadSchema: struct<(.*)>", plan)
    return [re.findall(r"(\w+):", schema) for schema in schemas]


@pytest.mark.parametrize("name", COMPARISON_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(executed_plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", executed_plan(name)
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(executed_plan):
    assert get_scanned_columns(executed_plan("available_years")) == [
        ["outlet_id", "sale_year"]
    ]
    assert "LessThanOrEqual(sale_month,12)" in executed_plan("mom_report")


def test_streak_analysis_shuffles_once_unless_outlet_is_hot_key(
    executed_plan, configure
):
    plan = executed_plan("underperforming_spells")
    assert plan.count("Exchange hashpartitioning") == 1 and "Union" not in plan
    configure({HOT_KEY_ROWS_SETTING: 1800})
    assert "partial_max(struct(loaded_at" in executed_plan("underperforming_spells")


def test_baselines_are_broadcast_only_below_size_threshold(executed_plan, configure):
    assert "SortMergeJoin" not in executed_plan("underperformance_alerts")
    configure({"spark.sql.autoBroadcastJoinThreshold": 100})
    assert "SortMergeJoin" in executed_plan("underperformance_alerts")
