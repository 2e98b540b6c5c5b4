"""Test models against brute-force references or by their accuracy on holdout data."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import date_range, make_sales_csv, history, make_sale, write_tables
from tests.comparing import assert_same_rows, select
from tillsight.models.forecast import backtest, forecast_sales
from tillsight.models.risk import next_week_risk, underperformance_risk
from tillsight.operators.skew import HOT_KEY_ROWS_SETTING
from tillsight.operators.versions import filter_valid_dates
from tillsight.plans import estimates
from tillsight.plans.inputs import read_raw_rows

MODELS = [
    estimates.robust_baseline,
    estimates.seasonal_index_fit,
    estimates.outlet_mix_segments,
    estimates.monthly_demand_forecast,
    estimates.demand_outlook,
    estimates.underperformance_risk_model,
    estimates.week_ahead_risk,
]


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def triple_amount_from(df, start_date):
    """Return rows with valid dates, tripling n02be on and after start_date."""
    tripled = F.when(F.col("day") >= start_date, F.col("n02be") * 3).otherwise(
        F.col("n02be")
    )
    return filter_valid_dates(df).withColumn("n02be", tripled).drop("day")


def filter_before_date(df, cutoff_date):
    return filter_valid_dates(df).where(F.col("day") < cutoff_date).drop("day")


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_empty_result(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def brute_force_trim(data_dir):
    query = (
        "SELECT outlet_id, list(total) FROM sales WHERE total IS NOT NULL GROUP BY ALL"
    )
    for outlet, totals in select(data_dir, query):
        passes = [totals]
        while len(passes) < 2 or passes[-1] != passes[-2]:
            mean = Fraction(sum(passes[-1]), len(passes[-1]))
            squares = [(total - mean) ** 2 for total in passes[-1]]
            limit = 9 * sum(squares) / len(squares)
            passes.append(
                [total for total, square in zip(passes[-1], squares) if square <= limit]
            )
        plain_mean = sum(totals) / len(totals) / 1000
        robust_mean = float(mean) / 1000
        yield outlet, len(totals), len(passes[-1]), len(
            passes
        ) - 2, plain_mean, robust_mean, 0.8 * robust_mean


def test_robust_baseline_matches_brute_force(spark, data_dir):
    result = estimates.robust_baseline(spark, data_dir).collect()
    assert_same_rows(result, list(brute_force_trim(data_dir)))


def test_robust_baseline_with_hot_keys_matches_brute_force(
    spark, messy_dir, as_on_a_cluster
):
    result = estimates.robust_baseline(spark, messy_dir).collect()
    assert_same_rows(result, list(brute_force_trim(messy_dir)))


@pytest.mark.parametrize("hot_key_rows", [2, 1000])
def test_robust_baseline_keeps_total_at_exactly_three_sigma(
    spark, tmp_path, configure, hot_key_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    rows = history(9, "0.1") + history(1, "0.7")
    rows += history(10, "0.1", outlet_id=2) + history(1, "0.7", outlet_id=2)
    result = estimates.robust_baseline(spark, write_tables(tmp_path, daily_sales=rows))
    assert sorted(row[:4] for row in result.collect()) == [
        (1, 10, 10, 0),
        (2, 11, 10, 1),
    ]


@pytest.mark.parametrize("hot_key_rows", [2, 1000])
def test_robust_baseline_preserves_csv_precision(
    spark, tmp_path, configure, hot_key_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    outlier = make_sales_csv(1, "900000000000.5", date(2024, 1, 1)).splitlines()[1]
    (tmp_path / "1.csv").write_text(make_sales_csv(20, "0.000000123") + outlier)
    (row,) = estimates.robust_baseline(spark, str(tmp_path)).collect()
    assert (row.days, row.kept_days, row.rounds, row.robust_mean) == (
        21,
        20,
        1,
        0.000000123,
    )
    assert row.plain_mean == pytest.approx(900000000000.5 / 21)


def test_seasonal_indexes_match_iterative_proportional_fitting(spark, data_dir):
    cells = select(
        data_dir,
        """SELECT therapy, outlet_id, month, count(*), sum(amount)::DOUBLE FROM area_sales
           WHERE amount > 0 AND month BETWEEN 1 AND 12 GROUP BY ALL""",
    )
    cells = pd.DataFrame(cells, columns=["therapy", "outlet", "month", "days", "sales"])
    result = {
        row[:2]: row[2:]
        for row in estimates.seasonal_index_fit(spark, data_dir).collect()
    }
    assert result.keys() == set(zip(cells.therapy, cells.month))
    for therapy, therapy_pdf in cells.groupby("therapy"):
        days, sales = (
            therapy_pdf.pivot_table(column, "outlet", "month", fill_value=0).to_numpy()
            for column in ("days", "sales")
        )
        day_counts, index = np.array(
            [result[therapy, month] for month in range(1, 13)]
        ).T
        levels = sales.sum(axis=1) / (days @ index)
        assert list(day_counts) == list(days.sum(axis=0))
        assert index.mean() == pytest.approx(1)
        assert index == pytest.approx(sales.sum(axis=0) / (levels @ days), rel=1e-6)


def test_seasonal_indexes_are_recovered_from_sparsely_overlapping_outlets(
    spark, tmp_path
):
    true_indexes = [1, 3, 2, 8, 40, 5, 1, 2, 9, 4, 7, 2]
    rows = [
        make_sale(
            date(2023, month, 1),
            true_indexes[month - 1] * (100_000 if outlet % 2 else 1),
            outlet,
        )
        for outlet in range(1, 12)
        for month in (outlet, outlet + 1)
    ]
    rows += [
        make_sale(date(2023, 5, 1), 0, 50, r03=4),
        make_sale(date(2023, 9, 1), 0, 51, r03=9),
    ]
    result = estimates.seasonal_index_fit(
        spark, write_tables(tmp_path, daily_sales=rows)
    )
    indexes = [row.seasonal_index for row in sorted(result.collect())]
    assert indexes[:12] == pytest.approx(
        np.array(true_indexes) / np.mean(true_indexes), rel=1e-5
    )
    assert len(indexes) == 14 and sum(indexes[12:]) == pytest.approx(2)


def compute_centroids(points, labels):
    return {label: points[labels == label].mean(axis=0) for label in set(labels)}


def test_segments_converge_and_fit_no_worse_than_argmax_baseline(spark, data_dir):
    rows = estimates.outlet_mix_segments(spark, data_dir).collect()
    shares = select(
        data_dir,
        """SELECT outlet_id, sum(anti_inflammatory) / sum(total), sum(analgesics) / sum(total),
                  sum(cns_drugs) / sum(total), sum(respiratory) / sum(total)
           FROM sales WHERE total IS NOT NULL GROUP BY ALL HAVING sum(total) > 0""",
    )
    assert_same_rows([row[:5] for row in rows], shares)
    points = np.array([row[1:5] for row in rows])
    centroids = compute_centroids(points, np.array([row.segment for row in rows]))
    assert centroids.keys() == {1, 2, 3, 4}
    for point, row in zip(points, rows):
        assert row.distance == pytest.approx(
            math.dist(point, centroids[row.segment]), abs=1e-12
        )
        assert (
            row.distance
            <= min(math.dist(point, centroid) for centroid in centroids.values()) + 0.01
        )
    baseline_centroids = compute_centroids(points, points.argmax(axis=1))
    baseline_sse = sum(
        math.dist(point, baseline_centroids[point.argmax()]) ** 2 for point in points
    )
    assert sum(row.distance**2 for row in rows) <= baseline_sse + 1e-9
    assert set(estimates.outlet_mix_segments(spark, data_dir).collect()) == set(rows)


def test_outlets_with_same_mix_form_one_segment(spark, tmp_path):
    rows = [
        make_sale(date(2023, 1, 1), size, size, r03=2 * size) for size in range(1, 8)
    ]
    result = estimates.outlet_mix_segments(
        spark, write_tables(tmp_path, daily_sales=rows)
    )
    assert {(row.segment, round(row.distance, 12)) for row in result.collect()} == {
        (4, 0)
    }


def test_forecast_covers_holdout_months(spark, data_dir):
    expected = select(
        data_dir,
        """WITH days AS (
               SELECT DISTINCT outlet_id, therapy, day, amount FROM area_sales
               SEMI JOIN current_days USING (line_id) WHERE amount IS NOT NULL
           ), past AS (
               SELECT outlet_id, therapy, avg(amount) / 1000 AS naive FROM days
               WHERE year(day) < 2025 GROUP BY ALL HAVING count(*) >= 180
           )
           SELECT outlet_id, therapy, month(day), avg(amount) / 1000, naive
           FROM days JOIN past USING (outlet_id, therapy)
           WHERE day BETWEEN '2025-01-01' AND '2025-09-30' GROUP BY ALL""",
    )
    rows = estimates.monthly_demand_forecast(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 <= row.forecast < math.inf for row in rows)


def test_forecast_beats_naive_mean_without_data_leakage(spark, sample_dir):
    sales_df = read_raw_rows(spark, sample_dir)
    result = sorted(backtest(sales_df, 2025, 9).collect())
    errors = defaultdict(float)
    for row in result:
        errors["forecast"] += abs(row.forecast - row.actual)
        errors["naive"] += abs(row.naive - row.actual)
    assert errors["forecast"] <= 0.7 * errors["naive"]
    perturbed = sorted(
        backtest(triple_amount_from(sales_df, date(2025, 1, 1)), 2025, 9).collect()
    )
    assert [row.forecast for row in perturbed] == [row.forecast for row in result]


def test_forecast_from_past_data_matches_backtest(spark, data_dir):
    sales_df = read_raw_rows(spark, data_dir)
    start_date = date(2025, 1, 1)
    forecast_rows = forecast_sales(
        filter_before_date(sales_df, start_date), start_date, 2
    ).collect()
    backtested = {
        row[:3]: row.forecast for row in backtest(sales_df, 2025, 2).collect()
    }
    predicted = {
        (row.outlet_id, row.therapy, row.month): row.forecast for row in forecast_rows
    }
    common_keys = backtested.keys() & predicted.keys()
    assert len(predicted) == len(forecast_rows) and len(common_keys) > 0.9 * len(
        backtested
    )
    assert all(predicted[key] == pytest.approx(backtested[key]) for key in common_keys)
    assert all(
        row.monthly_demand == row.forecast * {1: 31, 2: 28}[row.month]
        for row in forecast_rows
    )


def test_predictions_follow_latest_date_and_cover_new_but_not_closed_outlets(
    spark, tmp_path
):
    rows = history(365) + history(200, outlet_id=2)
    rows += history(60, 4, first=date(2023, 11, 2), outlet_id=3)
    future_dated_row = make_sale(
        date(2032, 1, 1), outlet_id=2, loaded_at=datetime(2023, 1, 1)
    )
    late_row = make_sale(date(2023, 8, 1), outlet_id=2, loaded_at=datetime(2024, 9, 1))
    data_dir = write_tables(tmp_path, daily_sales=[*rows, future_dated_row, late_row])
    forecasts = (
        estimates.demand_outlook(spark, data_dir, months=13)
        .where("forecast > 0")
        .collect()
    )
    assert {(row.outlet_id, round(row.forecast, 9)) for row in forecasts} == {
        (1, 10),
        (3, 4),
    }
    periods = [row[2:4] for row in forecasts]
    assert (len(periods), min(periods), max(periods)) == (26, (2024, 1), (2025, 1))

    risks = estimates.week_ahead_risk(spark, data_dir).collect()
    days = date_range(date(2024, 1, 1), 7)
    assert sorted(row[:2] for row in risks) == [
        (outlet, day) for outlet in (1, 3) for day in days
    ]
    # None of the 566 days in the long histories underperformed, so Laplace smoothing gives 1 / 568.
    assert {(row.outlet_id, row.risk) for row in risks if row.pooled} == {(3, 1 / 568)}


def test_risk_covers_holdout_days(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT outlet_id, day, 5 * total * days < 4 * sold FROM current_days
           JOIN (SELECT outlet_id, sum(total) AS sold, count(total) AS days FROM current_days
                 WHERE year(day) < 2025 GROUP BY ALL) USING (outlet_id)
           WHERE year(day) >= 2025 AND total IS NOT NULL AND days >= 100""",
    )
    rows = estimates.underperformance_risk_model(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.risk <= 1 for row in rows)


def test_risk_meets_auc_threshold_with_totals_lagged_one_week(spark, sample_dir):
    sales_df = read_raw_rows(spark, sample_dir)
    start_date = date(2025, 1, 1)
    change_date = date(2025, 5, 1)
    result = pd.DataFrame(sorted(underperformance_risk(sales_df, start_date).collect()))
    result.columns = ["outlet", "day", "bad", "risk"]
    n_pos = result.bad.sum()
    n_neg = (~result.bad).sum()
    auc = (result.risk.rank()[result.bad].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.74

    perturbed = sorted(
        underperformance_risk(
            triple_amount_from(sales_df, change_date), start_date
        ).collect()
    )
    risk_changed = result.risk != [row.risk for row in perturbed]
    assert result.day[risk_changed].min() == change_date + timedelta(days=7)


def test_next_week_risk_from_past_data_matches_backtest(spark, data_dir):
    sales_df = read_raw_rows(spark, data_dir)
    start_date = date(2025, 1, 1)
    risk_rows = next_week_risk(
        filter_before_date(sales_df, start_date), start_date
    ).collect()
    backtested = (
        underperformance_risk(sales_df, start_date)
        .where("day < '2025-01-08'")
        .collect()
    )
    predicted = {row[:2]: row.risk for row in risk_rows}
    matched_rows = [row for row in backtested if row[:2] in predicted]
    assert len(predicted) == len(risk_rows) and len(matched_rows) > 0.9 * len(
        backtested
    )
    assert all(predicted[row[:2]] == pytest.approx(row.risk) for row in matched_rows)
