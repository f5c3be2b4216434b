"""Test edge cases of views and summaries against hand-calculated values."""

import pytest

from spendloom.functions.utilization import EfficiencyRules
from spendloom.operators import summaries, views
from spendloom.operators.baselines import AlertThresholds
from tests.builders import charge, make_costs_df, day
from tests.comparison import assert_rows

SCORE_COLUMNS = ("team", "baseline_mean", "anomaly_threshold", "z_score", "severity")


def make_series_df(spark, costs_by_team: dict):
    return make_costs_df(
        spark,
        [
            charge(cost, team=team)
            for team, amounts in costs_by_team.items()
            for cost in amounts
        ],
    )


def test_running_total_skips_gaps_and_nulls_and_sorts_null_dates_last(spark):
    dated_costs = [
        (None, "2024-03-30"),
        (10.0, "2024-03-31"),
        (20.0, "2024-03-31"),
        (5.0, "2024-04-02"),
        (0.1, None),
    ]
    summary_df = views.daily_cost_summary(
        make_costs_df(spark, [charge(*row) for row in dated_costs])
    )
    assert_rows(
        summary_df.select("total_cost", "running_total_cost"),
        [(None, None), (30, 30), (5, 35), (0.1, 35.1)],
    )


def test_monthly_change_uses_previous_month_with_data(spark):
    dated_costs = [
        (100.0, "2024-01-09"),
        (150.0, "2024-03-09"),
        (0.0, "2024-04-09"),
        (50.0, "2024-05-09"),
    ]
    trend_df = views.monthly_cost_trend(
        make_costs_df(spark, [charge(*row) for row in dated_costs])
    )
    assert_rows(
        trend_df.select("year_month", "prev_month_cost", "mom_pct_change"),
        [
            ("2024-01", None, None),
            ("2024-03", 100, 50),
            ("2024-04", 150, -100),
            ("2024-05", 0, None),
        ],
    )


def test_cost_shares_aggregate_across_years_and_are_null_for_zero_total_quarter(spark):
    rows = [
        charge(10.0, "2023-02-01", "a"),
        charge(20.0, "2024-02-01", "a"),
        charge(70.0, "2024-02-01", "b"),
    ]
    rows += [
        charge(5.0, "2024-05-01", "a"),
        charge(-5.0, "2024-05-01", "b"),
        charge(1.0, None, None),
    ]
    assert_rows(
        views.team_cost_share(make_costs_df(spark, rows)).select(
            "team", "quarter", "pct_of_quarter_spend"
        ),
        [
            ("a", "Q1", 30),
            ("b", "Q1", 70),
            ("a", "Q2", None),
            ("b", "Q2", None),
            (None, None, 100),
        ],
    )


def test_anomalies_require_enough_history_nonzero_variance_and_non_null_team(spark):
    costs_by_team = {
        "critical": [100.0] * 11 + [1000.0],
        "warning": [100.0] * 5 + [1000.0],
        "too short": [100.0] * 4 + [1000.0],
        "low side": [1000.0] * 30 + [1.0],
        "constant": [0.1] * 30,
        "single": [5.0],
        None: [100.0] * 11 + [1000.0],
    }
    assert_rows(
        views.cost_anomalies(make_series_df(spark, costs_by_team)).select(
            *SCORE_COLUMNS
        ),
        [
            ("critical", 175.0, 694.62, 3.18, "CRITICAL"),
            ("warning", 250.0, 984.85, 2.04, "WARNING"),
        ],
    )


def test_anomaly_thresholds_are_exclusive(spark):
    def make_symmetric_costs(step: int, center_count: int) -> list[float]:
        return [
            cents / 100 for cents in (1037 - step, *[1037] * center_count, 1037 + step)
        ]

    costs_by_team = {
        f"two {step}": make_symmetric_costs(step, 7) for step in range(1, 300)
    }
    costs_by_team |= {
        f"three {step}": make_symmetric_costs(step, 17) for step in range(1, 300)
    }
    anomalies_df = views.cost_anomalies(make_series_df(spark, costs_by_team))
    assert_rows(
        anomalies_df.groupBy("z_score", "severity").count(), [(3.0, "WARNING", 299)]
    )


def test_z_score_rounds_half_up(spark):
    costs_by_team = {
        f"spike {spike}": [9.99] * 1599 + [spike / 100] for spike in range(1000, 1030)
    }
    assert_rows(
        views.cost_anomalies(make_series_df(spark, costs_by_team))
        .groupBy("z_score")
        .count(),
        [(39.98, 30)],
    )


def test_alert_thresholds_are_configurable(spark):
    anomalies_df = views.cost_anomalies(
        make_series_df(spark, {"a": [1.0, 1.0, 1.0, 5.0]}), AlertThresholds(0.5, 1.25)
    )
    assert_rows(anomalies_df.select(*SCORE_COLUMNS), [("a", 2.0, 3.0, 1.5, "CRITICAL")])


@pytest.mark.parametrize(
    ("utilization", "cost", "label"),
    [
        (39, 300.01, "Overprovisioned"),
        (81, 500.01, "Optimized-HighLoad"),
        (81, 500.0, "Efficient"),
        (40, 301.0, "Normal"),
        (39, 300.0, "Normal"),
        (80, 501.0, "Normal"),
        (None, 900.0, "Normal"),
        (90, None, "Normal"),
    ],
)
def test_efficiency_labels_at_threshold_boundaries(spark, utilization, cost, label):
    efficiency_df = views.utilization_efficiency(
        make_costs_df(spark, [charge(cost, utilization=utilization)] * 3)
    )
    assert efficiency_df.first().efficiency_label == label


def test_efficiency_thresholds_are_configurable(spark):
    rules = EfficiencyRules(low_utilization=60, waste_cost=0.5)
    assert (
        views.utilization_efficiency(make_costs_df(spark, [charge()]), rules).first()[
            -1
        ]
        == "Overprovisioned"
    )


def test_null_cost_rows_are_counted_but_not_averaged(spark):
    rows = [charge(10.0), charge(None), charge(0.01, 5), charge(0.02, 6)]
    comparison_df = views.weekend_vs_weekday(make_costs_df(spark, rows))
    assert_rows(
        comparison_df.drop("team", "resource_category"),
        [(False, 10.0, 10.0, 2), (True, 0.02, 0.03, 2)],
    )


def test_top_expensive_days_breaks_ties_by_date(spark):
    top_days_df = views.top_expensive_days(
        make_costs_df(spark, [charge(5.0, date) for date in (None, *range(11, -1, -1))])
    )
    assert_rows(top_days_df, [(day(date), 5.0, 1) for date in range(10)], ordered=True)


def test_team_profile_rounds_half_to_even_and_excludes_null_teams(spark):
    profile_df = summaries.profile_team_costs(
        make_series_df(spark, {"a": [0.12, 0.13], "b": [None], None: [9.0]})
    )
    assert_rows(
        profile_df, [("a", 0.12, 0.12, 0.13, 0.25), ("b", None, None, None, 0.0)]
    )


def test_calendar_columns_are_replaced(spark):
    dates = ["2024-01-05", "2024-01-06", "2024-04-01", None]
    costs_df = make_costs_df(
        spark,
        [charge(date=date, is_weekend=True, month=13, quarter="q9") for date in dates],
    )
    assert_rows(
        summaries.with_calendar_columns(costs_df), [charge(date=date) for date in dates]
    )
