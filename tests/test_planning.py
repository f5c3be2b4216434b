"""Test planned events, cost projection and budget tracking against hand-calculated values."""

import pytest
from pyspark.errors import PySparkException

from spendloom.operators import budget
from spendloom.operators.events import planned_event_impact, with_event_multiplier
from spendloom.operators.spending_plan import project_costs
from spendloom.plans.projection import PROJECTION_DIR, write_projection
from spendloom.schema import INPUT_SCHEMAS
from spendloom.sources.inputs import read_plan
from spendloom.sources.csv_export import CsvExport
from tests.builders import (
    NEUTRAL_FACTORS,
    charge,
    make_costs_df,
    day,
    make_df,
    write_tables,
)
from tests.comparison import assert_rows


def event(start, end, multiplier, team=None, category=None) -> tuple:
    return (int(multiplier * 100), day(start), day(end), team, category, multiplier)


def make_events_df(spark, rows):
    return make_df(spark, rows, INPUT_SCHEMAS["planned_events"])


def make_plan(spark, folder, **tables):
    defaults = {
        "base_rates": [("atlas", "Compute", 3000.0)],
        "team_growth": [("atlas", 0.0)],
    }
    return read_plan(spark, write_tables(folder, **NEUTRAL_FACTORS | defaults | tables))


def test_applies_highest_matching_event_multiplier(spark, any_size):
    events = [
        event(10, 12, 1.8),
        event(11, 11, 2.5, "atlas", "Compute"),
        event(11, 11, 2.5, "atlas", "Compute"),
        event(12, 13, 3.0, category="Storage"),
        event(20, 20, 0.5),
        event(31, 30, 9.0),
        event(40, "9999-12-31", 1.2, "atlas"),
    ]
    expected = {
        charge(date=9): 1.0,
        charge(date=10): 1.8,
        charge(date=11): 2.5,
        charge(date=11, team=None): 1.8,
        charge(date=11, category=None): 1.8,
        charge(date=13, team=None, category="Storage"): 3.0,
        charge(date=13): 1.0,
        charge(date=20): 1.0,
        charge(date=30): 1.0,
        charge(date=None): 1.0,
        charge(date="9000-01-01", category=None): 1.2,
        charge(date=40, team="Atlas"): 1.0,
    }
    result = with_event_multiplier(
        make_costs_df(spark, expected), make_events_df(spark, events)
    )
    assert_rows(result, [(*row, multiplier) for row, multiplier in expected.items()])


def test_event_impact_uses_four_week_lookback_and_matches_untagged_charges_only_by_wildcard(
    spark,
):
    rows = [
        charge(999.0, 1),
        charge(10.0, 2),
        charge(20.0, 29, None),
        charge(60.0, 30),
        charge(999.0, 32),
    ]
    events = [
        event(30, 31, 2.0),
        event(30, 31, 3.0, "atlas"),
        event(30, 3, 4.0),
        event(30, 31, 5.0, "other"),
    ]
    assert_rows(
        planned_event_impact(
            make_costs_df(spark, rows), make_events_df(spark, events)
        ).drop("event_id"),
        [
            (2, 1, 60, 2, 30, 4.0),
            (3, 1, 60, 1, 10, 6.0),
            (4, 0, 0, 2, 30, None),
            (5, 0, 0, 0, 0, None),
        ],
    )


def test_projection_applies_growth_month_weekday_and_event_factors(spark, tmp_path):
    plan = make_plan(
        spark,
        tmp_path,
        base_rates=[("atlas", "Compute", 8000.0), ("atlas", "Queue", 0.0)],
        team_growth=[("atlas", 0.08)],
        month_factors=[(month, 0.9) for month in range(1, 13)],
        weekday_factors=[
            (weekday, 0.95 if weekday == 4 else 1.0) for weekday in range(7)
        ],
        planned_events=[event(87, 90, 3.5, "atlas")],
    )
    projected = {
        (row.resource_category, row.date): row.expected_cost
        for row in project_costs(plan).collect()
    }
    assert len(projected) == 730 and max(projected)[1] == day("2024-12-30")
    assert (
        projected["Compute", day(0)],
        projected["Compute", day(88)],
        projected["Queue", day(88)],
    ) == (240, 812.95, 10)
    assert_rows(
        project_costs(plan, day(88), days=1, min_cost=0).select("expected_cost"),
        [(812.95,), (0,)],
    )


@pytest.mark.parametrize(
    ("gap", "message"),
    [
        ({"team_growth": [("other", 0.1)]}, "no growth rate for team atlas"),
        (
            {"month_factors": NEUTRAL_FACTORS["month_factors"][1:]},
            "one factor for month 1",
        ),
        (
            {"weekday_factors": [*NEUTRAL_FACTORS["weekday_factors"], (6, 0.5)]},
            "one factor for weekday 6",
        ),
    ],
)
def test_invalid_plan_raises_and_preserves_previous_projection(
    spark, tmp_path, gap, message
):
    output_dir = tmp_path / "projection"
    previous_rows = write_projection(
        make_plan(spark, tmp_path / "whole"), output_dir, days=3
    ).collect()
    with pytest.raises((ValueError, PySparkException), match=message):
        write_projection(make_plan(spark, tmp_path / "incomplete", **gap), output_dir)
    assert len(previous_rows) == 3
    assert_rows(CsvExport(spark, output_dir, PROJECTION_DIR).read(), previous_rows)


def test_budget_threshold_is_reached_at_exact_amount_and_not_reset_by_credit(
    spark, tmp_path
):
    rows = [
        charge(18_249.99, 3),
        charge(0.01, 5, category="unplanned"),
        charge(-18_000.0, 6),
        charge(1e6, 365),
    ]
    result = budget.compute_budget_burn_dates(
        make_costs_df(spark, rows), make_plan(spark, tmp_path), thresholds=[50, 100]
    )
    assert_rows(
        result,
        [
            ("atlas", 50, 36_500, day(182), day(5), 177),
            ("atlas", 100, 36_500, day(364), None, None),
        ],
    )


@pytest.mark.parametrize(
    ("as_of", "forecast"), [("2024-02-10", 310.0), ("2024-02-29", 100.0)]
)
def test_month_end_forecast_includes_upcoming_events(spark, tmp_path, as_of, forecast):
    plan = make_plan(
        spark, tmp_path, planned_events=[event("2024-02-29", "2024-03-05", 3.0)]
    )
    costs = make_costs_df(spark, [charge(100.0, as_of), charge(7.0, 0)])
    result = budget.month_end_forecast(costs, plan.factors, plan.events)
    assert_rows(result, [("atlas", "Compute", day(as_of), 100.0, forecast)])


def test_distinguishes_misspelt_teams_from_unplanned_teams(spark):
    rates = make_df(
        spark,
        [("café", "Compute", 1.0), ("CAFÉ", "Compute", 1.0)],
        INPUT_SCHEMAS["base_rates"],
    )
    rows = [charge(team=team) for team in ("café", " Cafe\u0301 ", "cafe", None)]
    assert_rows(
        budget.find_unplanned_spend(make_costs_df(spark, rows), rates).select(
            "team", "reason", "suggested_team"
        ),
        [
            (" Cafe\u0301 ", "misspelt", "CAFÉ"),
            ("cafe", "unplanned", None),
            (None, "untagged", None),
        ],
    )
