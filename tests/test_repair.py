"""Tests for cost table repair. The misspelt names and corrupted values are synthetic."""

from spendloom.operators.repair import repair_costs
from spendloom.schema import COST_COLUMNS, INPUT_SCHEMAS
from tests.builders import charge, make_costs_df, make_df
from tests.comparison import assert_rows
from tests.shuffles import count_shuffled_rows


def run_repair(spark, rows, planned_teams=("atlas",)):
    rates = make_df(
        spark,
        [(team, "Compute", 1.0) for team in planned_teams],
        INPUT_SCHEMAS["base_rates"],
    )
    return repair_costs(make_costs_df(spark, rows), rates)


def test_corrects_team_spelling_only_if_exactly_one_planned_team_matches(spark):
    rows = [
        charge(date=date, team=team)
        for date, team in enumerate((" CAFÉ ", "café", "Ops", "ops", "rogue"))
    ]
    assert_rows(
        run_repair(spark, rows, ["café", "ops", "OPS"]).select("team", "repairs"),
        [("café", "spelling"), ("café", ""), ("Ops", ""), ("ops", ""), ("rogue", "")],
    )


def test_assigns_untagged_charge_to_sole_resource_owner(spark, any_size):
    rows = [charge(team=team, name="own") for team in ("atlas", "ATLAS")]
    rows += [charge(team=team, name="shared") for team in ("atlas", "rogue")] + [
        charge(name=None)
    ]
    rows += [
        charge(9.0, team=None, name=name) for name in ("own", "shared", "orphan", None)
    ]
    assert_rows(
        run_repair(spark, rows)
        .filter("cost = 9")
        .select("resource_name", "team", "repairs"),
        [
            ("own", "atlas", "owner"),
            ("shared", None, ""),
            ("orphan", None, ""),
            (None, None, ""),
        ],
    )


def test_deduplicates_and_repairs_values_unless_date_is_null(spark):
    corrupted = charge(utilization=101, quarter="q1")
    undated = charge(date=None, month=13)
    all_null = (None,) * len(COST_COLUMNS)
    assert_rows(
        run_repair(spark, [corrupted] * 3 + [undated] * 2 + [all_null]),
        [
            (*charge(utilization=None), 3, "repeat,utilization,calendar"),
            *[(*undated, 1, "")] * 2,
            (*all_null, 1, ""),
        ],
    )


def test_deduplicates_after_repair_and_merges_repair_labels(spark):
    rows = [
        charge(),
        charge(team="ATLAS"),
        charge(team=None),
        charge(month=13),
        charge(2.0),
    ]
    assert_rows(
        run_repair(spark, rows),
        [(*charge(), 4, "repeat,spelling,owner,calendar"), (*charge(2.0), 1, "")],
    )


def test_shuffles_only_candidate_duplicates(spark):
    unique_rows = [charge(float(cost), team="ATLAS") for cost in range(2, 1000)]
    result = run_repair(
        spark,
        [
            *unique_rows,
            charge(utilization=-1),
            charge(utilization=101),
            charge(team="rogue"),
        ],
    )
    expected = [(*charge(float(cost)), 1, "spelling") for cost in range(2, 1000)]
    expected += [
        (*charge(utilization=None), 2, "repeat,utilization"),
        (*charge(team="rogue"), 1, ""),
    ]
    assert_rows(result, expected)
    assert count_shuffled_rows(result) < 10
