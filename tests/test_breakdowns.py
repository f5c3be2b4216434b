"""Tests for subtotals, rankings and period comparisons, using hand-calculated expected values."""

from spendloom.operators import breakdowns
from tests.builders import charge, make_costs_df, day
from tests.comparison import assert_rows

JANUARY, FEBRUARY, MARCH, APRIL = (f"2024-{month:02}-15" for month in range(1, 5))


def test_rollup_counts_distinct_resources_across_months_and_separates_totals_from_null_keys(
    spark,
):
    rows = [
        charge(1.0, JANUARY),
        charge(2.0, FEBRUARY),
        charge(4.0, JANUARY, None),
        charge(None, None, name=None),
    ]
    rollup_df = breakdowns.compute_spend_rollup(make_costs_df(spark, rows)).filter(
        "level IN (5, 7)"
    )
    assert_rows(
        rollup_df.drop("year_month", "resource_category"),
        [(5, "atlas", 3, 3, 1), (5, None, 4, 1, 1), (7, None, 7, 4, 2)],
    )


def test_year_over_year_compares_with_same_quarter_of_previous_year(spark):
    rows = [
        charge(10.0, "2021-02-01"),
        charge(40.0, "2023-03-31"),
        charge(50.0, JANUARY, quarter="Q4"),
    ]
    assert_rows(
        breakdowns.compute_year_over_year_spend(make_costs_df(spark, rows)).select(
            "year", "quarter", "yoy_pct_change"
        ),
        [(2021, "Q1", None), (2023, "Q1", None), (2024, "Q1", 25.0)],
    )


def test_rolling_totals_use_seven_and_thirty_day_windows(spark):
    rows = [charge(5.0, 0), charge(None, 6), charge(1.0, 30)]
    spend_by_date = {
        row.date: row[3:]
        for row in breakdowns.rolling_spend(make_costs_df(spark, rows)).collect()
    }
    assert len(spend_by_date) == 31
    assert [spend_by_date[day(date)] for date in (6, 7, 29, 30)] == [
        (True, 0, 5, 5),
        (False, 0, 0, 5),
        (False, 0, 0, 5),
        (True, 1, 1, 1),
    ]


def test_change_drivers_include_new_and_discontinued_spend_but_skip_first_month(spark):
    rows = [
        charge(10.0, JANUARY, "b"),
        charge(10.0, JANUARY, None),
        charge(7.0, APRIL, "b"),
    ]
    drivers_df = breakdowns.spend_change_drivers(make_costs_df(spark, rows))
    assert_rows(
        drivers_df.select("year_month", "direction", "place", "team", "cost_change"),
        [
            ("2024-02", "down", 1, "b", -10),
            ("2024-02", "down", 2, None, -10),
            ("2024-04", "up", 1, "b", 7),
        ],
    )


def test_spend_bridge_reconciles_consecutive_months(spark):
    february_costs = {"retired": 1.0, "grown": 20.0, "shrunk": 300.0, "was free": 0.0}
    march_costs = {"new": 4000.0, "grown": 25.0, "shrunk": 100.0, "was free": 0.5}
    rows = [charge(cost, FEBRUARY, name=name) for name, cost in february_costs.items()]
    rows += [charge(cost, MARCH, name=name) for name, cost in march_costs.items()]
    assert_rows(
        breakdowns.compute_team_spend_bridge(make_costs_df(spark, rows)).drop("team"),
        [
            ("2024-02", 0, 321, 0, 0, 0, 321),
            ("2024-03", 321, 4000, 1, 5.5, 200, 4125.5),
        ],
    )


def test_resources_with_equal_spend_are_ranked_by_name_across_partitions(
    spark, as_if_huge
):
    names = [*(f"vm-{i:03}" for i in range(199)), None]
    rows = [charge(75.0, name=name) for name in names] + [
        charge(0.0, name="free"),
        charge(-9.0, name="credit"),
    ]
    ranking_df = breakdowns.compute_spend_concentration(
        make_costs_df(spark, rows)
    ).select("resource_name", "place", "cumulative_pct")
    assert_rows(
        ranking_df, [(name, rank, rank / 2) for rank, name in enumerate(names, start=1)]
    )
