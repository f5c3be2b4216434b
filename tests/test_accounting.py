"""Tests for chargeback and post-close adjustments, using hand-calculated expected values."""

from spendloom.operators import accounting
from tests.builders import charge, make_costs_df, update, make_updates_df
from tests.comparison import assert_rows


def run_chargeback(spark, rows):
    return accounting.compute_team_chargeback(make_costs_df(spark, rows)).drop(
        "year_month", "resource_category"
    )


def test_allocation_rounding_preserves_total(spark):
    rows = [charge(5.0, team=team) for team in "abc"] + [
        charge(-2.0, team="credited"),
        charge(1.0, team=None),
    ]
    assert_rows(
        run_chargeback(spark, rows),
        [
            ("a", 5, 0.33, 5.33),
            ("b", 5, 0.34, 5.34),
            ("c", 5, 0.33, 5.33),
            ("credited", -2, 0, -2),
            (None, 1, -1, 0),
        ],
    )


def test_untagged_spend_is_allocated_only_within_its_month_and_category(spark):
    rows = [
        charge(7.0, team=None),
        charge(1.0, 40, "later"),
        charge(1.0, team="other", category="Queue"),
    ]
    assert_rows(
        run_chargeback(spark, rows),
        [(None, 7, 0, 7), ("later", 1, 0, 1), ("other", 1, 0, 1)],
    )


def test_credit_allocation_is_accurate_to_a_cent_and_preserves_total_across_partitions(
    spark, as_if_huge
):
    rows = [charge(float(i), team=f"team-{i}") for i in range(1, 301)] + [
        charge(-99.99, team=None)
    ]
    allocations = run_chargeback(spark, rows).filter("team IS NOT NULL").collect()
    assert sum(round(row.allocated_cost * 100) for row in allocations) == -9999
    assert all(
        abs(row.allocated_cost + 99.99 * row.direct_cost / sum(range(301))) <= 0.01
        for row in allocations
    )


def test_only_updates_after_grace_period_count_as_adjustments(spark, any_size):
    november = "2024-11-30"
    stored = [
        charge(4.0, november, name=name)
        for name in ("doubled", "doubled", "taken back", "fed twice")
    ]
    feed = [
        (71.9, 1.0, "in time"),
        (72, 2.0, "late"),
        (80, 5.0, "doubled"),
        (80, 9.0, "taken back"),
        (90, 4.0, "taken back"),
        (10, 30.0, "fed twice"),
        (80, None, "fed twice"),
        (80, 500.0, None),
    ]
    records = [
        update(i, hours, cost, november, name=name)
        for i, (hours, cost, name) in enumerate(feed)
    ]
    adjustments_df = accounting.post_close_adjustments(
        make_costs_df(spark, stored), make_updates_df(spark, records * 2)
    )
    assert_rows(adjustments_df, [("2024-11", "atlas", "Compute", 1, 2, 2, -33, -31)])
