"""Test edge cases of savings estimates and idle streaks against hand-calculated values."""

from spendloom import settings
from spendloom.operators import waste
from spendloom.sources.inputs import read_factors
from tests.builders import (
    NEUTRAL_FACTORS,
    charge,
    make_costs_df,
    day,
    spark_settings,
    write_tables,
)
from tests.comparison import assert_rows
from tests.shuffles import count_shuffled_rows


def test_peak_utilization_is_p95_over_last_thirty_days(spark):
    rows = [
        charge(400.0, 30, name="twenty", utilization=utilization)
        for utilization in (*[20] * 19, 90)
    ]
    rows += [
        charge(400.0, 1, name="twenty", utilization=255),
        charge(400.0, 0, name="twenty", utilization=99),
    ]
    rows += [
        charge(400.0, 30, name="nineteen", utilization=utilization)
        for utilization in (*[20] * 18, 90)
    ]
    savings_df = waste.rightsizing_savings(make_costs_df(spark, rows)).drop(
        "team", "resource_category"
    )
    assert_rows(savings_df, [("twenty", 20, 8400, 6300.0), ("nineteen", 90, 7600, 0.0)])


def test_idle_streak_ends_on_busy_missing_or_unmeasured_day(spark):
    utilization_by_day = dict.fromkeys(range(29), 39) | {7: 40, 21: -1}
    rows = [
        charge(2.0, date, utilization=utilization)
        for date, utilization in utilization_by_day.items()
        if date != 14
    ]
    streaks_df = waste.find_idle_streaks(make_costs_df(spark, rows)).select(
        "start_date", "days", "idle_cost", "ongoing"
    )
    assert_rows(streaks_df, [(day(0), 7, 14, False), (day(22), 7, 14, True)])


def test_no_weekend_savings_when_cost_matches_plan(spark, tmp_path):
    tables = NEUTRAL_FACTORS | {"weekday_factors": enumerate([*[1.0] * 5, 0.7, 0.7])}
    rows = [charge(170.0, 0, name=name) for name in ("as planned", "above")]
    rows += [
        charge(119.0, 5, name="as planned"),
        charge(120.0, 5, name="above"),
        charge(124.0, 6, name="above"),
    ]
    savings_df = waste.estimate_weekend_savings(
        make_costs_df(spark, rows),
        read_factors(spark, write_tables(tmp_path, **tables)),
    )
    assert_rows(savings_df.select("resource_name", "saving"), [("above", 6.0)])


def test_efficiency_label_is_compared_with_previous_billed_month(spark):
    rows = [
        charge(400.0, date, utilization=utilization)
        for date, utilization in ((0, 10), (40, 10), (130, 90))
    ]
    changes_df = waste.find_efficiency_label_changes(make_costs_df(spark, rows))
    assert_rows(
        changes_df,
        [
            (
                "atlas",
                "Compute",
                "vm-1",
                "2024-05",
                "Efficient",
                "2024-02",
                "Overprovisioned",
            )
        ],
    )


def test_heatmap_clamps_out_of_range_values_to_edge_buckets(spark):
    points = [(-5.0, -1), (99.99, 9), (100.0, 10), (2000.0, 90), (1e6, 255), (None, 50)]
    rows = [
        charge(cost, name=str(utilization), utilization=utilization)
        for cost, utilization in points
    ]
    heatmap_df = waste.build_cost_utilization_heatmap(
        make_costs_df(spark, rows)
    ).select("utilization_from", "cost_from", "resources")
    assert_rows(heatmap_df, [(0, 0, 2), (10, 100, 1), (90, 2000, 2)])


def test_correlation_requires_thirty_samples_and_variance_in_both_columns(spark):
    rows = [
        charge(100 - 2.5 * utilization, name="elastic", utilization=utilization)
        for utilization in range(30)
    ]
    rows += [
        charge(0.1, name="fixed", utilization=utilization) for utilization in range(30)
    ]
    rows += [
        charge(float(utilization), name="young", utilization=utilization)
        for utilization in range(72, 102)
    ]
    correlations_df = waste.compute_cost_utilization_correlation(
        make_costs_df(spark, rows)
    ).drop("team", "resource_category")
    assert_rows(
        correlations_df, [("elastic", 30, -1.0, -2.5), ("fixed", 30, None, None)]
    )


def test_commitment_is_capped_at_marginal_break_even_point(spark):
    rows = [charge(10.0 * date, date) for date in range(1, 11)] + [charge(9999.0, 0)]
    rows += [charge(50.0, date, "seven days") for date in range(1, 8)] + [
        charge(-50.0, 8, "seven days")
    ]
    savings_df = waste.commitment_savings(
        make_costs_df(spark, rows), discount_pct=30, days=10
    )
    assert_rows(savings_df, [("atlas", "Compute", 30, 550, 270, 60.0)])


def test_idle_streaks_shuffle_each_charge_once_and_preaggregate_skewed_keys(spark):
    rows = [
        charge(1.0, date, name=f"vm-{vm_index}", utilization=5)
        for date in range(10)
        for vm_index in range(20)
    ]
    assert count_shuffled_rows(
        waste.find_idle_streaks(make_costs_df(spark, rows))
    ) == len(rows)
    with spark_settings(spark, {settings.GROUP_ROWS: "25"}):
        streaks_df = waste.find_idle_streaks(
            make_costs_df(spark, rows + rows[:1] * 2000)
        )
    expected = [
        ("vm-0", 10, 2010.0),
        *((f"vm-{vm_index}", 10, 10.0) for vm_index in range(1, 20)),
    ]
    assert_rows(streaks_df.select("resource_name", "days", "idle_cost"), expected)
    assert count_shuffled_rows(streaks_df) < 2 * len(rows)
