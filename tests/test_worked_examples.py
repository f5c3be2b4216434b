"""Test queries on small datasets against hand-calculated results, independent of the reference SQL."""

from spendloom.queries.registry import all_queries
from tests.builders import NEUTRAL_FACTORS, charge, day, write_tables
from tests.comparison import assert_rows

QUERIES = all_queries()


def test_plan_vs_actual_includes_unmatched_rows_from_both_sides(spark, tmp_path):
    costs = [
        charge(3000.0, 5),
        charge(410.0, 30),
        charge(7.0, 32, "rogue"),
        charge(99.0, "2023-12-31"),
    ]
    plan_tables = {
        "base_rates": [("atlas", "Compute", 3000.0)],
        "team_growth": [("atlas", 0.0)],
        **NEUTRAL_FACTORS,
    }
    assert_rows(
        QUERIES["plan_vs_actual"](
            spark, write_tables(tmp_path, cost_data=costs, **plan_tables)
        ),
        [
            ("2024-01", "atlas", "Compute", 3100.0, 3410.0, 310.0, 10.0),
            ("2024-02", "atlas", "Compute", 200.0, 0.0, -200.0, -100.0),
            ("2024-02", "rogue", "Compute", 0.0, 7.0, 7.0, None),
        ],
    )


# With a mean of 40 and a standard deviation of 171.4, alerts are WARNING above 382.9 and CRITICAL above 554.3.
SPIKES = [charge(1010.0 if date in (10, 11, 13) else 10.0, date) for date in range(100)]


def test_event_explains_anomaly_only_if_multiplier_is_large_enough(spark, tmp_path):
    events = [
        (1, day(10), day(10), "atlas", None, 3.0),
        (2, day(9), day(11), None, "Compute", 2.0),
    ]
    events += [(3, day(13), day(13), "other", None, 9.0)]
    result_df = QUERIES["anomalies_vs_events"](
        spark, write_tables(tmp_path, cost_data=SPIKES, planned_events=events)
    )
    assert_rows(
        result_df.select("date", "event_multiplier", "verdict"),
        [
            (day(10), 3.0, "explained"),
            (day(11), 2.0, "above_plan"),
            (day(13), 1.0, "unplanned"),
        ],
    )


def test_day_without_anomaly_ends_episode(spark, tmp_path):
    result_df = QUERIES["anomaly_episodes"](
        spark, write_tables(tmp_path, cost_data=SPIKES)
    )
    assert_rows(
        result_df.select(result_df.columns[3:]),
        [
            (day(10), day(11), 2, 2, 1010.0, 1940.0, "CRITICAL"),
            (day(13), day(13), 1, 1, 1010.0, 970.0, "CRITICAL"),
        ],
    )


def test_top_resources_break_ties_by_name_and_report_share_of_monthly_total(
    spark, tmp_path
):
    costs = [
        charge(cost, name=name)
        for cost, name in ((25, "z"), (15, "z"), (20, None), (20, "b"), (20, "a"))
    ]
    result_df = QUERIES["top_resources_per_team"](
        spark, write_tables(tmp_path, cost_data=[*costs, charge(team=None)])
    )
    assert_rows(
        result_df.select("place", "resource_name", "total_cost", "share_pct"),
        [(1, "z", 40.0, 40.0), (2, "a", 20.0, 20.0), (3, "b", 20.0, 20.0)],
    )


def test_scorecard_has_one_row_per_team_including_null_team(spark, tmp_path):
    untagged_costs = [
        charge(900.0, 5, None, name="idle", utilization=10),
        charge(100.0, 0, None, name=None),
    ]
    assert_rows(
        QUERIES["team_scorecard"](
            spark, write_tables(tmp_path, cost_data=SPIKES + untagged_costs)
        ),
        [
            ("atlas", 4000.0, 80.0, 1280.0, 3, 3, 3030.0, 1, 0, 0.0),
            (None, 1000.0, 20.0, 900.0, 0, 0, 0.0, 2, 1, 900.0),
        ],
    )


def test_monthly_totals_aggregate_across_years_by_stored_month_column(spark, tmp_path):
    costs = [
        charge(0.1, "2023-01-05"),
        charge(0.2, 4),
        charge(4.0, month=13),
        charge(None, 40),
        charge(date=None),
    ]
    result_df = QUERIES["monthly_total_spend"](
        spark, write_tables(tmp_path, cost_data=costs)
    )
    assert_rows(result_df, [(1, 0.3), (2, 0.0), (13, 4.0)])


def test_published_control_totals_and_view_non_null_counts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        cost_data=[charge(0.1), charge(0.1), charge(0.1, 1), charge(None, None)],
    )
    assert_rows(
        QUERIES["publish_costs"](spark, data_dir),
        [("2024-01", 3, 2, 0.3), (None, 1, 1, None)],
    )

    column_stats = {
        row[:2]: row[2:] for row in QUERIES["register_views"](spark, data_dir).collect()
    }
    assert len(column_stats) == 9 + 7 + 9 + 5 + 9 + 7 + 6 + 3
    assert column_stats["cost_data", "team"] == (2, 4) and column_stats[
        "cost_data", "cost"
    ] == (5, 3)
    assert column_stats["VW_DAILY_COST_SUMMARY", "total_cost"] == (5, 2)
    assert column_stats["VW_DAILY_COST_SUMMARY", "running_total_cost"] == (7, 3)
    assert column_stats["VW_COST_ANOMALIES", "severity"] == (9, 0)
