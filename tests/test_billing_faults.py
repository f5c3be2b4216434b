"""Tests for double billing, missing days and restatements, using hand-calculated expected values."""

from spendloom.operators import quality, updates
from tests.builders import (
    charge,
    make_costs_df,
    day,
    timestamp_at_hour,
    update,
    make_updates_df,
)
from tests.comparison import assert_rows


def test_only_exact_duplicates_count_as_repeated_cost(spark):
    rows = [
        *[charge(5.0)] * 3,
        charge(5.0, utilization=None),
        *[charge(None, 1)] * 2,
        *[charge(team=None)] * 2,
    ]
    duplicates_df = quality.duplicate_charges(
        make_costs_df(spark, [*rows, charge(9.0, 2)])
    )
    assert_rows(
        duplicates_df.select(duplicates_df.columns[4:]), [(4, 2, 20, 10), (2, 1, 0, 0)]
    )


def test_day_with_null_cost_is_not_reported_as_missing(spark):
    gaps_df = quality.missing_cost_days(
        make_costs_df(spark, [charge(None, date) for date in (0, 1, 1, 3, 10, None)])
    )
    assert_rows(
        gaps_df.select("gap_start", "gap_end", "missing_days"),
        [(day(2), day(2), 1), (day(4), day(9), 6)],
    )


def test_detects_gap_at_any_position_in_long_date_range(spark):
    days = range(-19_790, -19_650)
    rows = [
        charge(date=date, name=str(missing_day))
        for missing_day in days[1:-1]
        for date in days
        if date != missing_day
    ]
    gaps_df = quality.missing_cost_days(make_costs_df(spark, rows)).drop(
        "team", "resource_category"
    )
    assert day(days[0]).year == 1969 and day(days[-1]).year == 1970
    assert_rows(
        gaps_df,
        [
            (str(missing_day), day(missing_day), day(missing_day), 1)
            for missing_day in days[1:-1]
        ],
    )


def test_new_version_is_created_only_on_change_even_with_tied_timestamps(spark):
    feed = [
        update(9, 0, 1.0),
        update(2, 1, 1.0),
        update(3, 2, None),
        update(4, 2, 1.0),
        update(4, 2, 1.0),
    ]
    history_df = updates.cost_version_history(make_updates_df(spark, feed))
    assert_rows(
        history_df.select("version", "update_id", "cost", "valid_from", "valid_to"),
        [
            (1, 9, 1, timestamp_at_hour(0), timestamp_at_hour(2)),
            (2, 3, None, timestamp_at_hour(2), timestamp_at_hour(2)),
            (3, 4, 1, timestamp_at_hour(2), None),
        ],
    )


def test_restating_spike_reveals_masked_anomaly(spark, any_size):
    rows = [
        *(charge(10.0, date) for date in range(20)),
        charge(50.0, 20),
        charge(9000.0, 21),
    ]
    changes_df = updates.find_reclassified_anomalies(
        make_costs_df(spark, rows), make_updates_df(spark, [update(1, 0, 10.0, 21)])
    )
    assert_rows(
        changes_df.select("date", "old_severity", "new_severity", "updated"),
        [(day(20), "NONE", "CRITICAL", False), (day(21), "CRITICAL", "NONE", True)],
    )


def test_out_of_order_batch_does_not_overwrite_newer_updates(spark, any_size):
    stored_df = updates.as_versioned(
        make_costs_df(spark, [charge(1.0, date) for date in (None, 0, 5, 6, 8, 8)])
    )
    newer = [update(date, 9, 2.0, date) for date in (1, 5, 7)]
    older = [update(10 + date, 0, 3.0, date) for date in (5, 6)]
    merged_df = updates.merge_updates(
        updates.merge_updates(stored_df, make_updates_df(spark, newer)),
        make_updates_df(spark, older),
    )
    expected = [(None, 1), (0, 1), (1, 2), (5, 2), (6, 3), (7, 2), (8, 1), (8, 1)]
    assert_rows(
        merged_df.select("date", "cost"), [(day(date), cost) for date, cost in expected]
    )
