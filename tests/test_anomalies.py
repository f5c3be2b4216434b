"""Anomaly tests: brute-force references for analyses not expressible in SQL, and boundary cases for the rest."""

from collections import defaultdict
from fractions import Fraction
from statistics import mean, stdev, variance

import pytest

from spendloom.operators import clipping, detectors, triage
from spendloom.queries.common_sql import ANOMALIES, CHARGE_KEY, SERIES, all_not_null
from spendloom.sources.inputs import read_costs, read_events, read_factors
from tests.builders import NEUTRAL_FACTORS, charge, make_costs_df, day, write_tables
from tests.comparison import assert_rows, fetch_sql_rows


def reference_clipping(amounts: list[float]) -> tuple:
    inliers, iterations = [Fraction(round(amount * 100), 100) for amount in amounts], 0
    while len(inliers) > 1:
        avg, var = mean(inliers), variance(inliers)
        remaining = [
            amount
            for amount in inliers
            if amount <= avg or (amount - avg) ** 2 <= 9 * var
        ]
        if len(remaining) == len(inliers):
            break
        inliers, iterations = remaining, iterations + 1
    threshold = float(mean(inliers)) + 2 * stdev(inliers) if len(inliers) > 1 else None
    return (
        iterations,
        len(inliers),
        len(amounts) - len(inliers),
        float(mean(inliers)),
        threshold,
    )


def reference_incidents(anomalies: list[tuple]) -> list[tuple]:
    unassigned, incidents = sorted(anomalies), []
    while unassigned:
        members = [unassigned.pop(0)]
        for date, team, _, name, _ in members:
            related = (row for row in unassigned if row[1] == team or row[3] == name)
            linked = [row for row in related if abs((row[0] - date).days) <= 1]
            unassigned = [row for row in unassigned if row not in linked]
            members += linked
        dates, teams, _, _, amounts = zip(*members)
        total = sum(round(amount * 100) for amount in amounts) / 100
        incidents.append(
            (*members[0][:4], max(dates), len(members), len(set(teams)), total)
        )
    return incidents


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_clipped_baselines_match_iterative_reference(spark, request, any_size, folder):
    data_dir = request.getfixturevalue(folder)
    series = defaultdict(list)
    columns = f"{SERIES}, cost"
    for *key, cost in fetch_sql_rows(
        data_dir, f"SELECT {columns} FROM cost_data WHERE {all_not_null(columns)}"
    ):
        series[tuple(key)].append(cost)
    expected = [(*key, *reference_clipping(amounts)) for key, amounts in series.items()]
    assert max(row[2] for row in expected) > 3
    assert_rows(
        clipping.compute_clipped_baselines(read_costs(spark, data_dir)), expected
    )


def test_sigma_clipping_edge_cases(spark, any_size):
    series = {
        "single": [5.0],
        "constant": [7.0] * 12,
        "exactly three deviations": [7.0, *[10.0] * 17, 13.0],
        "outlier in the lowest band": [*[100.0] * 30, 100.01],
        "credits": [*[-100.0, -101.0] * 15, -3.0, 0.0, 900.0],
        "one at a time": [
            *[1.0] * 20,
            *(round(2.0**power, 2) for power in range(1, 31)),
        ],
    }
    costs_df = make_costs_df(
        spark,
        [
            charge(cost, team=team)
            for team, amounts in series.items()
            for cost in amounts
        ],
    )
    expected = [
        (team, "Compute", *reference_clipping(amounts))
        for team, amounts in series.items()
    ]
    assert_rows(clipping.compute_clipped_baselines(costs_df), expected)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_incidents_match_brute_force_reference(spark, request, any_size, folder):
    data_dir = request.getfixturevalue(folder)
    anomalies = fetch_sql_rows(
        data_dir,
        f"SELECT {CHARGE_KEY}, cost FROM {ANOMALIES} WHERE {all_not_null(CHARGE_KEY)}",
    )
    expected = reference_incidents(anomalies)
    assert any(team_count > 1 for *_, team_count, _ in expected)
    assert_rows(
        triage.group_anomalies_into_incidents(read_costs(spark, data_dir)), expected
    )


def test_long_chain_of_teams_and_shared_services_forms_one_incident(spark):
    teams = [f"team-{i:03}" for i in range(120)]
    baseline_rows = [charge(1.0, -9, team) for team in teams] * 20
    chained_anomalies = [
        charge(100.0, i, team, name=f"service-{i + offset}")
        for i, team in enumerate(teams)
        for offset in (0, 1)
    ]
    assert_rows(
        triage.group_anomalies_into_incidents(
            make_costs_df(spark, baseline_rows + chained_anomalies)
        ),
        [(day(0), "team-000", "Compute", "service-0", day(119), 240, 120, 24000.0)],
    )


def test_trailing_baseline_requires_seven_days_in_thirty_day_window(spark):
    week = range(7)
    rows = [charge(10.0, date, "flat") for date in range(8)] + [
        charge(10.01, 8, "flat")
    ]
    rows += [charge(10.0, date, "just in time") for date in week] + [
        charge(99.0, 30, "just in time")
    ]
    rows += [charge(10.0, date, "too late") for date in week] + [
        charge(99.0, 31, "too late")
    ]
    assert_rows(
        detectors.trailing_anomalies(make_costs_df(spark, rows)),
        [
            (day(8), "flat", "Compute", 10.01, 8, 10.0, None, "CRITICAL"),
            (day(30), "just in time", "Compute", 99.0, 7, 10.0, None, "CRITICAL"),
        ],
    )


def test_large_spike_does_not_mask_small_spike_in_robust_detector(spark):
    rows = [charge(cost) for cost in (9.0, 10.0, 10.0, 11.0, 11.0, 12.0, 30.0, 90000.0)]
    rows += [charge(cost, name="no spread") for cost in (5.0, 5.0, 5.0, 800.0)]
    anomalies_df = detectors.robust_anomalies(make_costs_df(spark, rows)).select(
        "cost", "median_cost", "median_deviation"
    )
    assert_rows(anomalies_df, [(30.0, 11.0, 1.0), (90000.0, 11.0, 1.0)])


def test_seasonal_adjustment_flags_only_unexpected_sunday_spend(spark, tmp_path):
    factors = [1.1, 1.1, 1.1, 1.1, 1.1, 0.7, 0.3]
    rows = [
        charge(round(100 * factors[date % 7], 2), date, team)
        for date in range(70)
        for team in ("a", "b")
    ]
    tables = NEUTRAL_FACTORS | {
        "weekday_factors": enumerate(factors),
        "cost_data": [*rows, charge(100.0, 76, "b")],
    }
    data_dir = write_tables(tmp_path, **tables)
    inputs = (read(spark, data_dir) for read in (read_costs, read_factors, read_events))
    assert_rows(
        detectors.adjusted_anomalies(*inputs).select("date", "team", "severity"),
        [(day(76), "b", "CRITICAL")],
    )
