"""A mistyped charge that overflows 64-bit cents must not fail an analysis or cause precision loss in other charges."""

import statistics

import pytest
from pyspark.sql import functions as F

from spendloom.functions import moments
from spendloom.functions.money import HIGH_UNIT, cents, cents_as_double
from spendloom.models.change_points import detect_spend_change_points
from spendloom.operators.accounting import post_close_adjustments
from spendloom.operators.clipping import compute_clipped_baselines
from spendloom.operators.detectors import robust_anomalies, trailing_anomalies
from spendloom.operators.quality import duplicate_charges
from spendloom.operators.updates import find_reclassified_anomalies
from spendloom.queries.registry import all_queries
from tests.builders import (
    NEUTRAL_FACTORS,
    charge,
    make_costs_df,
    day,
    update,
    make_updates_df,
    write_tables,
)
from tests.comparison import assert_rows

ENORMOUS_COST = 2.0**64
TYPICAL_COSTS = [10.0, 11.0, 12.0] * 10


def daily(amounts: list[float]) -> list[tuple]:
    return [charge(amount, day_offset) for day_offset, amount in enumerate(amounts)]


@pytest.fixture(scope="module")
def mistyped_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("mistyped"),
        cost_data=daily([*TYPICAL_COSTS[:5], ENORMOUS_COST, *TYPICAL_COSTS]),
        cost_updates=[update(1, 0, 13.0, 40)],
        base_rates=[("atlas", "Compute", 300.0)],
        team_growth=[("atlas", 0.0)],
        planned_events=[(1, day(5), day(5), None, None, 2.0)],
        **NEUTRAL_FACTORS,
    )


@pytest.mark.parametrize("in_cents", [cents, cents_as_double])
def test_cents_and_their_squares_retain_full_precision(spark, in_cents):
    amounts = [
        0.0,
        -0.07,
        HIGH_UNIT / 100,
        (HIGH_UNIT - 1) / 100,
        (2 * HIGH_UNIT - 1) / 100,
        1e17,
        -9.87654321e19,
    ]
    parts_df = make_costs_df(spark, daily(amounts)).select(
        "cost", cents(), *moments.square_parts(in_cents()).values()
    )
    for cost, cost_cents, low, high in parts_df.collect():
        assert (int(cost_cents), int(high) * HIGH_UNIT + int(low)) == (
            round(cost * 100),
            round(cost * 100) ** 2,
        )


def test_clipped_baseline_is_unaffected_by_enormous_charges(spark):
    result_df = compute_clipped_baselines(
        make_costs_df(spark, daily([*TYPICAL_COSTS, ENORMOUS_COST, 1e17]))
    )
    assert_rows(
        result_df,
        [
            (
                "atlas",
                "Compute",
                2,
                30,
                2,
                11.0,
                11 + 2 * statistics.stdev(TYPICAL_COSTS),
            )
        ],
    )


def test_enormous_charge_affects_trailing_baseline_for_only_thirty_days(spark):
    result_df = trailing_anomalies(
        make_costs_df(
            spark,
            daily(
                [
                    ENORMOUS_COST,
                    *TYPICAL_COSTS[:10],
                    ENORMOUS_COST / 4,
                    *TYPICAL_COSTS,
                    20.0,
                ]
            ),
        )
    )
    assert_rows(
        result_df.select("date", "z_score"),
        [(day(42), 9 / statistics.stdev(TYPICAL_COSTS))],
    )


def test_correcting_enormous_charge_reveals_masked_anomaly(spark):
    costs_df = make_costs_df(spark, daily([ENORMOUS_COST, 50.0, *TYPICAL_COSTS]))
    correction_df = make_updates_df(spark, [update(1, 0, 11.0, 0)])
    changes_df = find_reclassified_anomalies(costs_df, correction_df).select(
        "date", "old_severity", "new_severity"
    )
    assert_rows(
        changes_df, [(day(0), "CRITICAL", "NONE"), (day(1), "NONE", "CRITICAL")]
    )
    assert_rows(
        post_close_adjustments(costs_df, correction_df).select("restated_cost"),
        [(11 - ENORMOUS_COST,)],
    )


def test_robust_anomalies_and_duplicate_detection_handle_enormous_charges(spark):
    costs_df = make_costs_df(
        spark, [*daily(TYPICAL_COSTS), *[charge(ENORMOUS_COST, 30)] * 2]
    )
    assert_rows(
        robust_anomalies(costs_df).select("cost", "median_cost"),
        [(ENORMOUS_COST, 11.0)] * 2,
    )
    assert_rows(
        duplicate_charges(costs_df).select("total_cost", "repeated_cost"),
        [(2 * ENORMOUS_COST, ENORMOUS_COST)],
    )


def test_sustained_enormous_cost_is_detected_as_change_point(spark):
    result_df = detect_spend_change_points(
        make_costs_df(spark, daily([10.0] * 28 + [ENORMOUS_COST] * 28))
    )
    assert_rows(
        result_df.select("week_start", "level_before", "level_after"),
        [(day(28), 10.0, ENORMOUS_COST)],
    )


@pytest.mark.parametrize(
    ("name", "figure", "highest"),
    [
        ("team_scorecard", "weekend_cost", ENORMOUS_COST),
        ("plan_vs_actual", "actual_cost", ENORMOUS_COST),
        ("publish_costs", "total_cost", ENORMOUS_COST),
        ("anomalies_vs_events", "cost", ENORMOUS_COST),
        ("refresh_monthly_trend", "new_total_cost", sum(TYPICAL_COSTS[-5:]) + 13),
    ],
)
def test_reports_handle_enormous_charges(spark, mistyped_dir, name, figure, highest):
    (actual_max,) = all_queries()[name](spark, mistyped_dir).agg(F.max(figure)).first()
    assert actual_max == pytest.approx(highest, rel=1e-12)
