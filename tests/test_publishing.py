"""Check that snapshot control totals are exact even though only candidate duplicates are compared in full."""

import pytest

from spendloom import settings
from spendloom.plans.publishing import publish_costs
from tests.builders import charge, make_costs_df, spark_settings
from tests.comparison import assert_rows
from tests.shuffles import count_shuffled_rows

UNIQUE_CHARGES = [charge(1.0, name=f"vm-{number}") for number in range(1000)]


def test_unique_rows_are_not_shuffled_and_hash_collisions_are_not_duplicates(
    spark, warehouse
):
    # Spark's hash skips nulls, so these two distinct rows have the same hash.
    colliding = [
        charge(None, None, team="x", category=None),
        charge(None, None, team=None, category="x"),
    ]
    totals = publish_costs(
        make_costs_df(
            spark, [*UNIQUE_CHARGES, *colliding, charge(0.0, 31), charge(-0.0, 31)]
        ),
        warehouse,
    )
    assert_rows(
        totals,
        [("2024-01", 1000, 1000, 1000.0), (None, 2, 2, None), ("2024-02", 2, 1, 0.0)],
    )
    assert count_shuffled_rows(totals) < 200


@pytest.mark.parametrize("limit", [settings.BROADCAST_BYTES, settings.GROUP_ROWS])
def test_totals_are_exact_with_saturated_filter_and_skewed_duplicates(
    spark, warehouse, limit
):
    with spark_settings(spark, {limit: "24"}):
        totals = publish_costs(
            make_costs_df(
                spark, UNIQUE_CHARGES + UNIQUE_CHARGES[:100] + UNIQUE_CHARGES[:1] * 900
            ),
            warehouse,
        )
    assert_rows(totals, [("2024-01", 2000, 1000, 2000.0)])
