"""Verify that merging a batch too large to broadcast shuffles only the existing rows it may replace."""

import pytest

from spendloom import settings
from spendloom.operators.updates import as_versioned, merge_updates
from tests.builders import (
    charge,
    make_costs_df,
    spark_settings,
    update,
    make_updates_df,
)
from tests.comparison import assert_rows
from tests.shuffles import count_shuffled_rows


@pytest.mark.parametrize(
    ("limit", "most_shuffled"), [("2400", 400), ("24", 2400)], ids=["roomy", "overfull"]
)
def test_merge_avoids_shuffling_unchanged_rows(spark, limit, most_shuffled):
    unchanged_rows = [
        charge(1.0, date, name=f"vm-{vm_id}")
        for date in range(100)
        for vm_id in range(2, 22)
    ]
    unchanged_rows += [unchanged_rows[0], charge(date=None), charge(team=None)]
    target = as_versioned(
        make_costs_df(
            spark, unchanged_rows + [charge(1.0, date) for date in range(50)] * 2
        )
    )
    batch = make_updates_df(spark, [update(date, 0, 2.0, date) for date in range(60)])
    with spark_settings(spark, {settings.BROADCAST_BYTES: limit}):
        merged = merge_updates(target, batch).drop("update_id", "received_at")
    assert_rows(merged, unchanged_rows + [charge(2.0, date) for date in range(60)])
    assert count_shuffled_rows(merged) < most_shuffled
