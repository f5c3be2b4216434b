"""Test that star schema loads are idempotent and surrogate keys are stable across failures and reruns."""

import pytest

from spendloom import cli
from spendloom.plans.star_schema import DATES, FACTS, RESOURCES, StarSchema
from spendloom.schema import COST_SCHEMA
from tests.builders import (
    SimulatedStop,
    charge,
    make_costs_df,
    day,
    stop_before_committing,
    write_parquet,
)
from tests.comparison import assert_rows

FIRST_BATCH = [
    charge(0.1, 4),
    charge(0.1, 4),
    charge(0.2, 5, is_weekend=False),
    charge(None, None, team=None),
]
SECOND_BATCH = [
    charge(1.0, 8),
    charge(7.0, 6, team="Atlas"),
    charge(3.0, None, team=None),
]
EXPECTED_AFTER_FIRST_BATCH = [(None, 1, 1, 0.0, 0.0), ("atlas", 2, 3, 0.4, 0.2)]
EXPECTED_AFTER_BOTH_BATCHES = [
    (None, 1, 2, 3.0, 0.0),
    ("atlas", 2, 4, 1.4, 0.2),
    ("Atlas", 3, 1, 7.0, 7.0),
]


def totals(star: StarSchema):
    return star.resource_totals().drop("resource_category", "resource_name")


def test_surrogate_keys_are_stable_and_date_dimension_has_no_gaps(
    spark, tmp_path, any_size
):
    star = StarSchema(spark, tmp_path)
    star.add_load(make_costs_df(spark, FIRST_BATCH), "2024/01: first")
    initial_totals_df = totals(star)
    star.add_load(make_costs_df(spark, SECOND_BATCH), "second")
    star.add_load(make_costs_df(spark, FIRST_BATCH), "2024/01: first")
    assert_rows(initial_totals_df, EXPECTED_AFTER_FIRST_BATCH)
    assert_rows(totals(star), EXPECTED_AFTER_BOTH_BATCHES)
    assert_rows(
        star.dates.read(),
        [(day(offset), offset in (5, 6), 1, "Q1") for offset in range(4, 9)],
    )


@pytest.mark.parametrize("table", [RESOURCES, DATES, FACTS])
def test_interrupted_load_leaves_no_orphan_facts_and_completes_on_retry(
    spark, tmp_path, monkeypatch, table
):
    star = StarSchema(spark, tmp_path / "star")
    star.add_load(make_costs_df(spark, FIRST_BATCH), "first")
    second_batch_path = write_parquet(
        tmp_path / "second.parquet", SECOND_BATCH, COST_SCHEMA
    )
    with stop_before_committing(monkeypatch, table), pytest.raises(SimulatedStop):
        cli.star(spark, second_batch_path, "second", tmp_path / "star")
    assert_rows(totals(star).filter("record_count > 0"), EXPECTED_AFTER_FIRST_BATCH)
    cli.star(spark, second_batch_path, "second", tmp_path / "star")
    assert_rows(totals(star), EXPECTED_AFTER_BOTH_BATCHES)
