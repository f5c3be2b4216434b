"""Test that snapshots include their views and isolate readers from later versions."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from spendloom.plans import catalog, snapshot
from spendloom.plans.snapshot import Snapshot
from spendloom.plans.view_statements import STATEMENTS_FILE
from spendloom.sources.inputs import read_costs
from tests.builders import SimulatedStop, charge, make_costs_df, day
from tests.comparison import assert_rows

TOP_DAYS_VIEW = "VW_TOP_EXPENSIVE_DAYS"


def open_snapshot_session(spark: SparkSession, snapshot_dir: Path) -> SparkSession:
    """Create a new session and run the snapshot's saved SQL statements in it."""
    reader_session = spark.newSession()
    for statement in (snapshot_dir / STATEMENTS_FILE).read_text().split(";\n")[:-1]:
        reader_session.sql(statement)
    return reader_session


def test_saved_statements_recreate_table_and_all_views(spark, awkward_dir, tmp_path):
    snapshot_dir = tmp_path / "the team's `own` snapshot"
    costs_df = read_costs(spark, awkward_dir)
    Snapshot(spark, snapshot_dir).take(costs_df)
    reader_session = open_snapshot_session(spark, snapshot_dir)
    assert catalog.list_registered_names(reader_session) == [
        catalog.COST_TABLE,
        *sorted(catalog.VIEWS),
    ]
    assert_rows(reader_session.table(catalog.COST_TABLE), costs_df.collect())
    for name, view_df in catalog.build_all_views(costs_df).items():
        assert_rows(reader_session.table(name), view_df.collect())


def test_existing_reader_is_isolated_from_later_empty_snapshot(spark, tmp_path):
    Snapshot(spark, tmp_path).take(make_costs_df(spark, [charge(5.0)]))
    existing_session = open_snapshot_session(spark, tmp_path)
    Snapshot(spark, tmp_path).take(make_costs_df(spark, []))
    assert_rows(existing_session.table(TOP_DAYS_VIEW), [(day(0), 5.0, 1)])
    assert open_snapshot_session(spark, tmp_path).table(TOP_DAYS_VIEW).isEmpty()


def test_retry_saves_missing_statements_without_rewriting_data(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_) -> None:
        raise SimulatedStop

    Snapshot(spark, tmp_path).take(make_costs_df(spark, [charge(5.0)]), "first")
    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(snapshot, "save_statements", simulate_crash)
        Snapshot(spark, tmp_path).take(make_costs_df(spark, [charge(7.0)]), "second")
    assert_rows(
        open_snapshot_session(spark, tmp_path).table(TOP_DAYS_VIEW), [(day(0), 5.0, 1)]
    )

    files_before_retry = set(tmp_path.rglob("*.parquet"))
    Snapshot(spark, tmp_path).take(make_costs_df(spark, [charge(7.0)]), "second")
    assert_rows(
        open_snapshot_session(spark, tmp_path).table(TOP_DAYS_VIEW), [(day(0), 7.0, 1)]
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before_retry


def test_attached_snapshot_is_read_in_place_and_refreshed_on_reattach(spark, tmp_path):
    cost_snapshot = Snapshot(spark, tmp_path)
    reader_session = spark.newSession()
    for cost in (5.0, 7.0):
        snapshot_df = cost_snapshot.take(make_costs_df(spark, [charge(cost)]))
        cost_snapshot.attach("attached")
        assert_rows(
            reader_session.table(f"attached.{TOP_DAYS_VIEW}"), [(day(0), cost, 1)]
        )
        assert sorted(
            reader_session.table("attached.cost_data").inputFiles()
        ) == sorted(snapshot_df.inputFiles())


@pytest.mark.parametrize("table", ["cost_data", "guarded.cost_data"])
def test_readers_cannot_insert_into_a_snapshot(spark, tmp_path, table):
    cost_snapshot = Snapshot(spark, tmp_path)
    cost_snapshot.take(make_costs_df(spark, [charge()]))
    cost_snapshot.attach("guarded")
    with pytest.raises(AnalysisException):
        open_snapshot_session(spark, tmp_path).sql(
            f"INSERT INTO {table} SELECT * FROM {table}"
        )
    assert open_snapshot_session(spark, tmp_path).table(table).count() == 1


def test_attach_without_snapshot_raises_and_creates_no_database(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No snapshot"):
        Snapshot(spark, tmp_path).attach("never_made")
    assert not spark.catalog.databaseExists("never_made")
