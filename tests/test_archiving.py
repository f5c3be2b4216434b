"""Archiving never loses or duplicates a charge, even if it is interrupted and the table changes before it resumes."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from spendloom import cli
from spendloom.plans.archiving import archive_old_costs
from spendloom.sources.stored import StoredTable, month_partition
from tests.builders import SimulatedStop, charge, make_costs_df, stop_before_committing
from tests.comparison import assert_rows

# The 365-day retention window ending 2024-03-29 starts on 2023-03-31, so all of March 2023 is retained.
ARCHIVED_CHARGES = [
    charge(1.0, "2023-02-28"),
    charge(1.0, "2023-02-28"),
    charge(None, "2023-01-05"),
]
RETAINED_CHARGES = [
    charge(4.0, "2023-03-01"),
    charge(8.0, "2024-03-29"),
    charge(16.0, None),
]


@pytest.fixture
def live(spark, warehouse) -> StoredTable:
    table = warehouse.table("live")
    table.replace(
        make_costs_df(spark, ARCHIVED_CHARGES + RETAINED_CHARGES),
        part=month_partition(),
    )
    return table


@pytest.fixture
def archive(warehouse) -> StoredTable:
    return warehouse.table("archive")


def list_data_files(table: StoredTable) -> set[str]:
    return set(map(str, Path(table.path).rglob("*.parquet")))


def test_archives_whole_months_and_frees_their_storage(spark, live, archive):
    live.replace(live.read(), part=month_partition())
    files_before = list_data_files(live)
    totals_df = archive_old_costs(live, archive).drop("team", "resource_category")
    archived = [("archive", "2023-01", 1, 0.0), ("archive", "2023-02", 2, 2.0)]
    assert_rows(
        totals_df,
        [
            *archived,
            ("live", "2023-03", 1, 4.0),
            ("live", "2024-03", 1, 8.0),
            ("live", None, 1, 16.0),
        ],
    )
    assert list_data_files(live) < files_before
    assert_rows(spark.read.parquet(*list_data_files(live)), RETAINED_CHARGES)


def test_late_arriving_duplicate_is_appended_to_archive(spark, live, archive):
    archive_old_costs(live, archive)
    live.put_part("late", make_costs_df(spark, ARCHIVED_CHARGES[:1]))
    archive_old_costs(live, archive)
    assert_rows(archive.read(), ARCHIVED_CHARGES + ARCHIVED_CHARGES[:1])
    assert_rows(live.read(), RETAINED_CHARGES)


def test_files_from_earlier_runs_are_listed_as_superseded_but_not_deleted(
    live, archive
):
    files_before = list_data_files(live)
    cli.main(["archive", live.path, archive.path, "--keep-days", "364"])
    assert_rows(live.read(), RETAINED_CHARGES[1:])
    assert list_data_files(live) == files_before
    assert [folder[-7:] for folder in live.superseded_folders()] == [
        "2023-01",
        "2023-02",
        "2023-03",
    ]


@pytest.mark.parametrize("stop_before", ["archive", "live", "settling"])
def test_interrupted_archiving_resumes_after_table_rewrite(
    monkeypatch, warehouse, live, archive, stop_before
):
    def simulate_stop(names) -> None:
        raise SimulatedStop

    monkeypatch.setattr(archive, "drop_parts", simulate_stop)
    with stop_before_committing(monkeypatch, stop_before), pytest.raises(SimulatedStop):
        archive_old_costs(live, archive)
    assert_rows(
        live.read(),
        (
            RETAINED_CHARGES
            if stop_before == "settling"
            else ARCHIVED_CHARGES + RETAINED_CHARGES
        ),
    )
    live.replace(live.read())
    archive_old_costs(warehouse.table("live"), warehouse.table("archive"))
    assert_rows(archive.read(), ARCHIVED_CHARGES)
    assert_rows(live.read(), RETAINED_CHARGES)


def test_live_rows_are_retained_if_archive_is_incomplete(monkeypatch, live, archive):
    original_replace = archive.replace_parts
    monkeypatch.setattr(
        archive,
        "replace_parts",
        lambda names, df, *args, **kwargs: original_replace(
            names, df.distinct(), *args, **kwargs
        ),
    )
    with pytest.raises(RuntimeError, match="keeps its rows"):
        archive_old_costs(live, archive)
    assert_rows(live.read(), ARCHIVED_CHARGES + RETAINED_CHARGES)


def test_rejects_archive_at_same_location_as_live_table(warehouse, live):
    with pytest.raises(ValueError, match="location of its own"):
        archive_old_costs(live, warehouse.table("./live"))


def test_archives_unsorted_history_with_more_months_than_concurrent_writers(
    spark, monkeypatch, live, archive
):
    history = [
        charge(1.0, f"{year}-{month:02d}-01")
        for month in range(1, 13)
        for year in range(2015, 2020)
    ] * 2
    live.replace(make_costs_df(spark, history + RETAINED_CHARGES).coalesce(1))
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def record_limit_and_write(writer: DataFrameWriter, path: str) -> None:
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    archive_old_costs(live, archive)
    assert 24 < min(writer_limits) <= max(writer_limits) < len(archive.folders())
    assert_rows(archive.read(), history)
    assert_rows(live.read(), RETAINED_CHARGES)
