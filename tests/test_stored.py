"""Test atomic commits, partition overwrites and lossless round trips for stored tables."""

import csv
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, expr, md5

from spendloom import settings
from spendloom.schema import COST_COLUMNS, COST_SCHEMA
from spendloom.sources.csv_export import CsvExport
from spendloom.sources.folders import Folder
from spendloom.sources.stored import StoredTable, month_partition
from tests.builders import charge, make_costs_df
from tests.comparison import assert_rows


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, tmp_path / "table")


def test_existing_reader_is_isolated_from_overwrite(spark, table):
    assert table.replace(make_costs_df(spark, [charge(1.0)] * 2)) == 2
    original_df = table.read()
    original_folders = list(table.folders().values())
    table.replace(make_costs_df(spark, [charge(2.0)]))
    assert_rows(original_df, [charge(1.0)] * 2)
    assert_rows(table.read(), [charge(2.0)])
    assert table.superseded_folders() == original_folders


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_replace_parts_overwrites_only_specified_partitions(spark, table):
    table.replace(
        make_costs_df(spark, [charge(date=date) for date in (0, 40, 70, None)]),
        part=month_partition(),
    )
    folders_before = table.folders()
    table.replace_parts(
        ["2024-02", "2024-03"],
        make_costs_df(spark, [charge(9.0, 41)]),
        month_partition(),
    )
    assert_rows(table.read(), [charge(date=0), charge(9.0, 41), charge(date=None)])
    assert {name for name, _ in folders_before.items() & table.folders().items()} == {
        "2024-01",
        "undated",
    }
    with pytest.raises(ValueError, match="2024-01"):
        table.replace_parts(
            ["2024-02"], make_costs_df(spark, [charge(date=0)]), month_partition()
        )


def test_put_part_is_idempotent(spark, table):
    for name, cost in (("batch-0", 1.0), ("batch-1", 2.0), ("batch-1", 2.0)):
        table.put_part(name, make_costs_df(spark, [charge(cost)]))
    assert_rows(table.read(), [charge(1.0), charge(2.0)])


def test_read_raises_until_table_is_created(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_missing(COST_SCHEMA)
    assert table.read().schema == COST_SCHEMA and table.read().isEmpty()


def test_edge_case_values_round_trip(spark, tmp_path, table):
    names = [
        "a,b",
        '"',
        'say "hi"',
        " padded ",
        "",
        None,
        "NA",
        "null",
        "back\\slash\\",
        "#1",
        "two\nlines",
        "a\r\nb",
    ]
    rows = [
        charge(123456789.01, name=name)
        for name in (*names, "cafe\u0301 開発", "x" * 5000)
    ]
    rows += [(None,) * len(COST_COLUMNS), charge(-0.01, "0001-01-01"), charge(1 / 3)]
    for sink in (table, CsvExport(spark, tmp_path, "export")):
        sink.replace(make_costs_df(spark, rows))
        assert_rows(sink.read(), rows)


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export = CsvExport(spark, tmp_path, "export")
    export.replace(spark.range(2))
    with pytest.raises(PySparkException):
        export.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert_rows(spark.read.csv(str(tmp_path / "export"), header=True), [("0",), ("1",)])


def test_export_writes_standard_csv(spark, tmp_path):
    CsvExport(spark, tmp_path, "export").replace(
        make_costs_df(spark, [charge(None, 5, ' north, "east"')]).coalesce(1)
    )
    (file,) = Path(tmp_path, "export").glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        list(COST_COLUMNS),
        [
            "2024-01-06",
            ' north, "east"',
            "Compute",
            "vm-1",
            "",
            "50",
            "true",
            "1",
            "Q1",
        ],
    ]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("note.txt", "größe")
    with pytest.raises(FileExistsError):
        folder.create_text("note.txt", "other")
    assert folder.read_text("note.txt") == "größe"


def test_partitions_are_written_concurrently_without_buffering_all_rows(spark, table):
    table_dir = Path(table.path)
    settings_before = spark.conf.getAll

    def yield_then_wait_for_partition_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(table_dir.rglob("*.parquet"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds back its rows.")
            time.sleep(0.05)

    df = spark.range(60_000, numPartitions=1).mapInArrow(
        yield_then_wait_for_partition_files, "id long"
    )
    assert table.replace(df, part=col("id") % 3) == 60_000
    assert spark.conf.getAll == settings_before


def test_config_default_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = settings.defaults(spark, {config_key: "5"})
    first_context.__enter__()
    with settings.defaults(spark, {config_key: "5"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "5"
    assert spark.conf.get(config_key, None) is None


def test_repeated_high_cardinality_strings_are_dictionary_encoded(spark, table):
    table.replace(
        spark.range(200_000, numPartitions=1).select(
            md5(expr("STRING(id DIV 4)")).alias("name")
        )
    )
    (file,) = Path(table.path).rglob("*.parquet")
    assert (
        pq.read_metadata(file).row_group(0).column(0).total_uncompressed_size
        < 50_000 * 48
    )
