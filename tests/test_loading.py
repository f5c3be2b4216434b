"""Test loading directories of CSV exports, using synthetic files with deliberately corrupted lines."""

import gzip
from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id, substring_index

from spendloom.plans import warehouse as outputs
from spendloom.plans.deliveries import compare_deliveries, reload_deliveries
from spendloom.plans.loading import load_costs, load_raw_costs, report_rejected_lines
from spendloom.schema import INPUT_SCHEMAS
from spendloom.sources.cost_lines import normalize_costs
from spendloom.sources.export_files import ExportFiles, with_line_numbers, read_text
from spendloom.sources.raw_lines import column_names
from tests.builders import (
    HEADER,
    SimulatedStop,
    charge,
    make_costs_df,
    csv_line,
    make_df,
    timestamp_at_hour,
    spark_settings,
    stop_before_committing,
    write_files,
)
from tests.comparison import assert_rows

VALID_LINE = csv_line(charge())


def file_name():
    return substring_index("source", "/", -1)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, any_size):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    input_dir = write_files(
        tmp_path, {"long.csv": lines, "nested/first_line=702/short.csv": lines[:3]}
    )
    with spark_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        with ExportFiles(read_text(spark, input_dir)).parsed(
            lambda df, _: df
        ) as parsed:
            actual = (
                with_line_numbers(parsed, parsed)
                .select(file_name(), "line_no", "line")
                .collect()
            )
    expected = [("long.csv", *line) for line in enumerate(lines[1:], 2)]
    assert sorted(actual) == expected + [
        ("short.csv", 702, lines[1]),
        ("short.csv", 703, lines[2]),
    ]


def test_large_compressed_file_is_repartitioned(spark, tmp_path, as_if_huge):
    (tmp_path / "whole.csv.gz").write_bytes(gzip.compress(b"same line\n" * 4000))
    files = ExportFiles(read_text(spark, tmp_path))
    with files.parsed(
        lambda df, _: df.withColumn("task", spark_partition_id())
    ) as parsed:
        assert_rows(
            with_line_numbers(parsed, parsed).select("line_no"),
            [(line_no,) for line_no in range(2, 4001)],
        )
        assert (
            max(count for _, count in parsed.groupBy("task").count().collect()) < 1000
        )


def test_each_file_is_parsed_using_its_own_header(tmp_path, warehouse, any_size):
    files = {
        "plain.csv": [HEADER, VALID_LINE, "", VALID_LINE, 'NA,"",N/A,"null",NaN,,,,'],
        "shuffled.csv": [
            'zone,"cost",quarter,month,is_weekend,utilization,resource_name,resource_category,team,date',
            'x,1.005,q9,1.25e1,TRUE,65.5,"a,""b""",Queue, atlas ,2024-01-01',
        ],
        "header only.csv": [HEADER],
        "nothing.csv": [],
    }
    reordered = charge(
        1.0, 0, " atlas ", "Queue", 'a,"b"', 66, is_weekend=True, month=12, quarter="q9"
    )
    assert_rows(
        load_costs(write_files(tmp_path / "in", files), warehouse),
        [charge(), charge(), (None,) * 9, reordered],
    )
    assert warehouse.table(outputs.REJECTED_LINES).read().isEmpty()


def test_invalid_lines_are_quarantined_with_location_and_reason(tmp_path, warehouse):
    errors = {
        VALID_LINE[:-3]: ("malformed", None),
        VALID_LINE + ",": ("malformed", None),
        VALID_LINE.replace("Q1", '"Q1'): ("malformed", None),
        " ": ("malformed", None),
        HEADER: ("bad_value", "date"),
        csv_line(charge("$41.20", utilization="high")): ("bad_value", "cost"),
        csv_line(charge("1e999")): ("bad_value", "cost"),
        csv_line(charge(utilization="3e9")): ("bad_value", "utilization"),
        csv_line(charge(is_weekend="yes")): ("bad_value", "is_weekend"),
        csv_line(charge(month=" 1")): ("bad_value", "month"),
    }
    files = {
        "a.csv": [HEADER, "", *errors],
        "b.csv": [HEADER.replace("cost", "Cost"), '"'],
        "c.csv": ["", VALID_LINE],
    }
    assert load_costs(write_files(tmp_path / "in", files), warehouse).isEmpty()

    expected = [
        ("a.csv", line_no, *errors[line], line)
        for line_no, line in enumerate(errors, 3)
    ]
    expected += [
        ("b.csv", 2, "missing_column", "cost", '"'),
        ("c.csv", 2, "missing_column", "date", VALID_LINE),
    ]
    assert_rows(
        warehouse.table(outputs.REJECTED_LINES)
        .read()
        .withColumn("source", file_name()),
        expected,
    )


def test_load_handles_gzip_bom_and_crlf(tmp_path, warehouse):
    input_dir = tmp_path / "in"
    content = f"\ufeff{HEADER}\r\n{VALID_LINE}\r\n".encode()
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(content)
    (input_dir / "b.csv.gz").write_bytes(gzip.compress(content))
    assert_rows(load_costs(input_dir, warehouse), [charge()] * 2)


def test_loaded_and_rejected_lines_are_disjoint_and_complete_with_bom(
    spark, tmp_path, warehouse
):
    lines = [
        f"\ufeff{HEADER}",
        VALID_LINE,
        "",
        "broken",
        csv_line(charge(name='vm "blue" 1')),
        csv_line(charge("free")),
    ]
    loaded = load_costs(write_files(tmp_path / "in", {"a.csv": lines}), warehouse)
    assert_rows(loaded, [charge(), charge(name='vm "blue" 1')])

    numbered_lines = [(7, *line) for line in enumerate(lines, 1)]
    archive = make_df(
        spark, [*numbered_lines, (8, 2, VALID_LINE)], INPUT_SCHEMAS["cost_file_lines"]
    )
    assert_rows(
        report_rejected_lines(
            archive,
            make_df(
                spark, [(7, "a.csv", timestamp_at_hour(0))], INPUT_SCHEMAS["cost_files"]
            ),
            warehouse,
        ),
        [
            (7, 4, "a.csv", "malformed", None, "broken"),
            (7, 6, "a.csv", "bad_value", "cost", lines[5]),
            (8, 2, None, "missing_column", "date", VALID_LINE),
        ],
    )


def test_load_fully_overwrites_previous_load(tmp_path, warehouse):
    load_costs(
        write_files(tmp_path / "old", {"a.csv": [HEADER, VALID_LINE, "broken"]}),
        warehouse,
    )
    assert load_costs(write_files(tmp_path / "new", {}), warehouse).isEmpty()
    assert warehouse.table(outputs.REJECTED_LINES).read().isEmpty()


def test_raw_load_keeps_every_column_and_infers_its_type(tmp_path, warehouse, any_size):
    files = {
        "a.csv": [
            "id,cost,flag,date,unit.`price`",
            "1,2,true,2024-01-01,NA",
            '+2,"3",FALSE,,',
            "3,short",
            '4,",,,',
        ],
        "b.csv": ["cost,Cost,id,huge,", "1e3, 7,null,9223372036854775808,x"],
        "c.csv": ["unused"],
    }
    assert_rows(
        load_raw_costs(write_files(tmp_path / "in", files), warehouse),
        [
            ("id", "bigint", 3, 2),
            ("cost", "double", 3, 3),
            ("Cost", "string", 3, 1),
            ("flag", "boolean", 3, 2),
            ("date", "string", 3, 1),
            ("unit.`price`", "string", 3, 0),
            ("huge", "double", 3, 1),
            ("", "string", 3, 1),
            ("unused", "string", 3, 0),
        ],
    )
    assert_rows(
        warehouse.table(outputs.RAW_COSTS).read().select("id", "flag"),
        [(1, True), (2, False), (None, None)],
    )
    assert_rows(
        warehouse.table(outputs.MALFORMED_LINES).read().drop("source"),
        [(4, "3,short"), (5, '4,",,,')],
    )


def test_raw_load_skips_bom_prefixed_header_and_keeps_repeated_header_as_data(
    tmp_path, warehouse
):
    load_raw_costs(
        write_files(tmp_path / "in", {"a.csv": ["\ufeff\ufeffa,b", "1,2", "a,b", ""]}),
        warehouse,
    )
    assert_rows(warehouse.table(outputs.RAW_COSTS).read(), [("1", "2"), ("a", "b")])
    assert warehouse.table(outputs.MALFORMED_LINES).read().isEmpty()


def test_column_names_handles_very_wide_header(spark, tmp_path):
    names = [f"tag_{index}" for index in range(12_000)]
    assert (
        column_names(
            ExportFiles(
                read_text(spark, write_files(tmp_path, {"a.csv": [",".join(names)]}))
            )
        )
        == names
    )


def test_raw_load_of_empty_directory_has_no_columns(tmp_path, warehouse):
    assert load_raw_costs(write_files(tmp_path / "in", {}), warehouse).collect() == []


def test_normalize_costs_conforms_to_schema_and_raises_on_invalid_values(spark):
    raw_columns = {"cost": lit(2.005), "utilization": lit("NA"), "zone": lit(1)}
    raw_costs = make_costs_df(spark, [charge()]).withColumns(raw_columns)
    assert_rows(normalize_costs(raw_costs), [charge(2.01, utilization=None)])
    with pytest.raises(
        PySparkException, match="utilization cannot hold the value high"
    ):
        normalize_costs(raw_costs.withColumn("utilization", lit("high"))).collect()


class TestDeliveries:
    DELIVERIES = {
        1: (
            "march.csv",
            timestamp_at_hour(-800),
            [HEADER, csv_line(charge(1.0)), "broken"],
        ),
        2: (
            "march.csv",
            timestamp_at_hour(5),
            [HEADER, csv_line(charge(2.0)), csv_line(charge(2.0))],
        ),
        3: ("march.csv", timestamp_at_hour(9), ["date,cost", "2024-01-01,3"]),
        4: ("april.csv", timestamp_at_hour(900), [HEADER, csv_line(charge(4.0))]),
        5: ("april.csv", timestamp_at_hour(900), [HEADER]),
        6: ("may.csv", timestamp_at_hour(1), []),
    }

    def deliver(self, warehouse, landing_dir, *file_ids, without_files=()):
        files = {
            f"file_id={file_id}/export.csv": self.DELIVERIES[file_id][2]
            for file_id in file_ids
        }
        entries = [
            (file_id, *self.DELIVERIES[file_id][:2])
            for file_id in (*file_ids, *without_files)
        ]
        manifest = make_df(warehouse.spark, entries, INPUT_SCHEMAS["cost_files"])
        return reload_deliveries(
            write_files(landing_dir, files | {"unlisted.csv": [HEADER, VALID_LINE]}),
            manifest,
            warehouse,
        )

    @pytest.mark.parametrize(
        "batches", list(permutations([(1, 5), (2, 6), (3, 4)]))[::3]
    )
    def test_keeps_latest_valid_delivery_regardless_of_batch_order(
        self, tmp_path, warehouse, batches
    ):
        for index, batch in enumerate(batches):
            report = self.deliver(warehouse, tmp_path / str(index), *batch)
        assert_rows(
            report,
            [
                ("march.csv", 3, 2, 2, 4.0),
                ("april.csv", 2, 5, 0, 0.0),
                ("may.csv", 1, None, 0, 0.0),
            ],
        )
        assert warehouse.table(outputs.REJECTED_DELIVERY_LINES).read().isEmpty()

    def test_interrupted_reload_resumes_without_rewriting_other_partitions(
        self, tmp_path, warehouse, monkeypatch
    ):
        table = warehouse.table(outputs.DELIVERED_COSTS)
        self.deliver(warehouse, tmp_path / "first", 1, 4)
        unaffected_partition = table.folders()["2025-01"]
        with stop_before_committing(monkeypatch, outputs.DELIVERIES), pytest.raises(
            SimulatedStop
        ):
            self.deliver(warehouse, tmp_path / "second", 2)
        report = self.deliver(warehouse, tmp_path / "second", 2)
        assert_rows(report, [("march.csv", 2, 2, 2, 4.0), ("april.csv", 1, 4, 1, 4.0)])
        assert table.folders()["2025-01"] == unaffected_partition

    def test_interrupted_reload_leaves_no_stale_rows_when_superseded(
        self, tmp_path, warehouse, monkeypatch
    ):
        with stop_before_committing(monkeypatch, outputs.DELIVERIES), pytest.raises(
            SimulatedStop
        ):
            self.deliver(warehouse, tmp_path / "older", 1)
        self.deliver(warehouse, tmp_path / "newer", 2)
        assert_rows(
            self.deliver(warehouse, tmp_path / "older", 1),
            [("march.csv", 2, 2, 2, 4.0)],
        )

    def test_manifest_can_list_late_arriving_or_archived_files(
        self, tmp_path, warehouse
    ):
        self.deliver(warehouse, tmp_path / "first", 2, without_files=[4])
        report = self.deliver(warehouse, tmp_path / "second", 1, 4, without_files=[2])
        assert_rows(report, [("march.csv", 2, 2, 2, 4.0), ("april.csv", 1, 4, 1, 4.0)])

    def test_processed_delivery_files_are_not_reread(self, tmp_path, warehouse):
        self.deliver(warehouse, tmp_path / "landing", 1)
        (tmp_path / "landing" / "file_id=1" / "unreadable.csv.gz").write_text(
            "not compressed at all"
        )
        assert_rows(
            self.deliver(warehouse, tmp_path / "landing", 1, 2),
            [("march.csv", 2, 2, 2, 4.0)],
        )

    def test_compares_consecutive_valid_deliveries(self, spark, any_size):
        deliveries = self.DELIVERIES | {
            0: (
                "march.csv",
                timestamp_at_hour(10),
                [HEADER, csv_line(charge(2.0)), csv_line(charge(0.5))],
            )
        }
        lines = [
            (file_id, *line)
            for file_id, (*_, content) in deliveries.items()
            for line in enumerate(content, 1)
        ]
        manifest = [
            (file_id, name, landed_at)
            for file_id, (name, landed_at, _) in deliveries.items()
        ]
        changes = compare_deliveries(
            make_df(spark, lines, INPUT_SCHEMAS["cost_file_lines"]),
            make_df(spark, manifest, INPUT_SCHEMAS["cost_files"]),
        )
        march_changes = [
            ("march.csv", 2, 1, 0, 2, 1, 3.0),
            ("march.csv", 0, 2, 1, 1, 1, -1.5),
        ]
        assert_rows(changes, [*march_changes, ("april.csv", 5, 4, 0, 0, 1, -4.0)])
