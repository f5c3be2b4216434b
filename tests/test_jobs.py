"""Verify batch job outputs, including idempotent reruns and recovery from interrupted runs."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from spendloom.operators.digest import DigestViews, build_spend_digest
from spendloom.operators.views import monthly_cost_trend
from spendloom.plans import catalog, cost_run, incremental, publishing
from spendloom.plans import warehouse as outputs
from spendloom.queries.updates_sql import UPSERT_COST_UPDATES
from spendloom.sources.csv_export import CsvExport
from spendloom.sources.inputs import read_costs, read_updates, table_path
from tests.builders import (
    HEADER,
    SimulatedStop,
    charge,
    make_costs_df,
    csv_line,
    stop_before_committing,
    update,
    make_updates_df,
    write_files,
)
from tests.comparison import assert_matches_sql, assert_rows

CHARGES = [
    *(charge(400.0, date, utilization=10) for date in range(11)),
    charge(4000.0, 40, utilization=10),
]
CONTROL_TOTALS = [
    ("table", 12, 8400),
    ("snapshot", 12, 8400),
    ("quarantine", 1, None),
    ("digest", 4, None),
    ("VW_DAILY_COST_SUMMARY", 12, 8400),
    ("VW_MONTHLY_COST_TREND", 2, 8400),
    ("VW_TEAM_COST_SHARE", 1, 8400),
    ("VW_COST_ANOMALIES", 1, 4000),
    ("VW_UTILIZATION_EFFICIENCY", 1, 8400),
    ("VW_WEEKEND_VS_WEEKDAY", 2, 8400),
    ("VW_TOP_EXPENSIVE_DAYS", 10, 7600),
]


@pytest.fixture
def csv_dir(tmp_path) -> str:
    return write_files(
        tmp_path / "exports", {"a.csv": [HEADER, *map(csv_line, CHARGES), "cut off"]}
    )


def read_exported_records(export_dir: Path, view_name: str) -> list[list[list[str]]]:
    """Return the records of each CSV file exported for a view, parsed independently of Spark."""
    return [
        list(csv.reader(file.read_text().splitlines()))
        for file in sorted((export_dir / view_name).rglob("*.csv"))
    ]


def test_process_costs_is_idempotent(spark, csv_dir, warehouse):
    for _ in range(2):
        assert_rows(cost_run.process_costs(csv_dir, warehouse), [(12, 1, 1, 1)])
        assert_rows(warehouse.table(outputs.SNAPSHOT).read(), CHARGES)
    assert catalog.list_registered_names(spark) == ["cost_data", *sorted(catalog.VIEWS)]
    assert_rows(
        spark.sql("SELECT cost, severity FROM VW_COST_ANOMALIES"), [(4000, "CRITICAL")]
    )


def test_cost_above_int64_cents_loads_but_out_of_range_cost_fails_without_overwrite(
    spark, csv_dir, warehouse
):
    write_files(Path(csv_dir), {"b.csv": [HEADER, csv_line(charge("1e17"))]})
    assert_rows(cost_run.process_costs(csv_dir, warehouse), [(13, 1, 1, 1)])
    assert [
        row.view_cost for row in catalog.verify_views(spark).collect()
    ] == pytest.approx([1e17] * 7, rel=1e-12)

    write_files(Path(csv_dir), {"c.csv": [HEADER, csv_line(charge("-1e300"))]})
    with pytest.raises(ValueError, match="c.csv has a cost of"):
        cost_run.process_costs(csv_dir, warehouse)
    assert warehouse.table(outputs.COSTS).read().count() == 13


def test_pipeline_resumes_after_interruption_and_restarts_on_new_input(
    csv_dir, warehouse, monkeypatch
):
    for stage in (outputs.COSTS, outputs.SNAPSHOT, "VW_TEAM_COST_SHARE"):
        with stop_before_committing(monkeypatch, stage), pytest.raises(SimulatedStop):
            cost_run.run_cost_pipeline(csv_dir, warehouse)
    assert_rows(cost_run.run_cost_pipeline(csv_dir, warehouse), CONTROL_TOTALS)
    digest = build_spend_digest(DigestViews.of(make_costs_df(warehouse.spark, CHARGES)))
    assert_rows(warehouse.table(outputs.DIGEST).read(), digest.collect())
    rewritten = {
        path.parent.parent.name
        for path in Path(warehouse.root).rglob("versions/*2.json")
    }
    assert (
        rewritten <= {"rejected_lines"}
        and not Path(warehouse.path(outputs.EXPORTS), "_superseded").exists()
    )
    assert_rows(warehouse.table(outputs.LOAD_CHECKS).read(), [(12, 1, 1, 1)])

    write_files(Path(csv_dir), {"b.csv": [HEADER, csv_line(charge(0.5))]})
    totals = {
        name: cost
        for name, _, cost in cost_run.run_cost_pipeline(csv_dir, warehouse).collect()
    }
    assert (
        totals["table"] == totals["snapshot"] == totals["VW_TEAM_COST_SHARE"] == 8400.5
    )


def test_interrupted_publish_preserves_previous_snapshot(spark, warehouse, monkeypatch):
    publishing.publish_costs(make_costs_df(spark, CHARGES), warehouse)
    with stop_before_committing(monkeypatch, outputs.SNAPSHOT), pytest.raises(
        SimulatedStop
    ):
        publishing.publish_costs(make_costs_df(spark, [charge()]), warehouse)
    snapshot = warehouse.table(outputs.SNAPSHOT).read()
    assert_rows(snapshot, CHARGES)
    assert all(f"/{outputs.SNAPSHOT}/" in file for file in snapshot.inputFiles())


def test_view_exports_round_trip_and_overwrite_previous_exports(
    spark, awkward_dir, empty_dir, tmp_path, as_if_huge
):
    export_dir = tmp_path / "not" / "there" / "yet"
    costs = read_costs(spark, awkward_dir)
    publishing.export_views(spark, table_path(awkward_dir, "cost_data"), export_dir)
    for name, view in catalog.VIEWS.items():
        assert_rows(
            CsvExport(spark, export_dir, name).read(), view.build(costs).collect()
        )
    for name in ("VW_COST_ANOMALIES", "VW_TOP_EXPENSIVE_DAYS"):
        cost_idx = catalog.VIEWS[name].columns.index(catalog.VIEWS[name].cost_column)
        amounts = [
            float(record[cost_idx])
            for file in read_exported_records(export_dir, name)
            for record in file[1:]
        ]
        assert len(amounts) >= 10 and amounts == sorted(amounts, reverse=True)

    publishing.export_views(spark, table_path(empty_dir, "cost_data"), export_dir)
    for name, view in catalog.VIEWS.items():
        assert read_exported_records(export_dir, name) == [[list(view.columns)]]


def test_invalid_row_is_quarantined_once_with_all_failed_rules(spark, warehouse):
    valid_rows = [charge(0.01, utilization=0), charge(utilization=100)]
    invalid_row = charge(0.0, team=None, month=13)
    report = publishing.validate_costs(
        make_costs_df(spark, [*valid_rows, invalid_row]), warehouse
    )
    failed_rules = [
        "team_missing",
        "cost_not_positive",
        "month_range",
        "calendar_mismatch",
    ]
    assert_rows(warehouse.table(outputs.CLEAN_COSTS).read(), valid_rows)
    assert_rows(
        warehouse.table(outputs.FAILED_ROWS).read(), [(*invalid_row, failed_rules)]
    )
    assert_rows(
        report.filter("failed_rows > 0"),
        [(rule, 3, 1, 0.0) for rule in (*failed_rules, "any_rule")],
    )


def test_verify_views_detects_incorrect_or_missing_views(spark):
    name = "VW_UTILIZATION_EFFICIENCY"
    catalog.register_views(make_costs_df(spark, CHARGES))
    view = catalog.VIEWS[name].build(make_costs_df(spark, CHARGES[1:]))
    view.withColumn("efficiency_label", lit("Unheard of")).createOrReplaceTempView(name)
    assert_rows(
        catalog.verify_views(spark).filter("NOT reconciled"),
        [(name, 1, 1, 8000, 8400, False)],
    )

    view.drop("avg_utilization").createOrReplaceTempView(name)
    spark.catalog.dropTempView("VW_TEAM_COST_SHARE")
    with pytest.raises(ValueError, match=f"VW_TEAM_COST_SHARE, {name}"):
        catalog.verify_views(spark)


def test_merged_table_and_trend_are_independent_of_update_order(
    spark, awkward_dir, warehouse
):
    costs = read_costs(spark, awkward_dir)
    updates = read_updates(spark, awkward_dir)
    incremental.init_merged_table(costs, warehouse)
    incremental.init_monthly_trend(costs, warehouse)
    for remainder in (1, 0, 1):
        batch = updates.filter(col("update_id") % 2 == remainder)
        merged = incremental.upsert_updates(batch, warehouse)
        trend_changes = incremental.refresh_monthly_trend(merged, batch, warehouse)

    assert trend_changes.isEmpty()
    assert_matches_sql(merged.drop("received_at"), awkward_dir, UPSERT_COST_UPDATES)
    assert_rows(
        warehouse.table(outputs.MONTHLY_TREND).read(),
        monthly_cost_trend(merged).collect(),
    )
    assert_rows(
        warehouse.table(outputs.KEYLESS_UPDATES).read(),
        {row for row in updates.collect() if None in row[2:6]},
    )


def test_upsert_atomically_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(outputs.MERGED_COSTS)
    rows = [charge(1.0, 0), charge(2.0, 40), charge(3.0, 40)]
    updates = make_updates_df(
        spark, [update(7, 1, None, 40), update(8, 0, 5.0, 40), update(9, 0, 6.0, 70)]
    )
    incremental.init_merged_table(make_costs_df(spark, rows), warehouse)
    january_partition = table.folders()["2024-01"]

    with stop_before_committing(monkeypatch, outputs.MERGED_COSTS), pytest.raises(
        SimulatedStop
    ):
        incremental.upsert_updates(updates, warehouse)
    assert_rows(table.read().drop("update_id", "received_at"), rows)

    merged = incremental.upsert_updates(updates, warehouse)
    assert_rows(merged.select("cost", "update_id"), [(1, None), (None, 7), (6, 9)])
    assert table.folders()["2024-01"] == january_partition


def test_refresh_reuses_stored_trend_for_months_without_updates(spark, warehouse):
    history = [
        charge(100.0, 0),
        charge(100.0, 40),
        charge(100.0, 70),
        charge(100.0, 40, "untouched"),
    ]
    incremental.init_monthly_trend(make_costs_df(spark, history), warehouse)
    february_costs = make_costs_df(spark, [charge(50.0, 40)])
    trend_changes = incremental.refresh_monthly_trend(
        february_costs, make_updates_df(spark, [update(1, 0, 50.0, 40)]), warehouse
    )
    assert_rows(
        trend_changes.select("year_month", "new_mom_pct_change"),
        [("2024-02", -50.0), ("2024-03", 100.0)],
    )
    assert warehouse.table(outputs.MONTHLY_TREND).read().count() == 4
