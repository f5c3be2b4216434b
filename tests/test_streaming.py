"""Test that streaming results match batch results regardless of arrival order, batch size and restarts."""

import os
import shutil
import time
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from spendloom.cli import FEED_JOBS
from spendloom.queries import streams_sql
from spendloom.schema import INPUT_SCHEMAS, UPDATE_SCHEMA
from spendloom.sources.export_files import stream_text
from spendloom.sources.inputs import read_updates, stream_updates
from spendloom.streaming.charges import BudgetAlerts, CurrentCharges, DailySpend
from spendloom.streaming.files import LandedFiles
from spendloom.streaming.job import KeyedSink, StreamJob
from spendloom.streaming.monitors import AnomalyAlerts, FeedLateness, SilentResources
from tests.builders import (
    HEADER,
    SimulatedStop,
    charge,
    make_costs_df,
    csv_line,
    day,
    make_df,
    timestamp_at_hour,
    spark_settings,
    stop_before_committing,
    update,
    write_files,
    write_parquet,
)
from tests.comparison import assert_matches_sql, assert_rows

# Job name -> (output columns absent from the reference query, reference SQL).
JOB_CASES = {
    "current-charges": ([], streams_sql.STREAM_UPSERT_COSTS),
    "daily-spend": ([], streams_sql.STREAM_DAILY_SPEND),
    "budget-alerts": ([], streams_sql.STREAM_BUDGET_ALERTS),
    "anomaly-alerts": (["received_at"], streams_sql.STREAM_ANOMALY_ALERTS),
    "feed-lateness": ([], streams_sql.STREAM_FEED_LATENESS),
    "silent-resources": ([], streams_sql.STREAM_SILENT_RESOURCES),
}


@pytest.fixture(autouse=True)
def few_state_stores(spark) -> Iterator[None]:
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def feed(data_dir: Path, name: str, records) -> None:
    """Add a Parquet file to the update feed atomically, as required of producers."""
    (data_dir / "cost_updates.parquet").mkdir(parents=True, exist_ok=True)
    shutil.move(
        write_parquet(data_dir / f"{name}.parquet", records, UPDATE_SCHEMA),
        data_dir / "cost_updates.parquet",
    )


def restart_with_batch(job: StreamJob, records) -> DataFrame:
    """Write the records to a new input file, restart the job and return its result."""
    data_dir = Path(job.output_dir).with_name("input")
    feed(data_dir, uuid.uuid4().hex, records)
    return job.catch_up(stream_updates(job.spark, data_dir))


@pytest.mark.parametrize("name", JOB_CASES)
def test_matches_batch_result_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    extra_columns, sql = JOB_CASES[name]
    records = read_updates(spark, awkward_dir).collect()
    original_upsert = KeyedSink.upsert

    def start_and_catch_up() -> DataFrame:
        job = FEED_JOBS[name](spark, awkward_dir, tmp_path / "output")
        return job.catch_up(stream_updates(spark, tmp_path, files_per_batch=1))

    def upsert_then_crash(*args) -> None:
        original_upsert(*args)
        raise SimulatedStop

    feed(tmp_path, "first", records[:300])
    start_and_catch_up()
    feed(tmp_path, "second", records[250:600])
    feed(tmp_path, "third", records[600:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="SimulatedStop"
    ):
        patch.setattr(KeyedSink, "upsert", upsert_then_crash)
        start_and_catch_up()
    assert_matches_sql(start_and_catch_up().drop(*extra_columns), awkward_dir, sql)


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


@pytest.mark.parametrize("name", JOB_CASES)
def test_small_batch_writes_incrementally_without_reading_existing_output(
    spark, medium_dir, tmp_path, name
):
    (extra_columns, sql), output_dir = JOB_CASES[name], tmp_path / "output"
    job = FEED_JOBS[name](spark, medium_dir, output_dir)
    records = read_updates(spark, medium_dir).collect()
    restart_with_batch(job, records[:-50])
    count_before = count_parquet_rows(output_dir)
    backups = {file: file.read_bytes() for file in output_dir.rglob("*.parquet")}
    # Corrupt the existing output while the batch runs so that any attempt to read it fails.
    for file in backups:
        file.write_bytes(b"unreadable")
    restart_with_batch(job, records[-50:])
    for file, content in backups.items():
        file.write_bytes(content)
    assert count_parquet_rows(output_dir) - count_before <= 50
    assert_matches_sql(job.result().drop(*extra_columns), medium_dir, sql)


@pytest.mark.parametrize(
    ("job_class", "entries"), [(CurrentCharges, 5), (DailySpend, 6)]
)
def test_state_size_is_constant_when_same_charges_are_restated(
    spark, tmp_path, job_class, entries
):
    for batch_id in range(4):
        feed(
            tmp_path,
            str(batch_id),
            [
                update(5 * batch_id + date, batch_id, batch_id, date)
                for date in range(5)
            ],
        )
    job = job_class(spark, tmp_path / "output")
    settings_before = spark.conf.getAll
    query = job.start(stream_updates(spark, tmp_path, files_per_batch=1))
    query.awaitTermination()
    state_row_counts = [
        sum(state.numRowsTotal for state in batch.stateOperators)
        for batch in query.recentProgress
    ]
    assert state_row_counts == [entries] * 4 and spark.conf.getAll == settings_before
    assert [row[4] for row in job.result().collect()] == [3] * 5


def test_records_with_incomplete_keys_are_quarantined_once(spark, tmp_path):
    job = CurrentCharges(spark, tmp_path / "output")
    invalid_records = [update(1, 0, team=None), update(2, 1, team=None)]
    assert job.result().isEmpty()
    restart_with_batch(job, [*invalid_records, update(3, 0)])
    assert_rows(
        restart_with_batch(job, invalid_records[:1]).select("update_id"), [(3,)]
    )
    assert_rows(job.quarantine(), invalid_records)


def test_lateness_metrics_accumulate_across_batches(spark, tmp_path):
    job = FeedLateness(spark, tmp_path / "output")
    late_record = update(2, 0.5, 0.1, "2024-11-29")
    restart_with_batch(
        job, [update(1, 0, 7.0, "2024-11-30"), late_record, update(3, 1, 9.0, None)]
    )
    hourly_df = restart_with_batch(
        job,
        [
            late_record,
            update(4, 0.9, 0.2, "2024-11-21"),
            update(5, 2, 4.0, "2024-12-03"),
        ],
    )
    assert_rows(
        hourly_df.drop("resource_category"),
        [
            (timestamp_at_hour(0), 3, 2, 0.3, 10),
            (timestamp_at_hour(1), 1, 0, 0.0, None),
            (timestamp_at_hour(2), 1, 0, 0.0, -2),
        ],
    )


def test_restatement_replaces_previous_charge_in_daily_total(spark, tmp_path):
    job = DailySpend(spark, tmp_path / "output")
    restart_with_batch(
        job,
        [
            update(1, 1, 10.0),
            update(2, 1, 5.0, name="vm-2"),
            update(3, 1, 1.0, 1),
            update(4, 1, 1.0, 2),
        ],
    )
    null_update = update(7, 1, None, 2, utilization=None)
    summary_df = restart_with_batch(
        job,
        [
            update(5, 2, 7.5, utilization=None),
            update(6, 0, 99.0, name="vm-2"),
            null_update,
        ],
    )
    expected = [(day(0), 2, 12.5, 50), (day(1), 1, 1.0, 50), (day(2), 1, None, None)]
    assert_rows(summary_df.drop("team", "resource_category"), expected)


def test_budget_alert_is_raised_updated_and_retracted(spark, tmp_path):
    rates_df = make_df(
        spark, [("atlas", "Compute", 100.0)], INPUT_SCHEMAS["base_rates"]
    )
    job = BudgetAlerts(spark, tmp_path / "output", rates_df)
    steps = [
        (update(1, 1, 100.0, 9), []),
        (update(2, 2, 0.01, 20), [(100.01, day(20))]),
        (update(3, 3, 0.01, 2), [(100.02, day(9))]),
        (update(4, 4, None, 9), []),
    ]
    for record, expected_alerts in steps:
        assert_rows(
            restart_with_batch(job, [record]).select("month_cost", "crossed_on"),
            expected_alerts,
        )


def test_monthly_budgets_for_a_year_use_one_state_row_per_resource(spark, tmp_path):
    rates_df = make_df(
        spark, [("atlas", "Compute", 100.0)], INPUT_SCHEMAS["base_rates"]
    )
    job = BudgetAlerts(spark, tmp_path / "output", rates_df)
    monthly_updates = [
        update(month, 0, 89.0 + month, f"2024-{month:02d}-09") for month in range(1, 13)
    ]
    feed(
        tmp_path,
        "year",
        [
            *monthly_updates,
            update(20, 0, 1e18, "2024-12-02"),
            update(21, 0, -1e18, "2024-12-20"),
        ],
    )
    query = job.start(stream_updates(spark, tmp_path))
    query.awaitTermination()
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [1, 12]
    assert_rows(
        job.result().select("month_cost", "crossed_on"), [(101.0, day("2024-12-02"))]
    )


def test_reporting_gap_is_opened_closed_shortened_and_retracted(spark, tmp_path):
    job = SilentResources(spark, tmp_path / "output")
    steps = [
        ([update(1, 0), update(2, 72, team=None)], []),
        ([update(3, 72.001, team=None)], [(timestamp_at_hour(0), None)]),
        ([update(4, 100)], [(timestamp_at_hour(0), timestamp_at_hour(100))]),
        ([update(5, 20)], [(timestamp_at_hour(20), timestamp_at_hour(100))]),
        ([update(6, 28)], []),
    ]
    with spark_settings(spark, {"spark.sql.session.timeZone": "Australia/Sydney"}):
        for records, expected_gaps in steps:
            assert_rows(
                restart_with_batch(job, records).select("last_heard", "resumed_at"),
                expected_gaps,
            )


def test_restart_reuses_initial_baselines(spark, tmp_path):
    AnomalyAlerts(
        spark,
        tmp_path / "output",
        make_costs_df(spark, [charge(9.0), charge(10.0), charge(11.0)]),
    )
    job = AnomalyAlerts(
        spark, tmp_path / "output", make_costs_df(spark, [charge(1.0), charge(900.0)])
    )
    alerts_df = restart_with_batch(
        job, [update(1, 0, 12.0), update(2, 0, 13.0), update(3, 0, 13.01)]
    )
    assert_rows(
        alerts_df.select("update_id", "z_score", "severity"),
        [(2, 3.0, "WARNING"), (3, 3.01, "CRITICAL")],
    )


def test_alert_is_written_once_despite_duplicate_records_and_batch_replay(
    spark, tmp_path
):
    job = AnomalyAlerts(
        spark,
        tmp_path / "output",
        make_costs_df(spark, [charge(9.0), charge(10.0), charge(11.0)]),
    )
    job.store(restart_with_batch(job, [update(1, 0, 20.0)] * 2), batch_id=0)
    restart_with_batch(job, [update(1, 0, 20.0)])
    assert count_parquet_rows(tmp_path / "output" / "anomaly_alerts") == 1


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    job = CurrentCharges(spark, tmp_path / "output")
    feed(tmp_path, "first", [update(1, 0, 5.0)])
    query = job.start(stream_updates(spark, tmp_path), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        feed(tmp_path, "second", [update(2, 1, 6.0)])
        deadline = time.monotonic() + 60
        while job.result().first().update_id == 1 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result().select("cost"), [(6.0,)])


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    job = CurrentCharges(spark, tmp_path / "output")
    feed(tmp_path, "new", [update(1, 0, 5.0)])
    job.catch_up(stream_updates(spark, tmp_path))
    feed(tmp_path, "restored", [update(2, 1, 6.0)])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        tmp_path / "cost_updates.parquet" / "restored.parquet",
        (one_year_ago, one_year_ago),
    )
    job.catch_up(stream_updates(spark, tmp_path))
    assert_rows(job.result().select("cost"), [(6.0,)])


def test_files_are_ingested_exactly_once_despite_crash(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    reversed_header = ",".join(reversed(HEADER.split(",")))

    def start_and_catch_up() -> LandedFiles:
        job = LandedFiles(spark, tmp_path / "output")
        job.catch_up(stream_text(spark, landing_dir, files_per_batch=2))
        return job

    # The "broken" lines are deliberately malformed and should be rejected.
    write_files(
        landing_dir,
        {
            "file_id=1/a.csv": [
                HEADER,
                csv_line(charge(1.5)),
                csv_line(charge(1.5)),
                "broken",
            ]
        },
    )
    start_and_catch_up()
    new_files = {
        "file_id=2/a.csv": [reversed_header, csv_line(charge(2.0)[::-1]), "broken", ""],
        "file_id=3/b.csv": [HEADER],
        "file_id=4/c.csv": ["date", "2024-01-01"],
    }
    write_files(landing_dir, new_files)
    with stop_before_committing(monkeypatch, "rejected_lines"), pytest.raises(
        StreamingQueryException
    ):
        start_and_catch_up()

    manifest_df = make_df(
        spark,
        [(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "d")],
        "file_id long, file_name string",
    )
    assert_rows(
        start_and_catch_up().report(manifest_df),
        [
            (1, "a", 2, 1, 3.0),
            (2, "a", 1, 1, 2.0),
            (3, "b", 0, 0, 0.0),
            (4, "c", 0, 1, 0.0),
            (5, "d", 0, 0, 0.0),
        ],
    )


def test_replayed_file_batch_creates_no_duplicates(spark, tmp_path):
    job = LandedFiles(spark, tmp_path)
    for batch_id in (0, 1, 1):
        lines = [
            (f"{batch_id}.csv", 0, line)
            for line in (HEADER, csv_line(charge(batch_id)))
        ]
        job.store(
            make_df(spark, lines, "source string, block long, line string").coalesce(1),
            batch_id,
        )
    assert_rows(job.costs.read().select("cost"), [(0,), (1,)])
