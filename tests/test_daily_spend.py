"""Streaming daily totals bucket resources into shared state rows, accessed once per affected year in a micro-batch."""

from spendloom.schema import UPDATE_SCHEMA
from spendloom.sources.inputs import stream_updates
from spendloom.streaming.charges import DailySpend
from tests.builders import day, spark_settings, update, write_parquet
from tests.comparison import assert_rows


def test_restatements_across_many_months_update_one_state_row_per_year(spark, tmp_path):
    job = DailySpend(spark, tmp_path / "output")
    team = ' é"quipe\\,\n'
    dates = range(0, 400, 10)
    initial = [update(date, 0, 1.0, date, team) for date in dates]
    restated = [
        update(2**53 + 2 * date + tiebreaker, 1, 2.0 + tiebreaker, date, team)
        for date in dates
        for tiebreaker in (1, 0)
    ]
    for batch_id, records in enumerate((initial, restated + initial)):
        write_parquet(
            tmp_path / "cost_updates.parquet" / f"{batch_id}.parquet",
            records,
            UPDATE_SCHEMA,
        )
        with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            query = job.start(stream_updates(spark, tmp_path))
            query.awaitTermination()
        assert sorted(
            op.numRowsUpdated for op in query.lastProgress.stateOperators
        ) == [2, len(dates)]
    assert_rows(
        job.result(), [(day(date), team, "Compute", 1, 3.0, 50) for date in dates]
    )


def run_and_get_retraction_progress(
    job: DailySpend, data_dir, file_stem: str, records, num_partitions: int = 2
):
    """Run the job on a new input file and return progress for the stateful operator that retracts restated amounts."""
    write_parquet(
        data_dir / "cost_updates.parquet" / f"{file_stem}.parquet",
        records,
        UPDATE_SCHEMA,
    )
    conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
    }
    with spark_settings(job.spark, conf):
        query = job.start(stream_updates(job.spark, data_dir))
        query.awaitTermination()
    (progress,) = (
        op
        for op in query.lastProgress.stateOperators
        if op.operatorName == "applyInPandasWithState"
    )
    return progress


def test_resources_sharing_state_buckets_are_restated_independently(spark, tmp_path):
    job = DailySpend(spark, tmp_path / "output")
    resource_ids = range(1000)
    initial = [
        update(2 * n + date, 1, float(n), date, name=f"vm-{n}")
        for n in resource_ids
        for date in (0, 1)
    ]
    assert (
        run_and_get_retraction_progress(job, tmp_path, "first", initial).numRowsUpdated
        == 64
    )
    assert (
        run_and_get_retraction_progress(
            job, tmp_path, "repeated", initial
        ).numRowsUpdated
        == 0
    )
    nulled = [
        update(3000 + n, 2, None, 0, name=f"vm-{n}", utilization=None)
        for n in resource_ids[::2]
    ]
    stale = [update(5000 + n, 0, 9.0, 1, name=f"vm-{n}") for n in resource_ids]
    added = [
        update(7000 + n, 0, 1.0, 0, "borealis", name=f"vm-{n}") for n in resource_ids
    ]
    assert (
        run_and_get_retraction_progress(
            job, tmp_path, "later", added + nulled + stale
        ).numRowsTotal
        == 64
    )
    totals = [
        (0, "atlas", sum(resource_ids[1::2])),
        (1, "atlas", sum(resource_ids)),
        (0, "borealis", 1000),
    ]
    assert_rows(
        job.result(),
        [
            (day(date), team, "Compute", 1000, float(cost), 50)
            for date, team, cost in totals
        ],
    )


def test_restart_with_different_shuffle_partitions_recovers_state(spark, tmp_path):
    for version, num_partitions in enumerate((2, 3)):
        job = DailySpend(spark, tmp_path / "output")
        records = [
            update(100 * version + n, version, 1.0 + version, 0, name=f"vm-{n}")
            for n in range(100)
        ]
        run_and_get_retraction_progress(
            job, tmp_path, str(version), records, num_partitions
        )
    assert_rows(job.result(), [(day(0), "atlas", "Compute", 100, 200.0, 50)])
