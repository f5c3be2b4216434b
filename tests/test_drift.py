"""Drift between stored and new charges matches a brute-force Kolmogorov-Smirnov statistic."""

import random
from statistics import fmean

from spendloom import cli
from spendloom.operators.drift import measure_drift
from spendloom.schema import COST_SCHEMA
from spendloom.sources.stored import StoredTable
from tests.builders import (
    HEADER,
    charge,
    make_costs_df,
    csv_line,
    write_files,
    write_parquet,
)
from tests.comparison import assert_rows


def reference_drift(stored: list[tuple], new: list[tuple]) -> list[tuple]:
    report = []
    for category in {row[2] for row in stored + new}:
        for measure, col_index in (("cost", 4), ("utilization", 5)):
            samples = [
                [row[col_index] for row in rows if row[2] == category]
                for rows in (stored, new)
            ]
            stored_values, new_values = (
                [value for value in sample if value is not None] for sample in samples
            )
            cdf_diffs = [
                abs(
                    fmean(value <= threshold for value in stored_values)
                    - fmean(value <= threshold for value in new_values)
                )
                for threshold in stored_values + new_values
                if stored_values and new_values
            ]
            means = [
                fmean(sample) if sample else None
                for sample in (stored_values, new_values)
            ]
            null_counts = [sample.count(None) for sample in samples]
            report.append(
                (
                    category,
                    measure,
                    *map(len, samples),
                    *null_counts,
                    *means,
                    max(cdf_diffs, default=None),
                )
            )
    return report


def test_drift_handles_credits_flat_fees_nulls_and_unmatched_categories(
    spark, any_size
):
    rng = random.Random(1)

    def make_random_charges(count: int, scale: int) -> list[tuple]:
        costs = (
            rng.choice([None, 9.99, -0.0, rng.randint(-50, 900 * scale) / 100])
            for _ in range(count)
        )
        categories = rng.choices(["Compute", None], k=count)
        return [
            charge(cost, None, category=category, utilization=rng.randint(-5, 99))
            for cost, category in zip(costs, categories)
        ]

    stored = [
        *make_random_charges(600, 1),
        charge(category="retired"),
        charge(category="unmeasured"),
    ]
    new = [
        *make_random_charges(200, 2),
        charge(1e300, category="added"),
        charge(category="unmeasured", utilization=None),
    ]
    assert_rows(
        measure_drift(make_costs_df(spark, stored), make_costs_df(spark, new)),
        reference_drift(stored, new),
    )


def test_saved_report_shows_drift_for_valid_rows_exported_in_cents(spark, tmp_path):
    stored = [charge(float(cost), utilization=cost) for cost in (1, 2, 3)]
    costs_path = write_parquet(tmp_path / "costs.parquet", stored, COST_SCHEMA)
    # The "broken" line is deliberately malformed and should be rejected.
    lines = [
        HEADER,
        "broken",
        *[csv_line(charge(100 * cost, utilization=cost)) for cost in (1, 2, 3)] * 2,
    ]
    cli.drift(
        spark,
        costs_path,
        write_files(tmp_path / "in", {"a.csv": lines}),
        tmp_path / "report",
    )
    assert_rows(
        StoredTable(spark, tmp_path / "report").read(),
        [
            ("Compute", "cost", 3, 6, 0, 0, 2.0, 200.0, 1.0),
            ("Compute", "utilization", 3, 6, 0, 0, 2.0, 2.0, 0.0),
        ],
    )
    assert_rows(spark.read.parquet(costs_path), stored)
