"""Tests for the digest's exact text and the narrative report generated from the same metrics."""

import datetime

import pytest
from pyspark.sql.functions import col

from spendloom.operators import digest, narrative, views
from spendloom.plans import reporting
from spendloom.schema import COST_SCHEMA
from spendloom.sources.inputs import read_costs
from tests.builders import charge, make_costs_df, write_parquet
from tests.comparison import assert_rows

JANUARY, FEBRUARY = "2024-01-10", "2024-02-10"
CHARGES = [
    *[charge(100.0, JANUARY, "spiky", "Queue", None)] * 11,
    charge(10_637.5, JANUARY, "spiky", "Queue", None),
    charge(1199.0, JANUARY, None, "Storage", "disk-1", 20),
    charge(1202.0, JANUARY, None, "Storage", "disk-1", 21),
    *[charge(100.0, JANUARY, team) for team in "abcd"],
    *[
        charge(cost, FEBRUARY, team)
        for team, cost in zip("abcde", (110.25, 100.0, 99.96, 96.13, 7.0))
    ],
    charge(5000.0, "2024-01-31", "f"),
]


def make_digest(costs):
    return digest.build_spend_digest(digest.DigestViews.of(costs))


def make_narrative(costs):
    return narrative.build_spend_narrative(narrative.NarrativeViews.of(costs))


def test_digest_wording_order_and_rounding(spark):
    sections = sorted(make_digest(make_costs_df(spark, CHARGES)).collect())
    assert [(row.section, row.text.splitlines()) for row in sections] == [
        (
            "changes",
            [
                f"  - Compute Cost {change}%"
                for change in ("+10.2", "0.0", "-0.0", "-3.9")
            ],
        ),
        ("teams", ["  - spiky: $11,738", "  - f: $5,000", "  - None: $2,401"]),
        ("anomalies", ["  - spiky / None: $10,638 (z-score: 3.2, CRITICAL)"]),
        ("waste", ["  - disk-1 (None): avg cost $1,200/day, utilization 20%"]),
    ]


def test_digest_lines_are_numbered_per_section(spark):
    rows = [
        charge(10.0, JANUARY, "a"),
        charge(15.0, FEBRUARY, "a"),
        charge(2000.0, FEBRUARY, "b"),
    ]
    assert_rows(
        digest.build_digest_lines(digest.DigestViews.of(make_costs_df(spark, rows))),
        [
            (1, "changes", 1, "  - Compute Cost +50.0%"),
            (2, "teams", 1, "  - b: $2,000"),
            (2, "teams", 2, "  - a: $25"),
        ],
    )


def test_digest_has_four_sections_for_empty_input(spark):
    assert_rows(
        make_digest(make_costs_df(spark, [])),
        [
            (1, "changes", "  - No MoM data available"),
            (2, "teams", ""),
            (3, "anomalies", "  - No critical anomalies"),
            (4, "waste", "  - No overprovisioned resources"),
        ],
    )


def test_identical_monthly_changes_are_deduplicated_across_teams(spark):
    rows = [
        charge(cost, date, team)
        for team in "ab"
        for cost, date in ((10.0, JANUARY), (15.0, FEBRUARY))
    ]
    trend = views.monthly_cost_trend(make_costs_df(spark, rows))
    assert_rows(
        digest.latest_month_changes(trend), [("Compute", "2024-02", 15.0, 50.0)]
    )


def test_team_digest_matches_digest_of_costs_filtered_by_team(spark, awkward_dir):
    costs = read_costs(spark, awkward_dir)
    digests = digest.team_digests(digest.DigestViews.of(costs)).collect()
    for team in ("atlas", " atlas", "nets out", "no costs", "one credit"):
        team_rows = [row[1:] for row in digests if row.team == team]
        assert_rows(make_digest(costs.filter(col("team") == team)), team_rows)


def test_narrative_reports_expected_metrics(spark):
    parts = sorted(make_narrative(make_costs_df(spark, CHARGES)).collect())
    summary, changes, alerts, waste, one_liner = (part.text for part in parts)
    assert tuple(part.heading for part in parts) == narrative.HEADINGS
    assert (
        "totals $19,952" in summary
        and "February 2024 has cost $413 so far, 97.2% less" in summary
    )
    assert "spiky" in summary.splitlines()[1]
    assert changes.splitlines()[1:] == [
        "- Queue fell by $11,738, to $0.",
        "- Storage fell by $2,401, to $0.",
        "- Compute rose by $13, to $413.",
    ]
    assert (
        "1 charge far above" in alerts
        and "$10,638 on 10 January 2024, where $978 is usual" in alerts
    )
    assert "disk-1 (no team) costs $1,200 a day and is 20% used" in waste
    assert "1 unusually high charge" in one_liner and "\n" not in one_liner


@pytest.mark.parametrize(
    "rows",
    [[], [charge(None, None, None, None, None, None)]],
    ids=["no rows", "all null"],
)
def test_narrative_has_no_placeholder_values_for_empty_or_null_input(spark, rows):
    texts = [part.text for part in make_narrative(make_costs_df(spark, rows)).collect()]
    assert len(texts) == 5 and not any(
        placeholder in text
        for text in texts
        for placeholder in ("null", "$nan", "1970")
    )


def test_write_narrative_creates_timestamped_files_and_applies_editor(spark, tmp_path):
    costs_path = write_parquet(tmp_path / "costs.parquet", CHARGES, COST_SCHEMA)
    reports_dir = tmp_path / "reports"
    parts = reporting.write_narrative(
        spark, costs_path, reports_dir, now=datetime.datetime(2024, 2, 11, 8, 30)
    )
    reporting.write_narrative(
        spark,
        costs_path,
        reports_dir,
        editor=str.upper,
        now=datetime.datetime(2024, 2, 12),
    )

    original, edited = (
        path.read_text()
        for path in sorted(reports_dir.glob("spend_report_2024-02-1*.md"))
    )
    assert original.startswith("# Cloud spend report, 2024-02-11_08-30-00\n")
    assert all(
        f"## {part.part_order}. {part.heading}\n\n{part.text}" in original
        for part in parts.collect()
    )
    assert "OVERALL SPEND SUMMARY" in edited
