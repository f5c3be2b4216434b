"""Queries for spend reports and their underlying rankings."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import digest, views
from spendloom.plans import reporting
from spendloom.scaling.scratch import checkpoint, new_scratch_dir
from spendloom.sources.inputs import read_costs, table_path


def latest_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's totals and percent changes, ordered by category."""
    return digest.latest_month_changes(
        checkpoint(views.monthly_cost_trend(read_costs(spark, data_dir)))
    )


def top_spending_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three teams by total spend."""
    return digest.top_spending_teams(read_costs(spark, data_dir), amount="cost")


def top_critical_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five critical anomalies by cost."""
    return digest.top_critical_anomalies(
        views.find_unsorted_anomalies(read_costs(spark, data_dir))
    )


def top_overprovisioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three overprovisioned resources that cost most per charge."""
    return digest.top_overprovisioned(
        views.utilization_efficiency(read_costs(spark, data_dir))
    )


def spend_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four company-wide digest sections and return them."""
    return reporting.write_digest(
        spark, table_path(data_dir, "cost_data"), new_scratch_dir(spark, "digest")
    )


def spend_digest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-wide digest as numbered lines, for sections too long for a single string."""
    return digest.build_digest_lines(digest.DigestViews.of(read_costs(spark, data_dir)))


def team_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four digest sections for every team and return them."""
    report_dir = new_scratch_dir(spark, "team-digests")
    return reporting.write_team_digests(
        spark, table_path(data_dir, "cost_data"), report_dir
    )


def spend_narrative_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the five-part narrative as a timestamped report and return its parts."""
    report_dir = new_scratch_dir(spark, "narrative")
    return reporting.write_narrative(
        spark, table_path(data_dir, "cost_data"), report_dir
    )
