"""Subtotals, rankings and period comparisons of spend."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import breakdowns
from spendloom.sources.inputs import read_costs


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and resource counts for every grouping set of month, team and category."""
    return breakdowns.compute_spend_rollup(read_costs(spark, data_dir))


def year_over_year_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly spend and share per team and category, with the year-over-year change."""
    return breakdowns.compute_year_over_year_spend(read_costs(spark, data_dir))


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily spend per team and category, with rolling 7-day and 30-day totals."""
    return breakdowns.rolling_spend(read_costs(spark, data_dir))


def spend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's five largest spend increases and five largest decreases."""
    return breakdowns.spend_change_drivers(read_costs(spark, data_dir))


def team_spend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each team's monthly spend change into new resources, retired resources, increases and decreases."""
    return breakdowns.compute_team_spend_bridge(read_costs(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank resources by spend, with their cumulative share of the total."""
    return breakdowns.compute_spend_concentration(read_costs(spark, data_dir))


def top_resources_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three resources by cost per team and month."""
    return breakdowns.top_resources_per_team(read_costs(spark, data_dir))


def team_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend, anomalies and waste in one row per team."""
    return breakdowns.team_scorecard(read_costs(spark, data_dir))
