"""Queries for the seven dashboard views and basic summaries of the cost table."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import summaries, views
from spendloom.sources.inputs import read_costs


def daily_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, mean utilization and running total by day, team and category."""
    return views.daily_cost_summary(read_costs(spark, data_dir))


def monthly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend and month-over-month change by team and category."""
    return views.monthly_cost_trend(read_costs(spark, data_dir))


def team_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of quarterly spend for each team and category."""
    return views.team_cost_share(read_costs(spark, data_dir))


def cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges more than two standard deviations above the mean for their team and category."""
    return views.cost_anomalies(read_costs(spark, data_dir))


def utilization_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each resource an efficiency label based on its mean cost and utilization."""
    return views.utilization_efficiency(read_costs(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday spend by team and category."""
    return views.weekend_vs_weekday(read_costs(spark, data_dir))


def top_expensive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the highest total spend."""
    return views.top_expensive_days(read_costs(spark, data_dir))


def load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers of records, anomalies, critical anomalies and overprovisioned resources."""
    return summaries.load_checks(read_costs(spark, data_dir))


def team_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, mean, maximum and total cost for each team."""
    return summaries.profile_team_costs(read_costs(spark, data_dir))


def monthly_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend by calendar month across all years."""
    return summaries.monthly_total_spend(read_costs(spark, data_dir))


def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all charges with the weekend flag, month and quarter recomputed from the date."""
    return summaries.with_calendar_columns(read_costs(spark, data_dir))
