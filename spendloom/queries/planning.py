"""Queries for the spending plan, planned events and plan-versus-actual comparisons."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import budget, events
from spendloom.plans import projection
from spendloom.scaling.scratch import new_scratch_dir
from spendloom.sources.inputs import (
    read_costs,
    read_events,
    read_factors,
    read_plan,
    read_rates,
)


def project_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plan year's expected daily costs as CSV and return them."""
    return projection.write_projection(
        read_plan(spark, data_dir), new_scratch_dir(spark, "projection")
    )


def with_event_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every charge with the highest multiplier among its matching planned events."""
    return events.with_event_multiplier(
        read_costs(spark, data_dir), read_events(spark, data_dir)
    )


def planned_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed uplift in the mean charge for each planned event."""
    return events.planned_event_impact(
        read_costs(spark, data_dir), read_events(spark, data_dir)
    )


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual spend per month, team and category."""
    return budget.plan_vs_actual(
        read_costs(spark, data_dir), read_plan(spark, data_dir)
    )


def budget_burn_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's planned and actual dates for reaching 50%, 80% and 100% of its annual budget."""
    return budget.compute_budget_burn_dates(
        read_costs(spark, data_dir), read_plan(spark, data_dir)
    )


def unplanned_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend that has no planned rate, with the likely reason."""
    return budget.find_unplanned_spend(
        read_costs(spark, data_dir), read_rates(spark, data_dir)
    )


def month_end_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest month's total spend per team and category."""
    factors = read_factors(spark, data_dir)
    planned_events = read_events(spark, data_dir)
    return budget.month_end_forecast(
        read_costs(spark, data_dir), factors, planned_events
    )
