"""Queries that fit statistical and machine learning models to the charges."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.models import (
    calendar_factors,
    change_points,
    forecast,
    outliers,
    plan_fitting,
    utilization,
    weekly_profiles,
)
from spendloom.sources.inputs import read_costs, read_events, read_factors, read_plan


def fit_calendar_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit month and weekday factors to the charges and return them alongside the planned factors."""
    return calendar_factors.fit_calendar_factors(
        read_costs(spark, data_dir), read_factors(spark, data_dir)
    )


def fit_team_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each team's annual spend growth and return it alongside the planned growth."""
    return plan_fitting.fit_team_growth(
        read_costs(spark, data_dir), read_plan(spark, data_dir)
    )


def fit_base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit monthly base rates to the last 90 days and return them alongside the planned rates."""
    return plan_fitting.fit_base_rates(
        read_costs(spark, data_dir), read_plan(spark, data_dir)
    )


def forecast_series_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast against the latest four weeks of actual spend, training on earlier days."""
    factors = read_factors(spark, data_dir)
    events = read_events(spark, data_dir)
    return forecast.backtest_forecast(read_costs(spark, data_dir), factors, events)


def forecast_coming_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the four weeks after the latest charge, using the same model as the backtest."""
    factors = read_factors(spark, data_dir)
    events = read_events(spark, data_dir)
    return forecast.forecast_spend(read_costs(spark, data_dir), factors, events)


def spend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the weeks in which a resource's cost had a sustained level shift."""
    return change_points.detect_spend_change_points(read_costs(spark, data_dir))


def estimate_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate utilization for unmeasured days, and for held-out days to evaluate the error."""
    return utilization.estimate_utilization(read_costs(spark, data_dir))


def cluster_weekly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group resources into four clusters by their day-of-week profile."""
    return weekly_profiles.cluster_weekly_profiles(read_costs(spark, data_dir))


def learned_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every charge with an outlier score relative to its resource and day type."""
    return outliers.score_outliers(
        read_costs(spark, data_dir), read_events(spark, data_dir)
    )
