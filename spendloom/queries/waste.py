"""Queries for unused capacity and potential savings."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import waste
from spendloom.sources.inputs import read_costs, read_factors


def rightsizing_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly savings from rightsizing each overprovisioned resource to its recent peak utilization."""
    return waste.rightsizing_savings(read_costs(spark, data_dir))


def idle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of at least seven consecutive days of low utilization for each resource."""
    return waste.find_idle_streaks(read_costs(spark, data_dir))


def weekend_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate savings for resources that scale down less than planned on weekends."""
    return waste.estimate_weekend_savings(
        read_costs(spark, data_dir), read_factors(spark, data_dir)
    )


def commitment_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal daily spend commitment and its savings by team and category, given a 30% discount."""
    return waste.commitment_savings(read_costs(spark, data_dir))


def efficiency_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a resource's efficiency label changed."""
    return waste.find_efficiency_label_changes(read_costs(spark, data_dir))


def cost_utilization_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resource counts and spend by category, binned by mean utilization and mean cost."""
    return waste.build_cost_utilization_heatmap(read_costs(spark, data_dir))


def cost_utilization_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between cost and utilization for each resource."""
    return waste.compute_cost_utilization_correlation(read_costs(spark, data_dir))
