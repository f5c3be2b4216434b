"""Approximate aggregation and sampling queries over the cost table."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import estimates
from spendloom.sources.inputs import read_costs


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of charges per month and category."""
    return estimates.approx_cost_percentiles(read_costs(spark, data_dir))


def approx_active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of billed resources per category, by day and over 30 days."""
    return estimates.approx_active_resources(read_costs(spark, data_dir))


def cost_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible audit sample, weighted by cost within each category."""
    return estimates.sample_weighted_by_cost(read_costs(spark, data_dir))
