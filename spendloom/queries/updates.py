"""Batch queries over the update feed of new, late-arriving and restated charges."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import updates as feed
from spendloom.plans import incremental
from spendloom.plans.warehouse import Warehouse
from spendloom.scaling.scratch import new_scratch_dir
from spendloom.sources.inputs import read_costs, read_updates


def upsert_cost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cost table, upsert the updates into it and return all rows."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "upsert"))
    incremental.init_merged_table(read_costs(spark, data_dir), warehouse)
    return incremental.upsert_updates(read_updates(spark, data_dir), warehouse).drop(
        "received_at"
    )


def refresh_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly trend, refresh it from the update feed and return the changed rows."""
    costs_df = read_costs(spark, data_dir)
    updates_df = read_updates(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_dir(spark, "trend"))
    incremental.init_monthly_trend(costs_df, warehouse)
    merged_df = feed.merge_updates(feed.as_versioned(costs_df), updates_df)
    return incremental.refresh_monthly_trend(merged_df, updates_df, warehouse)


def cost_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each charge in the update feed, with its validity period."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "history"))
    return incremental.write_version_history(read_updates(spark, data_dir), warehouse)


def anomaly_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalies that appear, clear or change severity after merging the update feed."""
    return feed.find_reclassified_anomalies(
        read_costs(spark, data_dir), read_updates(spark, data_dir)
    )
