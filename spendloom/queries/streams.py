"""Streaming queries, each run until it has processed all available data in the update feed."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.scaling.scratch import new_scratch_dir
from spendloom.sources.inputs import read_costs, read_rates, stream_updates
from spendloom.streaming.charges import BudgetAlerts, CurrentCharges, DailySpend
from spendloom.streaming.monitors import AnomalyAlerts, FeedLateness, SilentResources


def stream_upsert_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each charge in the update feed."""
    job = CurrentCharges(spark, new_scratch_dir(spark, "current-charges"))
    return job.catch_up(stream_updates(spark, data_dir))


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest version of each streamed charge by day, team and category."""
    job = DailySpend(spark, new_scratch_dir(spark, "daily-spend"))
    return job.catch_up(stream_updates(spark, data_dir))


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which streamed spend for a team and category exceeds its monthly base rate."""
    job = BudgetAlerts(
        spark, new_scratch_dir(spark, "budget-alerts"), read_rates(spark, data_dir)
    )
    return job.catch_up(stream_updates(spark, data_dir))


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamed records whose cost is anomalously high relative to the historical baseline."""
    job = AnomalyAlerts(
        spark, new_scratch_dir(spark, "anomaly-alerts"), read_costs(spark, data_dir)
    )
    return job.catch_up(stream_updates(spark, data_dir)).drop("received_at")


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly record counts and late-arrival metrics for the update feed."""
    job = FeedLateness(spark, new_scratch_dir(spark, "feed-lateness"))
    return job.catch_up(stream_updates(spark, data_dir))


def stream_silent_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than three days in which no updates arrived for a resource."""
    job = SilentResources(spark, new_scratch_dir(spark, "silent-resources"))
    return job.catch_up(stream_updates(spark, data_dir))
