"""Queries for alternative anomaly detectors and anomaly triage."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import backtest, clipping, detectors, triage
from spendloom.sources.inputs import read_costs, read_events, read_factors


def trailing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals far above their trailing 30-day baseline."""
    return detectors.trailing_anomalies(read_costs(spark, data_dir))


def robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges far above their resource's median."""
    return detectors.robust_anomalies(read_costs(spark, data_dir))


def adjusted_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges that are anomalous after adjusting for seasonality, weekday and planned events."""
    factors = read_factors(spark, data_dir)
    events = read_events(spark, data_dir)
    return detectors.adjusted_anomalies(read_costs(spark, data_dir), factors, events)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline per team and category after excluding critical outliers."""
    return clipping.compute_clipped_baselines(read_costs(spark, data_dir))


def anomalies_vs_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each anomaly by whether a planned event explains it."""
    return triage.anomalies_vs_events(
        read_costs(spark, data_dir), read_events(spark, data_dir)
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each resource's consecutive anomalous days into episodes."""
    return triage.anomaly_episodes(read_costs(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies connected by teams and shared services, returning one row per incident."""
    return triage.group_anomalies_into_incidents(read_costs(spark, data_dir))


def backtest_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each detector's recall and precision per category on spikes injected into a copy of the charges."""
    spiked_costs = backtest.inject_spikes(read_costs(spark, data_dir))
    return backtest.backtest_detectors(
        spiked_costs, read_factors(spark, data_dir), read_events(spark, data_dir)
    )
