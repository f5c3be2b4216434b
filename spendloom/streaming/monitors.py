"""Streaming jobs that monitor the feed for anomalous charges, late records and inactive resources."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit

from spendloom.functions.columns import all_not_null
from spendloom.functions.moments import round_with_tolerance
from spendloom.operators.baselines import (
    AlertThresholds,
    detect_anomalous_charges,
    compute_series_baselines,
)
from spendloom.operators.feed import hourly_lateness
from spendloom.scaling.lookup import LookupTable
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY, UPDATE_SCHEMA
from spendloom.sources.stored import StoredTable, empty_frame
from spendloom.streaming.contacts import pauses
from spendloom.streaming.job import KeyedSink, StreamJob

INACTIVITY_THRESHOLD = datetime.timedelta(hours=72)


class AnomalyAlerts(StreamJob):
    """Stores one alert for each record whose cost is far above the baseline for its team and category.

    Baselines are persisted on the first start, so scoring stays consistent across restarts even if the history grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        history_df: DataFrame,
        thresholds: AlertThresholds = AlertThresholds(),
    ):
        super().__init__(spark, output_dir)
        baselines = StoredTable(spark, f"{self.output_dir}/baselines")
        if not baselines.exists():
            baselines.replace(compute_series_baselines(history_df))
        self._baselines = LookupTable(baselines.read())
        self._levels = thresholds
        schema = self._judge(empty_frame(spark, UPDATE_SCHEMA)).schema
        self._alerts = KeyedSink(self, "anomaly_alerts", ["update_id"], schema)

    def changes(self, stream: DataFrame) -> DataFrame:
        return self._judge(stream).dropDuplicates(["update_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _judge(self, updates_df: DataFrame) -> DataFrame:
        return detect_anomalous_charges(
            updates_df, self._levels, self._baselines
        ).select(
            "update_id",
            *CHARGE_KEY,
            "cost",
            round_with_tolerance("z_score").alias("z_score"),
            "severity",
            "received_at",
        )


class FeedLateness(StreamJob):
    """Maintains hourly record counts and lateness metrics. The deduplication state retains every update ID seen."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = hourly_lateness(empty_frame(spark, UPDATE_SCHEMA)).schema
        self._hourly = KeyedSink(
            self, "hourly_lateness", ("hour_start", "resource_category"), schema
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        updates_df = stream.select(
            "update_id", "received_at", "date", "resource_category", "cost"
        )
        return hourly_lateness(updates_df.dropDuplicates(["update_id"]))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hourly.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._hourly.read()


class SilentResources(StreamJob):
    """Tracks the open and closed inactivity periods of each resource.

    The table holds each resource's closed gaps and its current open gap. The open gap is checked against the latest
    feed timestamp at read time, so a resource that stays inactive adds no per-batch work.
    """

    _COLUMNS = """
        team string, resource_category string, resource_name string,
        pauses array<struct<last_heard timestamp_ntz, resumed_at timestamp_ntz>>
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        inactivity_threshold: datetime.timedelta = INACTIVITY_THRESHOLD,
    ):
        super().__init__(spark, output_dir)
        self._silence = inactivity_threshold
        self._resources = KeyedSink(self, "silences", RESOURCE_KEY, self._COLUMNS)

    def changes(self, stream: DataFrame) -> DataFrame:
        return pauses(stream, self._silence)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._resources.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        gaps_df = self._resources.read().select(*RESOURCE_KEY, inline("pauses"))
        latest_received_at = gaps_df.agg(F.max("last_heard")).scalar()
        exceeds_threshold = coalesce("resumed_at", latest_received_at) > col(
            "last_heard"
        ) + lit(self._silence)
        return gaps_df.filter(all_not_null(*RESOURCE_KEY) & exceeds_threshold)
