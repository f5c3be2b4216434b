"""Output locations of the batch jobs, relative to a warehouse root directory."""

from pyspark.sql import SparkSession

from spendloom.sources.stored import StoredTable

COSTS = "cost_data"
RAW_COSTS = "raw_cost_data"
SNAPSHOT = "snapshot"
CLEAN_COSTS = "clean_cost_data"
REPAIRED_COSTS = "repaired_cost_data"
MERGED_COSTS = "merged_cost_data"
DELIVERED_COSTS = "delivered_cost_data"
DELIVERIES = "deliveries"
MONTHLY_TREND = "monthly_cost_trend"
VERSION_HISTORY = "cost_version_history"
LOAD_CHECKS = "load_checks"
DIGEST = "digest"
EXPORTS = "exports"
REJECTED_LINES = "quarantine/rejected_lines"
REJECTED_DELIVERY_LINES = "quarantine/rejected_delivery_lines"
SENDER_REPORT = "quarantine/sender_report"
MALFORMED_LINES = "quarantine/malformed_lines"
FAILED_ROWS = "quarantine/failed_rows"
KEYLESS_UPDATES = "quarantine/keyless_updates"


class Warehouse:
    """A directory of stored tables, addressed by the names in this module."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which need not exist yet."""
        return StoredTable(self.spark, self.path(name))
