"""Streaming ingestion of CSV exports as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from spendloom.functions.columns import or_zero
from spendloom.functions.money import cents_to_dollars_or_zero, total_cents
from spendloom.plans.concurrency import run_concurrently
from spendloom.schema import COST_SCHEMA
from spendloom.sources.cost_lines import parse_files
from spendloom.sources.export_files import ExportFiles, extract_delivery_id
from spendloom.sources.stored import StoredTable
from spendloom.streaming.job import StreamJob

_QUARANTINE_SCHEMA = "source string, line_no long, reason string, column_name string, line string, file_id long"


class LandedFiles(StreamJob):
    """Appends each file's typed rows to ``costs`` and its rejected lines to ``quarantine``, exactly once.

    The input comes from :func:`spendloom.sources.export_files.stream_text`. Each micro-batch writes its own partition
    in both tables and overwrites it on replay.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.costs = self._table(
            "cost_data", StructType([*COST_SCHEMA]).add("file_id", "long")
        )
        self.quarantine = self._table(
            "rejected_lines", StructType.fromDDL(_QUARANTINE_SCHEMA)
        )

    def result(self) -> DataFrame:
        return self.costs.read()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(table: StoredTable, df: DataFrame) -> None:
            table.put_part(f"batch-{batch_id}", df)

        with parse_files(ExportFiles(batch_df)) as (charges_df, rejected_df):
            run_concurrently(
                self.spark,
                lambda: write_batch(
                    self.costs,
                    charges_df.withColumn("file_id", extract_delivery_id()).drop(
                        "source"
                    ),
                ),
                lambda: write_batch(
                    self.quarantine,
                    rejected_df.withColumn("file_id", extract_delivery_id()),
                ),
            )

    def report(self, deliveries_df: DataFrame) -> DataFrame:
        """Return loaded and rejected row counts and total cost for each delivery's ``file_id`` and ``file_name``."""
        loaded_df = (
            self.costs.read()
            .groupBy("file_id")
            .agg(count("*").alias("loaded"), total_cents().alias("cents"))
        )
        rejected_df = (
            self.quarantine.read().groupBy("file_id").agg(count("*").alias("rejected"))
        )
        return (
            deliveries_df.join(loaded_df, "file_id", "left")
            .join(rejected_df, "file_id", "left")
            .select(
                "file_id",
                "file_name",
                or_zero("loaded").alias("loaded_rows"),
                or_zero("rejected").alias("rejected_rows"),
                cents_to_dollars_or_zero("cents").alias("total_cost"),
            )
        )

    def _table(self, name: str, schema: StructType) -> StoredTable:
        """Get or create an output table, so that it is readable even before the first batch."""
        table = StoredTable(self.spark, f"{self.output_dir}/{name}")
        table.create_if_missing(schema)
        return table
