"""Star schema for BI tools: a narrow fact table of charges with resource and date dimensions."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from spendloom.functions.columns import or_zero, union_by_name
from spendloom.functions.money import cents_to_dollars_or_zero, total_cents
from spendloom.operators.summaries import with_calendar_columns
from spendloom.plans.concurrency import run_concurrently
from spendloom.plans.warehouse import Warehouse
from spendloom.scaling.groups import OrderedGroups
from spendloom.scaling.lookup import LookupTable, equi_join
from spendloom.scaling.scratch import temporary_table
from spendloom.schema import RESOURCE_KEY
from spendloom.sources.stored import StoredTable

FACTS = "fact_charges"
RESOURCES = "dim_resource"
DATES = "dim_date"

_COLUMNS = {
    FACTS: "date date, resource_key long, cost double, utilization int",
    RESOURCES: "resource_key long, team string, resource_category string, resource_name string",
    DATES: "date date, is_weekend boolean, month int, quarter string",
}


class StarSchema:
    """The fact and dimension tables under ``location``, created if missing. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.facts, self.resources, self.dates = (
            self._table(location, name) for name in (FACTS, RESOURCES, DATES)
        )

    def add_load(self, charges: DataFrame, load_name: str) -> None:
        """Load all charges, including duplicates and null dates, replacing any earlier load with the same name.

        The dimensions are extended first and never lose rows, so referential integrity holds even if a load
        is interrupted. Retries are idempotent: they neither change surrogate keys nor duplicate facts.
        """
        date_ranges = charges.groupBy(*RESOURCE_KEY).agg(
            F.min("date").alias("first"), F.max("date").alias("last")
        )
        with temporary_table(date_ranges) as resources:
            boundary_dates = resources.select(
                explode(array("first", "last")).alias("date")
            )
            run_concurrently(
                self.spark,
                lambda: self._add_resources(resources),
                lambda: self._cover(boundary_dates),
            )
        fact_rows = LookupTable(self.resources.read()).join(
            charges, RESOURCE_KEY, null_safe=True
        )
        partition_name = f"load-{hashlib.sha256(load_name.encode()).hexdigest()[:32]}"
        self.facts.put_part(
            partition_name,
            fact_rows.select("date", "resource_key", "cost", "utilization"),
        )

    def resource_totals(self) -> DataFrame:
        """Return each resource's surrogate key, fact count, total cost and weekend cost from the current tables."""
        enriched_facts = LookupTable(
            self.dates.read().select("date", "is_weekend")
        ).join(self.facts.read(), ["date"], "left")
        totals = enriched_facts.groupBy("resource_key").agg(
            count("*").alias("records"),
            total_cents().alias("cents"),
            total_cents(when(col("is_weekend"), col("cost"))).alias("weekend_cents"),
        )
        return (
            self.resources.read()
            .join(totals, "resource_key", "left")
            .select(
                *RESOURCE_KEY,
                "resource_key",
                or_zero("records").alias("record_count"),
                cents_to_dollars_or_zero("cents").alias("total_cost"),
                cents_to_dollars_or_zero("weekend_cents").alias("weekend_cost"),
            )
        )

    def _add_resources(self, resources: DataFrame) -> None:
        """Append new resources with sequential surrogate keys in natural key order. Key matching is null-safe."""
        existing = self.resources.read()
        ordering = OrderedGroups([], RESOURCE_KEY)
        (max_key,) = existing.agg(or_zero(F.max("resource_key"))).first()
        new_resources = ordering.slice_all(
            equi_join(
                resources.select(*RESOURCE_KEY),
                existing,
                RESOURCE_KEY,
                "left_anti",
                null_safe=True,
            )
        )
        with_keys = ordering.with_running_sums(new_resources, place=lit(1)).withColumn(
            "resource_key", col("place") + max_key
        )
        self.resources.put_part(f"after-{max_key}", with_keys.select(*existing.columns))

    def _cover(self, dates: DataFrame) -> None:
        """Extend the date dimension to a contiguous range that includes the given dates."""
        epoch_day = unix_date("date")
        min_day, max_day = (
            union_by_name([self.dates.read().select("date"), dates])
            .agg(F.min(epoch_day), F.max(epoch_day))
            .first()
        )
        if min_day is not None:
            day_range = self.spark.range(min_day, max_day + 1, numPartitions=1)
            self.dates.replace(
                with_calendar_columns(
                    day_range.select(date_from_unix_date("id").alias("date"))
                )
            )

    def _table(self, location: str, name: str) -> StoredTable:
        table = Warehouse(self.spark, location).table(name)
        table.create_if_missing(StructType.fromDDL(_COLUMNS[name]))
        return table
