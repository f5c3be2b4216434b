"""Jobs that publish the cost table as a snapshot, as validated or repaired rows, and as CSV view exports."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, lit, struct, when

from spendloom.functions.dates import month_start, year_month
from spendloom.functions.money import cents_to_dollars, total_cents
from spendloom.operators.quality import build_rule_report, split_by_rules
from spendloom.operators.repair import repair_costs
from spendloom.plans import warehouse as outputs
from spendloom.plans.catalog import VIEWS, build_all_views
from spendloom.plans.concurrency import run_concurrently
from spendloom.plans.snapshot import Snapshot
from spendloom.plans.warehouse import Warehouse
from spendloom.scaling.key_filter import CANDIDATE_COLUMN
from spendloom.scaling.repeats import flag_candidate_duplicates
from spendloom.schema import COST_COLUMNS
from spendloom.sources.csv_export import CsvExport
from spendloom.sources.stored import read_parquet_or_stored


def take_snapshot(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Snapshot the cost table with :meth:`Snapshot.take` and return the snapshot's rows."""
    snapshot = Snapshot(warehouse.spark, warehouse.path(outputs.SNAPSHOT))
    return snapshot.take(warehouse.table(outputs.COSTS).read(), run_id)


def publish_costs(costs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the cost table, snapshot it, and return the snapshot's monthly control totals.

    Only candidate duplicates are compared on all columns. Other rows are aggregated map-side.
    """
    warehouse.table(outputs.COSTS).replace(costs)
    return (
        flag_candidate_duplicates(take_snapshot(warehouse), COST_COLUMNS)
        .groupBy(
            month_start().alias("month_start"),
            when(col(CANDIDATE_COLUMN), struct(*COST_COLUMNS)).alias("compared"),
        )
        .agg(count("*").alias("records"), total_cents().alias("cents"))
        .groupBy("month_start")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(when(isnull("compared"), col("records")).otherwise(1)).alias(
                "distinct_rows"
            ),
            cents_to_dollars(F.sum("cents")).alias("total_cost"),
        )
        .select(
            year_month("month_start").alias("year_month"),
            "record_count",
            "distinct_rows",
            "total_cost",
        )
    )


def validate_costs(costs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the rows that pass every data quality rule, quarantine the rest, and report failures per rule."""
    valid_rows, invalid_rows = split_by_rules(costs)
    clean_table = warehouse.table(outputs.CLEAN_COSTS)
    quarantine = warehouse.table(outputs.FAILED_ROWS)
    row_counts = run_concurrently(
        warehouse.spark,
        lambda: clean_table.replace(valid_rows),
        lambda: quarantine.replace(invalid_rows),
    )
    return build_rule_report(quarantine.read(), checked_rows=sum(row_counts))


def write_repaired_costs(
    costs: DataFrame, rates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite and return the repaired copy of the cost table. The original billed costs are not modified."""
    table = warehouse.table(outputs.REPAIRED_COSTS)
    table.replace(repair_costs(costs, rates))
    return table.read()


def export_views(
    spark: SparkSession,
    snapshot_path: str,
    export_dir: str,
    names: Iterable[str] = VIEWS,
    run_id: str | None = None,
) -> DataFrame:
    """Export each view of the snapshot as CSV, overwriting ``<export_dir>/<view>``, and return the row counts."""
    views = build_all_views(read_parquet_or_stored(spark, snapshot_path))

    def export_view(name: str) -> Column:
        row_count = CsvExport(spark, export_dir, name).replace(
            views[name], run_id=run_id
        )
        return struct(
            lit(name).alias("view_name"), lit(row_count).cast("long").alias("row_count")
        )

    export_results = run_concurrently(
        spark, *(partial(export_view, name) for name in names)
    )
    return spark.tvf.inline(array(*export_results))
