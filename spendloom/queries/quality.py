"""Data quality queries for the delivered files and the cost table."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import quality
from spendloom.plans import deliveries, loading, publishing
from spendloom.plans.warehouse import Warehouse
from spendloom.scaling.scratch import new_scratch_dir
from spendloom.sources.inputs import read_costs, read_rates, read_table


def rejected_cost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines rejected during loading, with their position and rejection reason."""
    lines_df = read_table(spark, data_dir, "cost_file_lines")
    files_df = read_table(spark, data_dir, "cost_files")
    return loading.report_rejected_lines(
        lines_df, files_df, Warehouse(spark, new_scratch_dir(spark, "rejects"))
    )


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unchanged, added and removed row counts and the cost change for each re-sent file."""
    lines_df = read_table(spark, data_dir, "cost_file_lines")
    files_df = read_table(spark, data_dir, "cost_files")
    return deliveries.compare_deliveries(lines_df, files_df)


def validate_cost_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate valid from invalid charges and count failures per validation rule."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "validation"))
    return publishing.validate_costs(read_costs(spark, data_dir), warehouse)


def repair_cost_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return deduplicated charges with repaired team names, utilization and calendar columns."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "repair"))
    return publishing.write_repaired_costs(
        read_costs(spark, data_dir), read_rates(spark, data_dir), warehouse
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources billed more than once for the same day."""
    return quality.duplicate_charges(read_costs(spark, data_dir))


def missing_cost_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each resource's daily billing."""
    return quality.missing_cost_days(read_costs(spark, data_dir))
