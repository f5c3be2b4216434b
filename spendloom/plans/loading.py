"""Jobs that load a directory of CSV exports into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendloom.operators.drift import measure_drift
from spendloom.operators.summaries import profile_column_completeness
from spendloom.plans import warehouse as outputs
from spendloom.plans.concurrency import run_concurrently
from spendloom.plans.warehouse import Warehouse
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint
from spendloom.sources.cost_lines import parse_archive, parse_files, rejected
from spendloom.sources.export_files import ExportFiles, read_text
from spendloom.sources.raw_lines import HEADER_NAME, raw_records
from spendloom.sources.stored import StoredTable


def load_costs(
    csv_dir: str,
    warehouse: Warehouse,
    run_id: str | None = None,
    max_cost: float | None = None,
) -> DataFrame:
    """Overwrite the cost table with valid rows and the quarantine with rejected lines; return the cost table.

    Raises ``ValueError`` before overwriting anything if a cost's absolute value is at least ``max_cost``.
    """
    table = warehouse.table(outputs.COSTS)
    quarantine = warehouse.table(outputs.REJECTED_LINES)
    with parse_files(ExportFiles(read_text(warehouse.spark, csv_dir))) as (
        charges,
        rejected_lines,
    ):
        if max_cost and (
            invalid_row := charges.filter(
                (col("cost") >= max_cost) | (col("cost") <= -max_cost)
            ).first()
        ):
            raise ValueError(
                f"{invalid_row.source} has a cost of {invalid_row.cost}, which is too large to report on."
            )
        run_concurrently(
            warehouse.spark,
            lambda: table.replace(charges.drop("source"), run_id=run_id),
            lambda: quarantine.replace(rejected_lines, run_id=run_id),
        )
    return table.read()


def load_raw_costs(csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw table with all well-formed records using an inferred schema; return a column profile."""
    table = warehouse.table(outputs.RAW_COSTS)
    quarantine = warehouse.table(outputs.MALFORMED_LINES)
    with raw_records(ExportFiles(read_text(warehouse.spark, csv_dir))) as (
        records,
        malformed_lines,
    ):
        run_concurrently(
            warehouse.spark,
            lambda: table.replace(records),
            lambda: quarantine.replace(malformed_lines),
        )
    raw_costs = table.read()
    with_header_names = raw_costs.toDF(
        *(field.metadata[HEADER_NAME] for field in raw_costs.schema)
    )
    return profile_column_completeness(with_header_names).select(
        "column_name", col("data_type").alias("inferred_type"), "records", "filled"
    )


def report_rejected_lines(
    lines: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine and return the archived lines that fail load validation, with file names for the sender."""
    rejected_lines = checkpoint(rejected(parse_archive(lines)))
    with_file_names = LookupTable(files.select("file_id", "file_name")).join(
        rejected_lines, ["file_id"], "left"
    )
    quarantine = warehouse.table(outputs.SENDER_REPORT)
    quarantine.replace(
        with_file_names.select(
            "file_id", "line_no", "file_name", "reason", "column_name", "line"
        )
    )
    return quarantine.read()


def report_drift(costs: DataFrame, csv_dir: str, report: StoredTable) -> DataFrame:
    """Overwrite the report with the drift between ``costs`` and the valid CSV rows, without loading them."""
    with parse_files(ExportFiles(read_text(report.spark, csv_dir))) as (charges, _):
        report.replace(measure_drift(costs, charges))
    return report.read()
