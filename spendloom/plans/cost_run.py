"""End-to-end jobs that ingest a directory of CSV exports and publish the results."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from spendloom.functions.columns import union_by_name
from spendloom.functions.money import MAX_DOLLARS, cents_to_dollars, total_cents
from spendloom.operators.digest import DigestViews, build_spend_digest
from spendloom.operators.summaries import load_checks
from spendloom.plans import catalog
from spendloom.plans import warehouse as outputs
from spendloom.plans.loading import load_costs
from spendloom.plans.publishing import export_views, take_snapshot
from spendloom.plans.warehouse import Warehouse
from spendloom.sources.csv_export import CsvExport
from spendloom.sources.export_files import fingerprint
from spendloom.sources.stored import StoredTable

log = logging.getLogger(__name__)

_DIGEST_VIEWS = (
    "VW_MONTHLY_COST_TREND",
    "VW_COST_ANOMALIES",
    "VW_UTILIZATION_EFFICIENCY",
)


def process_costs(csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load the exports, register the views, run the load checks and take a snapshot; return the check results.

    If a cost is too large to report on, the job fails before overwriting any output.
    """
    load_costs(csv_dir, warehouse, max_cost=MAX_DOLLARS)
    checks = _define_views_and_check_load(warehouse)
    take_snapshot(warehouse)
    return checks


def run_cost_pipeline(
    csv_dir: str, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Run the :func:`process_costs` steps, write the CSV exports and digest, and return control totals per output.

    Each output records the ID of the run that wrote it, by default a fingerprint of the input files.
    Restarting an interrupted run therefore skips completed outputs, while changed input rebuilds all of them.
    """
    spark = warehouse.spark
    run_id = run_id or fingerprint(spark, csv_dir)
    tables = _get_run_outputs(warehouse)
    pending = {name for name, table in tables.items() if table.run_id() != run_id}
    log.info(
        "Run %s has %d of %d outputs left to write.", run_id, len(pending), len(tables)
    )

    if pending & {"table", "quarantine"}:
        load_costs(csv_dir, warehouse, run_id, MAX_DOLLARS)
    _define_views_and_check_load(warehouse, run_id)
    take_snapshot(warehouse, run_id)
    if pending_views := [name for name in catalog.VIEWS if name in pending]:
        export_views(
            spark,
            warehouse.path(outputs.SNAPSHOT),
            warehouse.path(outputs.EXPORTS),
            pending_views,
            run_id,
        )
    if "digest" in pending:
        digest_views = DigestViews(*(tables[name].read() for name in _DIGEST_VIEWS))
        tables["digest"].replace(build_spend_digest(digest_views), run_id=run_id)
    return union_by_name(
        _control_totals(name, table.read()) for name, table in tables.items()
    )


def _define_views_and_check_load(
    warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Register the views and return the stored load checks, computing them unless this run already has."""
    costs = warehouse.table(outputs.COSTS).read()
    checks_table = warehouse.table(outputs.LOAD_CHECKS)
    log.info("Ready to query: %s", ", ".join(catalog.register_views(costs)))
    if run_id is None or checks_table.run_id() != run_id:
        checks_table.replace(load_checks(costs), run_id=run_id)
    log.info("Load checks: %s", checks_table.read().first().asDict())
    return checks_table.read()


def _get_run_outputs(warehouse: Warehouse) -> dict[str, StoredTable | CsvExport]:
    return {
        "table": warehouse.table(outputs.COSTS),
        "snapshot": warehouse.table(outputs.SNAPSHOT),
        "quarantine": warehouse.table(outputs.REJECTED_LINES),
        "digest": warehouse.table(outputs.DIGEST),
    } | {
        name: CsvExport(warehouse.spark, warehouse.path(outputs.EXPORTS), name)
        for name in catalog.VIEWS
    }


def _control_totals(name: str, df: DataFrame) -> DataFrame:
    cost_column = catalog.VIEWS[name].cost_column if name in catalog.VIEWS else "cost"
    total = (
        cents_to_dollars(total_cents(cost_column))
        if cost_column in df.columns
        else lit(None).cast("double")
    )
    return df.agg(
        lit(name).alias("output_name"),
        count("*").alias("row_count"),
        total.alias("total_cost"),
    )
