"""Load, validate, explain and forecast daily cloud charges with Spark."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans import (
    catalog,
    cost_run,
    deliveries,
    incremental,
    loading,
    projection,
    publishing,
    reporting,
)
from spendloom.plans.archiving import RETENTION_DAYS, archive_old_costs
from spendloom.plans.shared_catalog import SharedCatalog, view_totals
from spendloom.plans.snapshot import Snapshot
from spendloom.plans.star_schema import StarSchema
from spendloom.plans.warehouse import Warehouse
from spendloom.queries.registry import all_queries
from spendloom.session import build_session
from spendloom.sources import inputs
from spendloom.sources.export_files import stream_text
from spendloom.sources.stored import StoredTable, read_parquet_or_stored
from spendloom.streaming.charges import BudgetAlerts, CurrentCharges, DailySpend
from spendloom.streaming.files import LandedFiles
from spendloom.streaming.job import StreamJob
from spendloom.streaming.monitors import AnomalyAlerts, FeedLateness, SilentResources

FEED_JOBS: dict[str, Callable[[SparkSession, str, str], StreamJob]] = {
    "current-charges": lambda spark, data, output: CurrentCharges(spark, output),
    "daily-spend": lambda spark, data, output: DailySpend(spark, output),
    "budget-alerts": lambda spark, data, output: BudgetAlerts(
        spark, output, inputs.read_rates(spark, data)
    ),
    "anomaly-alerts": lambda spark, data, output: AnomalyAlerts(
        spark, output, inputs.read_costs(spark, data)
    ),
    "feed-lateness": lambda spark, data, output: FeedLateness(spark, output),
    "silent-resources": lambda spark, data, output: SilentResources(spark, output),
}


def run(
    spark: SparkSession, csv_dir: str, warehouse: str, run_id: str | None = None
) -> DataFrame:
    """Build the cost table, snapshot, view exports and digest from CSV exports, resuming an interrupted run."""
    return cost_run.run_cost_pipeline(csv_dir, Warehouse(spark, warehouse), run_id)


def process(spark: SparkSession, csv_dir: str, warehouse: str) -> DataFrame:
    """Load CSV exports, report the load checks and take a snapshot."""
    return cost_run.process_costs(csv_dir, Warehouse(spark, warehouse))


def load(spark: SparkSession, csv_dir: str, warehouse: str) -> DataFrame:
    """Load CSV exports into the typed cost table and quarantine invalid records."""
    return loading.load_costs(csv_dir, Warehouse(spark, warehouse))


def load_raw(spark: SparkSession, csv_dir: str, warehouse: str) -> DataFrame:
    """Load raw CSV exports with all their columns and an inferred schema."""
    return loading.load_raw_costs(csv_dir, Warehouse(spark, warehouse))


def reload(
    spark: SparkSession, csv_dir: str, delivery_list: str, warehouse: str
) -> DataFrame:
    """Load redelivered exports, keeping the latest valid delivery of each file."""
    deliveries_df = read_parquet_or_stored(spark, delivery_list)
    return deliveries.reload_deliveries(
        csv_dir, deliveries_df, Warehouse(spark, warehouse)
    )


def drift(spark: SparkSession, costs: str, csv_dir: str, output_dir: str) -> DataFrame:
    """Report cost and utilization drift between CSV exports and the stored costs, before loading the exports."""
    return loading.report_drift(
        read_parquet_or_stored(spark, costs), csv_dir, StoredTable(spark, output_dir)
    )


def publish(spark: SparkSession, costs: str, warehouse: str) -> DataFrame:
    """Replace the stored cost table and take a snapshot of it."""
    return publishing.publish_costs(
        read_parquet_or_stored(spark, costs), Warehouse(spark, warehouse)
    )


def validate(spark: SparkSession, costs: str, warehouse: str) -> DataFrame:
    """Split charges into valid and invalid records."""
    return publishing.validate_costs(
        read_parquet_or_stored(spark, costs), Warehouse(spark, warehouse)
    )


def repair(spark: SparkSession, costs: str, rates: str, warehouse: str) -> DataFrame:
    """Write a deduplicated copy of the charges with corrected team names, readings and calendar columns."""
    costs_df = read_parquet_or_stored(spark, costs)
    rates_df = read_parquet_or_stored(spark, rates)
    return publishing.write_repaired_costs(
        costs_df, rates_df, Warehouse(spark, warehouse)
    )


def upsert(spark: SparkSession, costs: str, updates: str, warehouse: str) -> DataFrame:
    """Merge updates into the stored costs, refresh the monthly trend and report its changes."""
    target = Warehouse(spark, warehouse)
    costs_df = read_parquet_or_stored(spark, costs)
    updates_df = read_parquet_or_stored(spark, updates)
    incremental.init_merged_table(costs_df, target)
    incremental.init_monthly_trend(costs_df, target)
    return incremental.refresh_monthly_trend(
        incremental.upsert_updates(updates_df, target), updates_df, target
    )


def archive(
    spark: SparkSession, table: str, archive_dir: str, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Move the older months of a stored cost table to an archive and report totals for both."""
    return archive_old_costs(
        StoredTable(spark, table), StoredTable(spark, archive_dir), keep_days
    )


def export(spark: SparkSession, costs: str, output_dir: str) -> DataFrame:
    """Export the seven views of a snapshot as CSV."""
    return publishing.export_views(spark, costs, output_dir)


def share(spark: SparkSession, costs: str, schema: str, output_dir: str) -> DataFrame:
    """Publish the cost table and its seven views to the catalog for SQL users."""
    shared_catalog = SharedCatalog(spark, schema, output_dir)
    shared_catalog.publish(read_parquet_or_stored(spark, costs))
    return shared_catalog.view_totals(spark)


def attach(spark: SparkSession, snapshot: str, schema: str) -> DataFrame:
    """Register a snapshot and its seven views in the catalog without copying data."""
    Snapshot(spark, snapshot).attach(schema)
    return view_totals(spark, schema)


def star(spark: SparkSession, costs: str, load_name: str, output_dir: str) -> DataFrame:
    """Idempotently load charges into a star schema with resource and date dimensions."""
    star_schema = StarSchema(spark, output_dir)
    star_schema.add_load(read_parquet_or_stored(spark, costs), load_name)
    return star_schema.resource_totals()


def digest(
    spark: SparkSession, costs: str, output_dir: str, per_team: bool = False
) -> DataFrame:
    """Write the four sections of the spend digest."""
    return (reporting.write_team_digests if per_team else reporting.write_digest)(
        spark, costs, output_dir
    )


def narrative(spark: SparkSession, costs: str, output_dir: str) -> DataFrame:
    """Write a timestamped, plain-language spend report."""
    return reporting.write_narrative(spark, costs, output_dir)


def project(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start: datetime.date | None = None,
    days: int = 365,
) -> DataFrame:
    """Project daily costs from the plan and write them as CSV."""
    return projection.write_projection(
        inputs.read_plan(spark, data_dir), output_dir, start, days
    )


def sql(spark: SparkSession, costs: str, statement: str) -> DataFrame:
    """Run Spark SQL over cost_data and the seven VW_ views."""
    catalog.register_views(read_parquet_or_stored(spark, costs))
    return spark.sql(statement)


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a built-in query and store its result if an output directory is given."""
    result_df = all_queries()[name](spark, data_dir)
    if output_dir is None:
        return result_df
    table = StoredTable(spark, output_dir)
    table.replace(result_df)
    return table.read()


def watch_files(
    spark: SparkSession, csv_dir: str, output_dir: str, interval: str | None = None
) -> None:
    """Watch a directory and append each new CSV export to a cost table exactly once."""
    LandedFiles(spark, output_dir).start(
        stream_text(spark, csv_dir), interval
    ).awaitTermination()


def watch_feed(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job that maintains a table from the update feed."""
    stream_job = FEED_JOBS[job](spark, data_dir, output_dir)
    stream_job.start(
        inputs.stream_updates(spark, data_dir), interval
    ).awaitTermination()
    return stream_job.result()


def folders(spark: SparkSession, table: str, superseded: bool = False) -> None:
    """Print the folders that hold a stored table's current data files."""
    stored_table = StoredTable(spark, table)
    for folder in (
        stored_table.superseded_folders()
        if superseded
        else stored_table.folders().values()
    ):
        print(folder)


COMMANDS = (
    run,
    process,
    load,
    load_raw,
    reload,
    drift,
    publish,
    validate,
    repair,
    upsert,
    archive,
    export,
    share,
    attach,
    star,
    digest,
    narrative,
    project,
    sql,
    query,
    watch_files,
    watch_feed,
    folders,
)

# A command's parameters map to CLI arguments: options if they have a default, positional otherwise.
ARGUMENTS = {
    "csv_dir": {"help": "folder of CSV exports, each with a header"},
    "warehouse": {"help": "folder below which the job keeps its tables"},
    "costs": {
        "help": "a cost table: Parquet files, or a table or snapshot that a job stored"
    },
    "updates": {"help": "Parquet files of feed records"},
    "rates": {
        "help": "Parquet files of planned rates, whose team names count as rightly spelt"
    },
    "delivery_list": {
        "help": "Parquet files with each delivery's file_id, file_name and landed_at"
    },
    "data_dir": {"help": "folder of input tables, each called <table>.parquet"},
    "output_dir": {"help": "folder to write to"},
    "table": {"help": "the location of a stored table"},
    "snapshot": {"help": "the folder called snapshot in a warehouse"},
    "archive_dir": {
        "help": "the location of that table's archive, which need not exist yet"
    },
    "keep_days": {
        "help": "the days to keep, up to the latest charge (default: %(default)s)",
        "type": int,
    },
    "schema": {"help": "the catalog schema to keep the table and the views in"},
    "load_name": {
        "help": "what identifies the load; adding it again replaces its charges"
    },
    "statement": {"help": "the SQL to run"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": all_queries(),
        "metavar": "name",
    },
    "job": {"help": "the table to keep", "choices": FEED_JOBS},
    "run_id": {
        "help": "what identifies the run; by default a fingerprint of the input files"
    },
    "start": {
        "help": "the first day; by default the plan's base date",
        "type": datetime.date.fromisoformat,
    },
    "days": {"help": "the number of days (default: %(default)s)", "type": int},
    "interval": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
    "per_team": {"help": "one digest for each team", "action": "store_true"},
    "superseded": {
        "help": "print instead the folders that are no longer in use",
        "action": "store_true",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per function in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="spendloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option, default=parameter.default, **ARGUMENTS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    result_df = args.pop("command")(build_session(), **args)
    if result_df is not None:
        result_df.show(truncate=100)
