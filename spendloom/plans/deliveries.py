"""Handle redelivered exports: a file's latest usable delivery replaces all rows from its earlier deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, struct, when
from pyspark.sql.types import BooleanType, StructField, StructType

from spendloom import settings
from spendloom.functions.columns import or_zero, union_by_name
from spendloom.functions.money import cents_to_dollars_or_zero, total_cents
from spendloom.operators.resends import build_delivery_sequence, diff_resent_files
from spendloom.plans import warehouse as outputs
from spendloom.plans.concurrency import run_concurrently
from spendloom.plans.warehouse import Warehouse
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint
from spendloom.schema import COST_COLUMNS, INPUT_SCHEMAS
from spendloom.sources.cost_lines import select_accepted, parse_archive, parse_files
from spendloom.sources.export_files import (
    ExportFiles,
    parse_archived_headers,
    extract_delivery_id,
    first_missing_column,
    read_text,
)
from spendloom.sources.stored import month_partition, collect_partition_names

_DELIVERY_COLUMNS = tuple(INPUT_SCHEMAS["cost_files"].names)
_LEDGER_SCHEMA = StructType(
    [*INPUT_SCHEMAS["cost_files"], StructField("usable", BooleanType())]
)


def reload_deliveries(
    landing_dir: str, deliveries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Ingest deliveries idempotently, in any order, and return a report on all known files.

    ``deliveries`` has ``file_id``, ``file_name`` and ``landed_at``; each delivery's files are in
    ``<landing_dir>/file_id=<id>/``. A delivery is usable if its header contains all nine cost columns.
    Rows are partitioned by landing month, and only partitions that gain or lose a delivery are rewritten.
    The delivery ledger is written last, so a run that fails before then can simply be retried. Once the
    ledger marks a delivery as usable, its files are not read again and may be archived.
    """
    ledger = warehouse.table(outputs.DELIVERIES)
    ledger.create_if_missing(_LEDGER_SCHEMA)
    existing = ledger.read()
    pending = LookupTable(
        deliveries.join(existing.filter("usable"), "file_id", "left_anti").select(
            *_DELIVERY_COLUMNS
        )
    )
    files = ExportFiles(_read_delivery_lines(pending, landing_dir))
    incoming = _with_usable_flag(pending.table, files)
    retried = existing.filter(~col("usable")).join(deliveries, "file_id", "left_semi")
    unchanged = existing.join(retried, "file_id", "left_anti")
    all_deliveries = checkpoint(
        union_by_name([unchanged, incoming.withColumn("arrived", lit(True))]).fillna(
            {"arrived": False}
        )
    )

    _replace_rows(files, all_deliveries, warehouse)
    ledger.replace(all_deliveries.drop("arrived"))
    return build_delivery_report(warehouse)


def build_delivery_report(warehouse: Warehouse) -> DataFrame:
    """Return the delivery count, current delivery ID, loaded row count and total cost for each file name."""
    file_totals = (
        warehouse.table(outputs.DELIVERED_COSTS)
        .read()
        .groupBy("file_name")
        .agg(count("*").alias("rows"), total_cents().alias("cents"))
    )
    return (
        warehouse.table(outputs.DELIVERIES)
        .read()
        .groupBy("file_name")
        .agg(count("*").alias("deliveries"), _current_delivery().alias("file_id"))
        .join(file_totals, "file_name", "left")
        .select(
            "file_name",
            "deliveries",
            "file_id",
            or_zero("rows").alias("record_count"),
            cents_to_dollars_or_zero("cents").alias("total_cost"),
        )
    )


def compare_deliveries(archived_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Diff the accepted rows of each usable delivery against the file's previous usable delivery.

    ``archived_lines`` has ``file_id``, ``line_no`` and ``line``. Files delivered only once are not parsed.
    """
    valid_headers = parse_archived_headers(archived_lines).filter(
        _has_required_columns()
    )
    sequence = build_delivery_sequence(
        deliveries.join(valid_headers, "file_id", "left_semi")
    )
    parsed = parse_archive(sequence.join(archived_lines, ["file_id"], "left_semi"))
    return diff_resent_files(select_accepted(parsed, "file_id"), sequence)


def _has_required_columns() -> Column:
    return first_missing_column(lit(list(COST_COLUMNS))).isNull()


def _current_delivery() -> Column:
    """Return an aggregate expression for the latest usable delivery's ID, breaking ties by highest ID."""
    return F.max(when(col("usable"), struct("landed_at", "file_id")))["file_id"]


def _read_delivery_lines(deliveries: LookupTable, landing_dir: str) -> DataFrame:
    """Read the deliveries' lines, using partition pruning when there are few enough IDs to inline as literals."""
    spark = deliveries.table.sparkSession
    lines = read_text(spark, landing_dir).withColumn("file_id", extract_delivery_id())
    if deliveries.rows > settings.get_max_group_rows(spark):
        return deliveries.join(lines, ["file_id"], "left_semi").drop("file_id")
    id_literals = "".join(
        f", {row.file_id}"
        for row in deliveries.table.select("file_id").dropna().collect()
    )
    return lines.filter(f"file_id IN (NULL{id_literals})").drop("file_id")


def _with_usable_flag(deliveries: DataFrame, files: ExportFiles) -> DataFrame:
    all_headers_valid = bool_and(_has_required_columns())
    usable_flags = files.headers.groupBy(extract_delivery_id().alias("file_id")).agg(
        all_headers_valid.alias("usable")
    )
    return (
        deliveries.select(*_DELIVERY_COLUMNS)
        .join(usable_flags, "file_id", "left")
        .fillna({"usable": False})
    )


def _replace_rows(
    files: ExportFiles, all_deliveries: DataFrame, warehouse: Warehouse
) -> None:
    """For each file name with a new usable delivery, keep only its current delivery's rows and rejected lines."""
    usable = all_deliveries.filter("usable")
    partition_expr = month_partition("landed_at")
    file_status = usable.groupBy("file_name").agg(
        _current_delivery().alias("current"), bool_or("arrived").alias("touched")
    )
    candidates = LookupTable(file_status.filter("touched")).join(usable, ["file_name"])
    is_current = col("file_id") == col("current")
    is_incoming = col("arrived")
    to_load = LookupTable(
        candidates.filter(is_current & is_incoming).select(*_DELIVERY_COLUMNS)
    )
    to_delete = LookupTable(
        candidates.filter(~is_current | is_incoming).select("file_id", "landed_at")
    )
    months = collect_partition_names(to_delete.table, partition_expr)

    def rewrite_partitions(
        table_name: str, parsed: DataFrame, columns: list[str]
    ) -> None:
        new_rows = to_load.join(
            parsed.withColumn("file_id", extract_delivery_id()), ["file_id"]
        ).select(*columns, *_DELIVERY_COLUMNS)
        table = warehouse.table(table_name)
        table.create_if_missing(new_rows.schema)
        retained_rows = to_delete.join(table.read(months), ["file_id"], "left_anti")
        table.replace_parts(months, retained_rows.unionByName(new_rows), partition_expr)

    with parse_files(files) as (charges, rejected_lines):
        run_concurrently(
            warehouse.spark,
            lambda: rewrite_partitions(
                outputs.DELIVERED_COSTS, charges, list(COST_COLUMNS)
            ),
            lambda: rewrite_partitions(
                outputs.REJECTED_DELIVERY_LINES, rejected_lines, rejected_lines.columns
            ),
        )
