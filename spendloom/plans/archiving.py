"""Move older months to an archive to keep the live cost table small.

The two tables cannot be updated atomically, so each move has an ID that the archive records from the time it
receives the rows until they are removed from the live table. The next run checks the live table's version history
for that ID to decide whether to commit or roll back an interrupted move, even if other jobs have written since.
"""

import logging
import uuid

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, date_sub, isnull, lit

from spendloom.functions.columns import union_by_name
from spendloom.functions.dates import month_start, year_month
from spendloom.functions.money import cents_to_dollars_or_zero, total_cents
from spendloom.schema import SERIES_KEY
from spendloom.sources.folders import Folder
from spendloom.sources.stored import (
    StoredTable,
    month_partition,
    collect_partition_names,
)

RETENTION_DAYS = 365

_log = logging.getLogger(__name__)


def archive_old_costs(
    live: StoredTable, archive: StoredTable, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Archive months that end before the table's last ``retention_days`` days, and return both tables' monthly totals.

    Rows with a null date are not moved. An archive belongs to one live table and retains data from earlier runs.
    The moved rows' files are deleted if this ``live`` instance wrote them. Files from earlier runs are left to
    the retention policy and listed by :meth:`StoredTable.superseded_folders`.
    """
    if retention_days < 1:
        raise ValueError("At least one day has to be kept.")
    if (
        len(
            {
                Folder(table.spark, table.path).qualified_path()
                for table in (live, archive)
            }
        )
        == 1
    ):
        raise ValueError("The archive needs a location of its own.")
    archive.create_if_missing(live.read().schema)
    _resolve_pending_move(live, archive)
    (cutoff_date,) = (
        live.read()
        .agg(month_start(date_sub(F.max("date"), retention_days - 1)))
        .first()
    )
    _move_to_archive(live, archive, col("date") < lit(cutoff_date))
    _resolve_pending_move(live, archive)
    if remaining_folders := live.free_superseded():
        _log.warning(
            "%d superseded folders of %s are from earlier runs and can now be expired.",
            len(remaining_folders),
            live.path,
        )
    return union_by_name(
        [
            _aggregate_monthly_totals(live, "live"),
            _aggregate_monthly_totals(archive, "archive"),
        ]
    )


def _move_to_archive(live: StoredTable, archive: StoredTable, is_old: Column) -> None:
    """Copy old rows to the archive, verify them, then remove them from ``live``, partitioning it by month if needed."""
    to_archive = live.read().filter(is_old)
    move_id = uuid.uuid4().hex
    if not (months := collect_partition_names(to_archive, month_partition())):
        return
    partitions = [f"{month}_{move_id}" for month in months]
    archive.replace_parts(
        partitions,
        to_archive,
        concat(month_partition(), lit(f"_{move_id}")),
        run_id=move_id,
    )
    archived_totals = _compute_control_totals(archive.read(partitions))
    expected_totals = _compute_control_totals(to_archive)
    if archived_totals != expected_totals:
        raise RuntimeError(
            f"The archive took {archived_totals} instead of {expected_totals}, so the live table keeps its rows."
        )
    if _compute_control_totals(live.read(months)) == archived_totals:
        live.drop_parts(months, run_id=move_id)
    else:
        live.replace(
            live.read().filter(~is_old | isnull("date")),
            part=month_partition(),
            run_id=move_id,
        )


def _resolve_pending_move(live: StoredTable, archive: StoredTable) -> None:
    """Commit the archive's pending move if its rows were removed from the live table; otherwise roll it back."""
    if move_id := archive.run_id():
        pending_partitions = [
            name for name in archive.folders() if name.endswith(f"_{move_id}")
        ]
        archive.drop_parts([] if live.has_version_of(move_id) else pending_partitions)


def _compute_control_totals(costs: DataFrame) -> Row:
    return costs.agg(count("*").alias("records"), total_cents().alias("cents")).first()


def _aggregate_monthly_totals(table: StoredTable, store: str) -> DataFrame:
    return (
        table.read()
        .groupBy(month_start().alias("year_month"), *SERIES_KEY)
        .agg(
            count("*").alias("record_count"),
            cents_to_dollars_or_zero(total_cents()).alias("total_cost"),
        )
        .withColumn("year_month", year_month("year_month"))
        .select(lit(store).alias("store"), "*")
    )
