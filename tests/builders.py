"""Test helpers for building input rows, tables and files. All names and amounts are synthetic."""

import datetime
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom.schema import COST_COLUMNS, COST_SCHEMA, INPUT_SCHEMAS, UPDATE_SCHEMA
from spendloom.sources.csv_export import CsvExport
from spendloom.sources.stored import StoredTable

HEADER = ",".join(COST_COLUMNS)
NEUTRAL_FACTORS = {
    "month_factors": [(month, 1.0) for month in range(1, 13)],
    "weekday_factors": [(weekday, 1.0) for weekday in range(7)],
}


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def day(value: str | int | None) -> datetime.date | None:
    """Return a date from an ISO string or a day offset from Monday 2024-01-01."""
    if isinstance(value, int):
        return datetime.date(2024, 1, 1) + datetime.timedelta(days=value)
    return value and datetime.date.fromisoformat(value)


def timestamp_at_hour(hours: float) -> datetime.datetime:
    """Return the timestamp the given number of hours after 2024-12-01 00:00."""
    return datetime.datetime(2024, 12, 1) + datetime.timedelta(hours=hours)


def charge(
    cost=1.0,
    date=0,
    team="atlas",
    category="Compute",
    name="vm-1",
    utilization=50,
    **overrides,
) -> tuple:
    """Build a cost table row. Calendar columns are derived from the date unless overridden."""
    charge_date = day(date)
    calendar = dict.fromkeys(("is_weekend", "month", "quarter"))
    if charge_date:
        calendar.update(
            is_weekend=charge_date.weekday() >= 5,
            month=charge_date.month,
            quarter=f"Q{(charge_date.month + 2) // 3}",
        )
    return (
        charge_date,
        team,
        category,
        name,
        cost,
        utilization,
        *(calendar | overrides).values(),
    )


def update(update_id: int, hours: float, *args, **kwargs) -> tuple:
    """Build a feed record received at :func:`timestamp_at_hour`. Remaining arguments are passed to :func:`charge`."""
    return (update_id, timestamp_at_hour(hours), *charge(*args, **kwargs))


def _arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows and a schema or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def make_costs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of cost rows."""
    return make_df(spark, rows, COST_SCHEMA)


def make_updates_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of feed records."""
    return make_df(spark, rows, UPDATE_SCHEMA)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    """Write one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, schema), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files with the given lines to ``folder`` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def csv_line(row: Sequence) -> str:
    """Format a row as a CSV line. Values must not require quoting."""
    return ",".join("" if value is None else str(value) for value in row)


@contextmanager
def spark_settings(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_committing(monkeypatch, table_name: str) -> Iterator[None]:
    """Simulate a job failure after the given table's new files are written but before they are committed."""
    original_table_commit = StoredTable._commit
    original_export_commit = CsvExport._commit

    def failing_table_commit(table: StoredTable, version) -> None:
        if table.path.endswith(f"/{table_name}") and version.parts:
            raise SimulatedStop
        original_table_commit(table, version)

    def failing_export_commit(export: CsvExport, staging_dir: str) -> None:
        if export.path.endswith(f"/{table_name}"):
            raise SimulatedStop
        original_export_commit(export, staging_dir)

    with monkeypatch.context() as patch:
        patch.setattr(CsvExport, "_commit", failing_export_commit)
        patch.setattr(StoredTable, "_commit", failing_table_commit)
        yield
