"""A snapshot of the cost table for downstream consumers, saved with the DDL for its seven views."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans.catalog import COST_TABLE
from spendloom.plans.view_statements import (
    identifier,
    qualify_name,
    save_statements,
    build_view_ddl,
    build_all_view_ddl,
)
from spendloom.sources.folders import Folder
from spendloom.sources.stored import StoredTable


class Snapshot:
    """A stored table with a DDL script that registers it in any Spark session: ``spark-sql -i <path>/views.sql``.

    The script defines ``cost_data`` as a view over one version's files. Readers stay pinned to that version,
    regardless of later loads, until they rerun the script.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._table = StoredTable(spark, self._folder.qualified_path())

    def take(self, costs: DataFrame, run_id: str | None = None) -> DataFrame:
        """Write the snapshot unless this run already has, save its DDL, and return its rows.

        The snapshot shares no files with the source and is published atomically. If the job fails between
        writing the data and saving the DDL, the script points to the previous snapshot until this is retried.
        """
        if run_id is None or self._table.run_id() != run_id:
            self._table.replace(costs, run_id=run_id)
        save_statements(self._folder, self.statements())
        return self._table.read()

    def statements(self, schema: str | None = None) -> list[str]:
        """Return the DDL for ``cost_data`` and its views in ``schema``, or as temporary views if it is omitted."""
        folders = list(self._table.folders().values())
        if len(folders) != 1:
            raise FileNotFoundError(
                f"No snapshot has been taken at {self._folder.path}."
            )
        base_view_ddl = build_view_ddl(
            COST_TABLE, f" SELECT * FROM parquet.{identifier(folders[0])}", schema
        )
        return [base_view_ddl, *build_all_view_ddl(COST_TABLE, schema)]

    def attach(self, schema: str) -> None:
        """Register the current snapshot and its views in a schema visible to other sessions. No data is copied."""
        for statement in (
            f"CREATE SCHEMA IF NOT EXISTS {qualify_name(schema)}",
            *self.statements(schema),
        ):
            self.spark.sql(statement)
