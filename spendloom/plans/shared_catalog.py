"""Publish the cost table and its views as permanent catalog objects for SQL consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spendloom.functions.money import cents_to_dollars_or_zero, total_cents
from spendloom.plans.catalog import COST_TABLE, VIEWS
from spendloom.plans.concurrency import run_reports_concurrently
from spendloom.plans.view_statements import (
    qualify_name,
    save_statements,
    build_all_view_ddl,
)
from spendloom.schema import COST_COLUMNS, COST_SCHEMA
from spendloom.sources.folders import Folder
from spendloom.sources.stored import StoredTable


class SharedCatalog:
    """A catalog schema containing ``cost_data`` and its seven views, with data files stored under ``location``."""

    def __init__(self, spark: SparkSession, schema: str, location: str):
        self.spark = spark
        self._schema = schema
        self._table_name = qualify_name(schema, COST_TABLE)
        self._folder = Folder(spark, location)
        self._stored = StoredTable(spark, self._folder.qualified_path())

    def publish(self, costs: DataFrame) -> None:
        """Create or replace the table and views, and save the view DDL alongside the table."""
        self.replace_rows(costs)
        statements = build_all_view_ddl(COST_TABLE, self._schema)
        for statement in statements:
            self.spark.sql(statement)
        save_statements(self._folder, statements)

    def replace_rows(self, costs: DataFrame) -> None:
        """Write the rows, then update the table location. Readers see the new data after refreshing the table."""
        self._stored.replace(costs.select(*COST_COLUMNS))
        (folder,) = self._stored.folders().values()
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {qualify_name(self._schema)}")
        if self.spark.catalog.tableExists(self._table_name):
            statement = f"ALTER TABLE {self._table_name} SET LOCATION :folder"
        else:
            statement = f"CREATE TABLE {self._table_name} ({COST_SCHEMA.toDDL()}) USING parquet LOCATION :folder"
        self.spark.sql(statement, {"folder": folder})

    def costs(self) -> DataFrame:
        """Return the table's current rows."""
        return self._stored.read()

    def view_totals(self, reader_session: SparkSession) -> DataFrame:
        """Refresh the table in ``reader_session`` and return :func:`view_totals` for that session."""
        reader_session.sql(f"REFRESH TABLE {self._table_name}")
        return view_totals(reader_session, self._schema)


def view_totals(reader_session: SparkSession, schema: str) -> DataFrame:
    """Return the row count, total cost and ratio sum of each view in ``schema``, as seen by ``reader_session``."""

    def compute_totals(name: str) -> DataFrame:
        spec = VIEWS[name]
        ratio_sum = (
            cents_to_dollars_or_zero(total_cents(spec.ratio_column))
            if spec.ratio_column
            else lit(None)
        )
        return reader_session.table(qualify_name(schema, name)).agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            cents_to_dollars_or_zero(total_cents(spec.cost_column)).alias("total_cost"),
            ratio_sum.cast("double").alias("derived_total"),
        )

    return run_reports_concurrently(reader_session, VIEWS, compute_totals)
