"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators.spending_plan import CalendarFactors, SpendingPlan
from spendloom.schema import INPUT_SCHEMAS, UPDATE_SCHEMA
from spendloom.sources.file_stream import build_file_stream_reader


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with an explicit schema, so no files are opened until an action runs."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily charges."""
    return read_table(spark, data_dir, "cost_data")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the update feed of new, late-arriving and restated charges."""
    return read_table(spark, data_dir, "cost_updates")


def stream_updates(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the update feed, picking up files as they are added to the table."""
    reader = build_file_stream_reader(spark, files_per_batch).schema(UPDATE_SCHEMA)
    # Use a glob pattern to support single-file tables, which the streaming source would otherwise reject.
    return reader.parquet(table_path(data_dir, "{cost_updates}"))


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the planned monthly spend for each team and category."""
    return read_table(spark, data_dir, "base_rates")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the periods of planned extra spend."""
    return read_table(spark, data_dir, "planned_events")


def read_factors(spark: SparkSession, data_dir: str) -> CalendarFactors:
    """Read the plan's month and weekday multipliers."""
    return CalendarFactors(
        read_table(spark, data_dir, "month_factors"),
        read_table(spark, data_dir, "weekday_factors"),
    )


def read_plan(spark: SparkSession, data_dir: str) -> SpendingPlan:
    """Read the complete spending plan."""
    return SpendingPlan(
        rates=read_rates(spark, data_dir),
        growth=read_table(spark, data_dir, "team_growth"),
        factors=read_factors(spark, data_dir),
        events=read_events(spark, data_dir),
    )
