"""Queries that publish the cost table and its views to downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendloom.operators.updates import as_versioned, merge_updates
from spendloom.plans import archiving, catalog, publishing
from spendloom.plans.shared_catalog import SharedCatalog
from spendloom.plans.warehouse import Warehouse
from spendloom.scaling.scratch import new_scratch_dir
from spendloom.sources.inputs import read_costs, read_updates, table_path
from spendloom.sources.stored import StoredTable, month_partition


def publish_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cost table, snapshot it and return the snapshot's monthly control totals."""
    return publishing.publish_costs(
        read_costs(spark, data_dir), Warehouse(spark, new_scratch_dir(spark, "publish"))
    )


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cost table and its views in Spark SQL and describe their columns."""
    catalog.register_views(read_costs(spark, data_dir))
    return catalog.describe_registered(spark)


def verify_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views, validate them and reconcile them against the cost table."""
    catalog.register_views(read_costs(spark, data_dir))
    return catalog.verify_views(spark)


def export_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven views as CSV, using the cost table in ``data_dir`` as the snapshot."""
    return publishing.export_views(
        spark, table_path(data_dir, "cost_data"), new_scratch_dir(spark, "exports")
    )


def shared_cost_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's view totals as read by another session, before and after merging the update feed."""
    shared_catalog = SharedCatalog(
        spark, "spendloom_trial", new_scratch_dir(spark, "catalog")
    )
    reader_session = spark.newSession()

    def get_view_totals(stage: str) -> DataFrame:
        return shared_catalog.view_totals(reader_session).select(
            lit(stage).alias("stage"), "*"
        )

    shared_catalog.publish(read_costs(spark, data_dir))
    before_df = get_view_totals("before")
    shared_catalog.replace_rows(
        merge_updates(
            as_versioned(shared_catalog.costs()), read_updates(spark, data_dir)
        )
    )
    return before_df.union(get_view_totals("after"))


def archive_old_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cost table, archive months before its latest year of data and return totals for both tables."""
    live_table, archive_table = (
        StoredTable(spark, new_scratch_dir(spark, name)) for name in ("live", "archive")
    )
    live_table.replace(read_costs(spark, data_dir), part=month_partition())
    return archiving.archive_old_costs(live_table, archive_table)
