"""Jobs that incrementally update stored tables from the change feed without recomputing all history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from spendloom.functions.dates import month_start
from spendloom.functions.money import cents
from spendloom.operators import updates as feed
from spendloom.operators.views import (
    monthly_cost_trend,
    aggregate_monthly_totals,
    compute_trend_from_totals,
)
from spendloom.plans import warehouse as outputs
from spendloom.plans.concurrency import run_concurrently
from spendloom.plans.warehouse import Warehouse
from spendloom.scaling.scratch import checkpoint
from spendloom.schema import SERIES_KEY
from spendloom.sources.stored import (
    StoredTable,
    month_partition,
    collect_partition_names,
)


def init_merged_table(costs: DataFrame, warehouse: Warehouse) -> None:
    """Create the upsert target table from ``costs``, partitioned by month, if it does not exist."""
    table = warehouse.table(outputs.MERGED_COSTS)
    if not table.exists():
        table.replace(feed.as_versioned(costs), part=month_partition())


def upsert_updates(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert updates into the stored table and return all its rows. Only affected month partitions are rewritten.

    Batches may arrive out of order or be replayed. Updates with an incomplete key are quarantined.
    """
    table = warehouse.table(outputs.MERGED_COSTS)

    def merge() -> None:
        if months := collect_partition_names(
            updates.filter(feed.has_charge_key()), month_partition()
        ):
            table.replace_parts(
                months,
                feed.merge_updates(table.read(months), updates),
                month_partition(),
            )

    run_concurrently(
        warehouse.spark,
        merge,
        lambda: quarantine_keyless_updates(
            updates, warehouse.table(outputs.KEYLESS_UPDATES)
        ),
    )
    return table.read()


def quarantine_keyless_updates(updates: DataFrame, quarantine: StoredTable) -> None:
    """Quarantine updates with an incomplete charge key, deduplicating redelivered rows."""
    keyless = updates.filter(~feed.has_charge_key())
    partition_expr = month_partition("received_at")
    quarantine.create_if_missing(keyless.schema)
    if months := collect_partition_names(keyless, partition_expr):
        quarantine.replace_parts(
            months,
            quarantine.read(months).unionByName(keyless).distinct(),
            partition_expr,
        )


def init_monthly_trend(costs: DataFrame, warehouse: Warehouse) -> None:
    """Create the monthly trend table from ``costs`` if it does not exist."""
    table = warehouse.table(outputs.MONTHLY_TREND)
    if not table.exists():
        table.replace(monthly_cost_trend(costs))


def refresh_monthly_trend(
    merged_costs: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Recompute the stored trend for teams and categories with updates, and return the changed values.

    ``merged_costs`` must already include the updates. Only months with updates are re-aggregated, and
    files before the earliest of them are skipped. Totals for other months come from the stored trend.
    """
    table = warehouse.table(outputs.MONTHLY_TREND)
    valid_updates = updates.filter(feed.has_charge_key())
    old_trend = table.read()
    months = [
        month for (month,) in valid_updates.select(month_start()).distinct().collect()
    ]
    if not months:
        return feed.diff_monthly_trends(old_trend.limit(0), old_trend.limit(0))

    affected_series = checkpoint(valid_updates.select(*SERIES_KEY).distinct())
    join_keys = list(SERIES_KEY)
    recomputed = aggregate_monthly_totals(
        merged_costs.filter((col("date") >= min(months)) & month_start().isin(months))
    )
    unchanged = old_trend.filter(
        isnull("month_start") | ~col("month_start").isin(months)
    )
    totals = recomputed.unionByName(
        unchanged.withColumn("cents", cents("total_cost")).select(recomputed.columns)
    )
    refreshed = compute_trend_from_totals(
        totals.join(affected_series, join_keys, "left_semi")
    )
    table.replace(
        refreshed.unionByName(old_trend.join(affected_series, join_keys, "left_anti"))
    )
    return feed.diff_monthly_trends(
        *(
            trend.join(affected_series, join_keys, "left_semi")
            for trend in (old_trend, table.read())
        )
    )


def write_version_history(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the history table of charge versions and their validity periods."""
    table = warehouse.table(outputs.VERSION_HISTORY)
    table.replace(feed.cost_version_history(updates))
    return table.read()
