"""Upsert new, late-arriving and restated charges, and report their impact on published metrics.

Each feed record fully replaces the value for its charge key. The latest ``received_at`` wins, with ties broken by
the higher ``update_id``. That record is selected with a max aggregate, so merges are order-independent and idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from spendloom.functions import moments
from spendloom.functions.columns import all_of, all_not_null, union_by_name
from spendloom.functions.money import cents_as_double
from spendloom.operators.baselines import AlertThresholds, compute_series_sums
from spendloom.scaling.groups import OrderedGroups
from spendloom.scaling.key_filter import CANDIDATE_COLUMN, flag_candidate_matches
from spendloom.scaling.lookup import LookupTable
from spendloom.schema import CHARGE_KEY, COST_COLUMNS, SERIES_KEY

ARRIVAL_ORDER_COLUMNS = ("received_at", "update_id")
VERSIONED_COLUMNS = (*COST_COLUMNS, "update_id", "received_at")
_SIDES = ("old", "new")


def has_charge_key() -> Column:
    """Check whether all charge key columns are non-null."""
    return all_not_null(*CHARGE_KEY)


def as_versioned(costs: DataFrame) -> DataFrame:
    """Add the version columns needed to merge updates. A null ``update_id`` marks a row that was never updated."""
    return costs.withColumns(
        {
            "update_id": lit(None).cast("long"),
            "received_at": lit(None).cast("timestamp_ntz"),
        }
    )


def current_charges(updates: DataFrame) -> DataFrame:
    """Return the latest record for each complete charge key. Each task shuffles only one candidate per key."""
    value_columns = [name for name in COST_COLUMNS if name not in CHARGE_KEY]
    return (
        updates.filter(has_charge_key())
        .groupBy(*CHARGE_KEY)
        .agg(F.max(struct(*ARRIVAL_ORDER_COLUMNS, *value_columns)).alias("winner"))
        .select(*CHARGE_KEY, "winner.*")
        .select(*VERSIONED_COLUMNS)
    )


def merge_updates(versioned: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, replacing all rows of each updated key with its latest record. Other rows are unchanged.

    Rows written by earlier updates are deduplicated along with the batch, so replaying an old batch is a no-op.
    A broadcastable batch shuffles only those that match its keys. A larger one shuffles the rows that pass a
    prefilter on its keys, once.
    """
    update_keys = LookupTable(
        updates.filter(has_charge_key()).select(*CHARGE_KEY).distinct()
    )
    is_from_feed = all_not_null("update_id")
    if update_keys.fits_broadcast:
        unchanged = update_keys.join(versioned, CHARGE_KEY, "left_anti")
        prior_updates = update_keys.join(
            versioned.filter(is_from_feed), CHARGE_KEY, "left_semi"
        )
    else:
        flagged = flag_candidate_matches(versioned, update_keys.table, CHARGE_KEY)
        is_candidate = build_min_date_filter(update_keys) & col(CANDIDATE_COLUMN)
        non_candidates, candidates = (
            flagged.filter(condition).drop(CANDIDATE_COLUMN)
            for condition in (~is_candidate | isnull("date"), is_candidate)
        )
        unchanged = non_candidates.unionByName(
            update_keys.join(candidates.filter(~is_from_feed), CHARGE_KEY, "left_anti")
        )
        prior_updates = candidates.filter(is_from_feed)
    return unchanged.unionByName(current_charges(updates.unionByName(prior_updates)))


def build_min_date_filter(keys: LookupTable) -> Column:
    """Match charges on or after the earliest date in ``keys``. The date is a literal to enable file skipping."""
    return col("date") >= lit(keys.table.agg(F.min("date")).first()[0])


def cost_version_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the feed's charges. Each version is valid from its arrival until the next.

    A record starts a new version if it is the first for its key, or if it changes the cost or the utilization.
    """
    ordered_groups = OrderedGroups(CHARGE_KEY, ARRIVAL_ORDER_COLUMNS)
    tracked_values = struct("cost", "utilization")
    records = (
        updates.filter(has_charge_key())
        .select(*CHARGE_KEY, *ARRIVAL_ORDER_COLUMNS, "cost", "utilization")
        .distinct()
    )

    lagged = ordered_groups.with_previous(
        ordered_groups.slice_large(records), "before", tracked_values
    )
    changes = lagged.filter(~col("before").eqNullSafe(tracked_values))
    versions = ordered_groups.with_running_sums(changes, version=lit(1))
    return ordered_groups.with_next(versions, "valid_to", "received_at").select(
        *CHARGE_KEY,
        col("version").cast("int"),
        "update_id",
        "cost",
        "utilization",
        col("received_at").alias("valid_from"),
        "valid_to",
    )


def diff_monthly_trends(old_trend: DataFrame, new_trend: DataFrame) -> DataFrame:
    """Return the monthly trend rows that were added or removed, or whose total or percent change differs."""
    metrics = ("total_cost", "mom_pct_change")
    combined = old_trend.withColumn("is_new", lit(False)).unionByName(
        new_trend.withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    paired = combined.groupBy("year_month", "quarter", *SERIES_KEY).agg(
        when(bool_and(is_new), "added")
        .when(bool_or(is_new), "changed")
        .otherwise("removed")
        .alias("change"),
        *(
            F.max(when(condition, col(metric))).alias(f"{side}_{metric}")
            for metric in metrics
            for side, condition in (("old", ~is_new), ("new", is_new))
        ),
    )
    is_unchanged = all_of(
        col(f"old_{metric}").eqNullSafe(col(f"new_{metric}")) for metric in metrics
    )
    return paired.filter((col("change") != "changed") | ~is_unchanged)


def find_reclassified_anomalies(
    costs: DataFrame, updates: DataFrame, levels: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Find the charge keys whose alert is raised, is cleared or changes severity once the updates are merged.

    ``updated`` is false where the charge itself was not updated and only its baseline changed. The merged
    table is never built: a single join scores every charge against both its old and its new baseline.
    """
    latest_updates = LookupTable(current_charges(updates).select(*CHARGE_KEY, "cost"))
    existing = costs.filter(all_not_null(*SERIES_KEY, "cost")).select(
        *CHARGE_KEY, "cost"
    )
    charges = union_by_name(
        [
            existing.withColumn("fed", lit(False)),
            latest_updates.table.withColumn("fed", lit(True)),
        ]
    )
    amount = cents_as_double()
    old_z, new_z = (
        moments.z_score(amount, f"{side}_count", f"{side}_total", f"{side}_deviation")
        for side in _SIDES
    )
    is_from_feed = col("fed")
    is_updated = bool_or("fed")

    def max_severity(z_score: Column) -> Column:
        return coalesce(levels.severity(F.max(z_score)), lit("NONE"))

    return (
        LookupTable(_compute_old_and_new_baselines(existing, latest_updates))
        .join(charges, SERIES_KEY)
        .filter(is_from_feed | levels.is_anomaly(greatest(old_z, new_z)))
        .groupBy(*CHARGE_KEY)
        .agg(
            max_severity(when(~is_from_feed, old_z)).alias("old_severity"),
            when(is_updated, max_severity(when(is_from_feed, new_z)))
            .otherwise(max_severity(new_z))
            .alias("new_severity"),
            is_updated.alias("updated"),
        )
        .filter(col("old_severity") != col("new_severity"))
    )


def _compute_old_and_new_baselines(
    existing: DataFrame, latest_updates: LookupTable
) -> DataFrame:
    """Compute old and new count, total and stddev per series. Sums are exact, so replaced rows can be subtracted."""
    replaced = latest_updates.join(
        existing.filter(build_min_date_filter(latest_updates)), CHARGE_KEY, "left_semi"
    )
    weighted_sums = union_by_name(
        compute_series_sums(df).withColumns(
            {"old": lit(old_weight), "new": lit(new_weight)}
        )
        for df, old_weight, new_weight in (
            (existing, 1, 1),
            (replaced, 0, -1),
            (latest_updates.table, 0, 1),
        )
    )
    aggregates = []
    for side in _SIDES:
        count, total, *squares = (
            F.sum(col(side) * col(name)) for name in moments.MOMENT_COLUMNS
        )
        stddev = moments.sample_stddev(count, total, *squares)
        aggregates += [
            count.alias(f"{side}_count"),
            total.alias(f"{side}_total"),
            stddev.alias(f"{side}_deviation"),
        ]
    return weighted_sums.groupBy(*SERIES_KEY).agg(*aggregates)
