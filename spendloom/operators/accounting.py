"""Accounting reports: team chargeback and post-close billing adjustments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    isnull,
    last_day,
    struct,
    when,
)

from spendloom.functions.columns import or_zero, all_not_null, union_by_name
from spendloom.functions.dates import month_start, year_month
from spendloom.functions.money import (
    WIDE_INTEGER,
    cents,
    cents_to_dollars,
    cents_to_dollars_or_zero,
    rounded_quotient,
    total_cents,
)
from spendloom.operators.updates import (
    ARRIVAL_ORDER_COLUMNS,
    has_charge_key,
    build_min_date_filter,
)
from spendloom.scaling.groups import OrderedGroups
from spendloom.scaling.lookup import LookupTable
from spendloom.schema import CHARGE_KEY, SERIES_KEY

_ALLOCATION_KEY = ("month_start", "resource_category")


def compute_team_chargeback(costs: DataFrame) -> DataFrame:
    """Compute each team's chargeback per month and category: direct spend plus a share of untagged spend.

    Untagged spend is allocated in proportion to the teams' positive totals. Each share is the difference of
    two rounded running totals, ordered by team name, so it is within a cent of the exact share and the shares
    sum exactly. The null team's row has an offsetting allocation, or retains the untagged spend if no team
    has a positive total.
    """
    ordered_teams = OrderedGroups(_ALLOCATION_KEY, ["team"])
    totals = ordered_teams.slice_all(
        costs.filter(all_not_null("cost"))
        .groupBy(month_start().alias("month_start"), *SERIES_KEY)
        .agg(total_cents().alias("direct"))
        .withColumn(
            "weight",
            when(all_not_null("team") & (col("direct") > 0), col("direct")).otherwise(
                0
            ),
        )
    )
    cost_pools = totals.groupBy(*_ALLOCATION_KEY).agg(
        or_zero(F.sum(when(isnull("team"), col("direct")))).alias("untagged"),
        F.sum("weight").alias("weights"),
    )

    def allocate_untagged(weight: Column) -> Column:
        return or_zero(
            rounded_quotient(col("untagged").cast(WIDE_INTEGER) * weight, "weights")
        )

    share = allocate_untagged(col("reached")) - allocate_untagged(
        col("reached") - col("weight")
    )
    return (
        LookupTable(cost_pools)
        .join(
            ordered_teams.with_running_sums(totals, reached="weight"),
            _ALLOCATION_KEY,
            null_safe=True,
        )
        .withColumn(
            "allocated",
            when(all_not_null("team"), share).otherwise(
                -allocate_untagged(col("weights"))
            ),
        )
        .select(
            year_month("month_start").alias("year_month"),
            *SERIES_KEY,
            cents_to_dollars("direct").alias("direct_cost"),
            cents_to_dollars("allocated").alias("allocated_cost"),
            cents_to_dollars(col("direct") + col("allocated")).alias("charged_cost"),
        )
    )


def post_close_adjustments(
    costs: DataFrame, updates: DataFrame, grace_days: int = 3
) -> DataFrame:
    """Summarize cost changes received after month-end close, per month, team and category.

    A month closes ``grace_days`` full days after its last day and includes the stored costs and the updates
    received by then. A charge is *late* if it first arrived after the close, and *restated* if its amount has
    changed since. Null costs count as 0, and reverted changes are ignored.
    """
    received_by_close = col("received_at").cast("date") <= date_add(
        last_day("date"), grace_days
    )
    version = struct(*ARRIVAL_ORDER_COLUMNS, or_zero(cents()).alias("cents"))
    post_close_updates = LookupTable(
        updates.filter(has_charge_key())
        .groupBy(*CHARGE_KEY)
        .agg(
            F.max(when(received_by_close, version))["cents"].alias("fed"),
            F.max(version)["cents"].alias("now"),
        )
        .filter(~col("fed").eqNullSafe(col("now")))
    )
    stored = costs.filter(build_min_date_filter(post_close_updates)).select(
        *CHARGE_KEY, or_zero(cents()).alias("stored")
    )
    is_late = isnull("at_close")
    change = col("now") - or_zero("at_close")
    return (
        union_by_name(
            [
                post_close_updates.table,
                post_close_updates.join(stored, CHARGE_KEY, "left_semi"),
            ]
        )
        .groupBy(*CHARGE_KEY)
        .agg(
            coalesce(F.max("fed"), F.sum("stored")).alias("at_close"),
            F.max("now").alias("now"),
        )
        .filter(change != 0)
        .groupBy(year_month().alias("year_month"), *SERIES_KEY)
        .agg(
            count_if(is_late).alias("late_charges"),
            cents_to_dollars_or_zero(F.sum(when(is_late, change))).alias("late_cost"),
            count_if(~is_late).alias("restated_charges"),
            cents_to_dollars_or_zero(F.sum(when(~is_late, change))).alias(
                "restated_cost"
            ),
            cents_to_dollars(F.sum(change)).alias("cost_change"),
        )
    )
