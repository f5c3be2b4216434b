"""Spend breakdowns: subtotals, rankings and period-over-period comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    grouping,
    grouping_id,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    trunc,
    when,
    year,
)

from spendloom.functions.columns import descending_order, or_zero, all_not_null
from spendloom.functions.dates import month_start, quarter_label, year_month
from spendloom.functions.money import (
    cents_to_dollars,
    cents_to_dollars_or_zero,
    mean_dollars,
    percent,
    total_cents,
)
from spendloom.functions.utilization import OVERPROVISIONED, EfficiencyRules
from spendloom.operators.baselines import (
    CRITICAL,
    AlertThresholds,
    build_baseline_lookup,
    score_charges,
)
from spendloom.scaling.groups import (
    OrderedGroups,
    top_n_per_group,
    running_total_window,
)
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet
from spendloom.schema import RESOURCE_KEY, SERIES_KEY


def compute_spend_rollup(costs: DataFrame) -> DataFrame:
    """Compute spend, row count and distinct named resources for every grouping set of month, team and category.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for team and 1 for category.
    Pre-aggregating to one row per resource, or per resource and month, turns distinct counts into plain counts.
    """
    per_month = costs.groupBy(month_start().alias("month_start"), *RESOURCE_KEY).agg(
        total_cents().alias("cents"), count("*").alias("rows")
    )
    per_period = per_month.groupingSets(
        [["month_start", *RESOURCE_KEY], RESOURCE_KEY], "month_start", *RESOURCE_KEY
    ).agg(
        grouping("month_start").alias("all_months"),
        F.sum("cents").alias("cents"),
        F.sum("rows").alias("rows"),
    )
    period_keys = ["all_months", "month_start"]
    grouping_sets = [
        [*period_keys, *names]
        for names in (SERIES_KEY, ["team"], ["resource_category"], [])
    ]
    return (
        per_period.groupingSets(grouping_sets, *period_keys, *SERIES_KEY)
        .agg(
            grouping_id().alias("series_level"),
            cents_to_dollars_or_zero(F.sum("cents")).alias("total_cost"),
            F.sum("rows").alias("record_count"),
            count("resource_name").alias("resources"),
        )
        .select(
            (col("all_months") * 4 + col("series_level")).cast("int").alias("level"),
            year_month("month_start").alias("year_month"),
            *SERIES_KEY,
            "total_cost",
            "record_count",
            "resources",
        )
    )


def compute_year_over_year_spend(costs: DataFrame) -> DataFrame:
    """Compute spend, share of total and year-over-year change per calendar quarter, team and category."""
    charges = costs.filter(all_not_null("date", "cost")).withColumn(
        "quarter_start", trunc("date", "quarter")
    )
    totals = checkpoint_to_parquet(
        charges.groupBy("quarter_start", *SERIES_KEY).agg(total_cents().alias("cents"))
    )
    company_totals = LookupTable(
        totals.groupBy("quarter_start").agg(F.sum("cents").alias("company_cents"))
    )
    prior_year_window = (
        Window.partitionBy(*SERIES_KEY, "quarter").orderBy("year").rangeBetween(-1, -1)
    )
    labeled_totals = totals.withColumns(
        {"year": year("quarter_start"), "quarter": quarter_label("quarter_start")}
    )
    with_prior_year = labeled_totals.withColumn(
        "prior", F.max("cents").over(prior_year_window)
    )
    return company_totals.join(with_prior_year, ["quarter_start"]).select(
        "year",
        "quarter",
        *SERIES_KEY,
        cents_to_dollars("cents").alias("total_cost"),
        percent("cents", "company_cents").alias("share_pct"),
        cents_to_dollars("prior").alias("prior_year_cost"),
        percent(col("cents") - col("prior"), "prior").alias("yoy_pct_change"),
    )


def rolling_spend(costs: DataFrame, window_sizes: Sequence[int] = (7, 30)) -> DataFrame:
    """Compute gap-filled daily spend per team and category, with a rolling total for each window size in days.

    Each rolling total is the difference of two running totals, so runtime does not depend on the window size.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    daily_totals = (
        costs.filter(all_not_null("date", *SERIES_KEY))
        .groupBy(*SERIES_KEY, "date")
        .agg(total_cents().alias("cents"))
    )
    gap_filled = (
        daily_totals.withColumn(
            "until", coalesce(date_sub(lead("date").over(series_window), 1), "date")
        )
        .select(
            *SERIES_KEY,
            "cents",
            posexplode(sequence("date", "until")).alias("days_since_billed", "date"),
        )
        .withColumn("has_data", col("days_since_billed") == 0)
        .withColumn("cents", or_zero(when(col("has_data"), col("cents"))))
        .withColumn(
            "running", F.sum("cents").over(running_total_window(SERIES_KEY, "date"))
        )
    )
    rolling_totals = [
        cents_to_dollars(
            col("running") - lag("running", days, 0).over(series_window)
        ).alias(f"cost_{days}d")
        for days in window_sizes
    ]
    return gap_filled.select(
        "date",
        *SERIES_KEY,
        "has_data",
        cents_to_dollars("cents").alias("daily_cost"),
        *rolling_totals,
    )


def spend_change_drivers(costs: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` spend increases and decreases by team and category for each month after the first."""
    charges = costs.filter(all_not_null("date", "cost"))
    change = or_zero("cents") - or_zero("previous")
    monthly_changes = (
        _compare_with_previous_month(charges, SERIES_KEY)
        .filter(
            (col("month_start") > charges.agg(F.min("date")).scalar()) & (change != 0)
        )
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
    )
    return top_n_per_group(
        monthly_changes,
        n,
        descending_order(F.abs(change), *SERIES_KEY),
        by=["month_start", "direction"],
    ).select(
        year_month("month_start").alias("year_month"),
        "direction",
        "place",
        *SERIES_KEY,
        cents_to_dollars_or_zero("previous").alias("prev_cost"),
        cents_to_dollars_or_zero("cents").alias("total_cost"),
        cents_to_dollars(change).alias("cost_change"),
    )


def compute_team_spend_bridge(costs: DataFrame) -> DataFrame:
    """Split each team's month-over-month spend change into new resources, retired resources, increases and decreases."""
    current = col("cents")
    previous = col("previous")
    components = {
        "prev_cost": previous,
        "new_cost": when(previous.isNull(), current),
        "retired_cost": when(current.isNull(), previous),
        "increase": when(current > previous, current - previous),
        "decrease": when(current < previous, previous - current),
        "total_cost": current,
    }
    return (
        _compare_with_previous_month(
            costs.filter(all_not_null("date", "team", "cost")), RESOURCE_KEY
        )
        .groupBy("team", "month_start")
        .agg(
            *(
                cents_to_dollars_or_zero(F.sum(amount)).alias(name)
                for name, amount in components.items()
            )
        )
        .select("team", year_month("month_start").alias("year_month"), *components)
    )


def _compare_with_previous_month(charges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's monthly ``cents`` and the ``previous`` calendar month's total, null where missing.

    A group also gets a row for the month after it was last present, unless the data ends before that.
    """
    monthly_totals = charges.groupBy(*keys, month_start().alias("billed_month")).agg(
        total_cents().alias("amount")
    )
    exploded_months = posexplode(
        array("billed_month", add_months("billed_month", 1))
    ).alias("age", "month_start")
    return (
        monthly_totals.select(*keys, "amount", exploded_months)
        .filter(col("month_start") <= charges.agg(F.max("date")).scalar())
        .groupBy(*keys, "month_start")
        .agg(
            F.sum(when(col("age") == 0, col("amount"))).alias("cents"),
            F.sum(when(col("age") == 1, col("amount"))).alias("previous"),
        )
    )


def compute_spend_concentration(costs: DataFrame) -> DataFrame:
    """Rank the resources with positive spend, highest first, and compute their cumulative share of that spend."""
    resource_totals = (
        costs.groupBy(*RESOURCE_KEY)
        .agg(total_cents().alias("cents"))
        .filter(col("cents") > 0)
    )
    ranking = OrderedGroups([], descending_order("cents", *RESOURCE_KEY))
    sliced = ranking.slice_all(resource_totals)
    cumulative_share = (
        col("cumulative").cast("double") / sliced.agg(F.sum("cents")).scalar()
    )
    return ranking.with_running_sums(sliced, place=lit(1), cumulative="cents").select(
        *RESOURCE_KEY,
        cents_to_dollars("cents").alias("total_cost"),
        "place",
        (cumulative_share * 100).alias("cumulative_pct"),
    )


def top_resources_per_team(costs: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` resources by cost per team and month, with their share of the team's monthly spend."""
    group_keys = ["team", "month_start"]
    resource_totals = (
        costs.filter(all_not_null("date", "team", "cost"))
        .groupBy(month_start().alias("month_start"), *RESOURCE_KEY)
        .agg(total_cents().alias("cents"))
    )
    team_totals = resource_totals.groupBy(*group_keys).agg(
        F.sum("cents").alias("team_cents")
    )
    return (
        top_n_per_group(
            resource_totals,
            n,
            descending_order("cents", "resource_category", "resource_name"),
            by=group_keys,
        )
        .join(team_totals.hint("merge"), group_keys)
        .select(
            "team",
            year_month("month_start").alias("year_month"),
            "place",
            "resource_category",
            "resource_name",
            cents_to_dollars("cents").alias("total_cost"),
            percent("cents", "team_cents").alias("share_pct"),
        )
    )


def team_scorecard(
    costs: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
    rules: EfficiencyRules = EfficiencyRules(),
) -> DataFrame:
    """One line per team: its share of the bill, weekend spend, anomalies and overprovisioned resources."""

    def sum_cents_if(condition: Column) -> Column:
        return total_cents(when(condition, col("cost")))

    efficiency_label = rules.label(
        avg("utilization"), mean_dollars(total_cents(), count("cost"))
    )
    resource_metrics = (
        score_charges(costs, build_baseline_lookup(costs), thresholds)
        .groupBy(*RESOURCE_KEY)
        .agg(
            total_cents().alias("cents"),
            sum_cents_if(col("is_weekend")).alias("weekend_cents"),
            count("severity").alias("anomalies"),
            count_if(col("severity") == CRITICAL).alias("critical_anomalies"),
            sum_cents_if(all_not_null("severity")).alias("anomaly_cents"),
            (efficiency_label == OVERPROVISIONED).alias("wasteful"),
        )
    )
    return resource_metrics.groupBy("team").agg(
        cents_to_dollars_or_zero(F.sum("cents")).alias("total_cost"),
        percent(or_zero(F.sum("cents")), costs.agg(total_cents()).scalar()).alias(
            "share_pct"
        ),
        cents_to_dollars_or_zero(F.sum("weekend_cents")).alias("weekend_cost"),
        F.sum("anomalies").alias("anomalies"),
        F.sum("critical_anomalies").alias("critical_anomalies"),
        cents_to_dollars_or_zero(F.sum("anomaly_cents")).alias("anomaly_cost"),
        count("*").alias("resources"),
        count_if("wasteful").alias("overprovisioned"),
        cents_to_dollars_or_zero(F.sum(when(col("wasteful"), col("cents")))).alias(
            "overprovisioned_cost"
        ),
    )
