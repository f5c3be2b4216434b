"""The seven reporting views that dashboards are built on.

The views do not clean the cost table: names are matched exactly, nulls form their own group, duplicate rows
are counted, and the stored calendar columns are not validated. Every window runs over aggregated rows, so
partition size is bounded by the date range regardless of charge volume. Instead of raw charges, a view can take
:class:`Totals` pre-aggregated by at least its grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from spendloom.functions.columns import ColumnOrName, ascending, descending_order
from spendloom.functions.dates import month_start, year_month
from spendloom.functions.moments import round_with_tolerance
from spendloom.functions.money import (
    cents_to_dollars,
    mean_dollars,
    rounded_percent,
    rounded_quotient,
)
from spendloom.functions.utilization import EfficiencyRules
from spendloom.operators.baselines import (
    AlertThresholds,
    detect_anomalous_charges,
    baseline_threshold,
    build_baseline_lookup,
)
from spendloom.operators.totals import Totals, mean_utilization
from spendloom.scaling.groups import running_total_window
from spendloom.scaling.lookup import LookupTable, equi_join
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY, SERIES_KEY


def daily_cost_summary(costs: DataFrame | Totals) -> DataFrame:
    """Compute spend and mean utilization per day, team and category, with an all-time running total."""
    daily_totals = Totals.of(costs).by("date", *SERIES_KEY, "quarter")
    cumulative_window = running_total_window(SERIES_KEY, *ascending("date", "quarter"))
    return daily_totals.select(
        "date",
        *SERIES_KEY,
        "quarter",
        cents_to_dollars("cents").alias("total_cost"),
        mean_utilization(),
        cents_to_dollars(F.sum("cents").over(cumulative_window)).alias(
            "running_total_cost"
        ),
    )


def monthly_cost_trend(costs: DataFrame | Totals) -> DataFrame:
    """Compute spend per month, team and category, with the percent change from the previous month that has data."""
    return compute_trend_from_totals(aggregate_monthly_totals(costs))


def aggregate_monthly_totals(costs: DataFrame | Totals) -> DataFrame:
    """Aggregate ``cents`` and mean utilization at the grain of the monthly trend."""
    monthly_totals = Totals.of(costs).by(
        month_start().alias("month_start"), "quarter", *SERIES_KEY
    )
    return monthly_totals.select(
        "month_start", "quarter", *SERIES_KEY, "cents", mean_utilization()
    )


def compute_trend_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the trend from :func:`aggregate_monthly_totals` output, which must cover every month of each series."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        *ascending("month_start", "quarter")
    )
    return totals.withColumn("previous", lag("cents").over(series_window)).select(
        "month_start",
        year_month("month_start").alias("year_month"),
        "quarter",
        *SERIES_KEY,
        cents_to_dollars("cents").alias("total_cost"),
        "avg_utilization",
        cents_to_dollars("previous").alias("prev_month_cost"),
        rounded_percent(col("cents") - col("previous"), "previous").alias(
            "mom_pct_change"
        ),
    )


def team_cost_share(costs: DataFrame | Totals) -> DataFrame:
    """Compute each team and category's share of quarterly spend. ``quarter`` has no year, so years are combined."""
    series_totals = (
        Totals.of(costs)
        .by(*SERIES_KEY, "quarter")
        .select(*SERIES_KEY, "quarter", "cents")
    )
    quarter_totals = series_totals.groupBy("quarter").agg(
        F.sum("cents").alias("quarter_cents")
    )
    return equi_join(
        series_totals, quarter_totals, ["quarter"], "inner", null_safe=True
    ).select(
        *SERIES_KEY,
        "quarter",
        cents_to_dollars("cents").alias("total_cost"),
        rounded_percent("cents", "quarter_cents").alias("pct_of_quarter_spend"),
    )


def find_unsorted_anomalies(
    costs: DataFrame,
    levels: AlertThresholds = AlertThresholds(),
    baselines: LookupTable | None = None,
) -> DataFrame:
    """Return the rows of :func:`cost_anomalies` unsorted, for callers that rank or count them themselves."""
    return detect_anomalous_charges(costs, levels, baselines).select(
        *CHARGE_KEY,
        "cost",
        cents_to_dollars("baseline_rounded_mean").alias("baseline_mean"),
        round_with_tolerance(baseline_threshold(levels.warning)).alias(
            "anomaly_threshold"
        ),
        round_with_tolerance("z_score").alias("z_score"),
        "severity",
    )


def cost_anomalies(
    costs: DataFrame, levels: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return charges far above the all-time mean of their team and category, sorted by descending cost."""
    return sort_by_cost_desc(find_unsorted_anomalies(costs, levels))


def sort_by_cost_desc(anomalies: DataFrame) -> DataFrame:
    """Sort by descending cost. A global sort reads its input twice, so shuffle first to avoid rescanning all charges."""
    return anomalies.hint("rebalance", *CHARGE_KEY).orderBy(
        *descending_order("cost", *CHARGE_KEY)
    )


def resource_totals(costs: DataFrame) -> Totals:
    """Materialize the per-resource aggregates used for both the efficiency labels and the anomaly baselines."""
    return Totals.of(costs).stored_by(*RESOURCE_KEY, spread=True)


def compute_anomalies_and_efficiency(
    costs: DataFrame, resources: Totals | None = None
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`find_unsorted_anomalies` and :func:`utilization_efficiency` with two cost table scans in total."""
    resources = resources or resource_totals(costs)
    return find_unsorted_anomalies(
        costs, baselines=build_baseline_lookup(resources)
    ), utilization_efficiency(resources)


def compute_efficiency_by(
    costs: DataFrame | Totals,
    keys: Sequence[ColumnOrName],
    rules: EfficiencyRules = EfficiencyRules(),
) -> DataFrame:
    """Compute the mean cost per charge, mean utilization, total cost and efficiency label of each group."""
    group_totals = Totals.of(costs).by(*keys)
    return group_totals.select(
        *group_totals.columns[: len(keys)],
        mean_dollars("cents", "priced").alias("avg_daily_cost"),
        mean_utilization(),
        cents_to_dollars("cents").alias("total_cost"),
    ).withColumn("efficiency_label", rules.label("avg_utilization", "avg_daily_cost"))


def utilization_efficiency(
    costs: DataFrame | Totals, rules: EfficiencyRules = EfficiencyRules()
) -> DataFrame:
    """Label each resource by its all-time averages. High cost with low utilization is labelled overprovisioned."""
    return compute_efficiency_by(costs, RESOURCE_KEY, rules)


def weekend_vs_weekday(costs: DataFrame | Totals) -> DataFrame:
    """Compute mean cost, total spend and row count per team and category, split by weekend and weekday."""
    day_type_totals = Totals.of(costs).by(*SERIES_KEY, "is_weekend")
    return day_type_totals.select(
        *SERIES_KEY,
        "is_weekend",
        cents_to_dollars(rounded_quotient("cents", "priced")).alias("avg_cost"),
        cents_to_dollars("cents").alias("total_cost"),
        col("records").alias("record_count"),
    )


def top_expensive_days(costs: DataFrame | Totals, n: int = 10) -> DataFrame:
    """Return the ``n`` days with the highest spend. ``resource_count`` is the day's row count."""
    return (
        Totals.of(costs)
        .by("date")
        .select(
            "date",
            cents_to_dollars("cents").alias("total_daily_spend"),
            col("records").alias("resource_count"),
        )
        .orderBy(*descending_order("total_daily_spend", "date"))
        .limit(n)
    )
