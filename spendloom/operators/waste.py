"""Identify spend on unused capacity and estimate potential savings."""

from statistics import mean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    floor,
    lag,
    least,
    nth_value,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from spendloom.functions.columns import clamp, or_zero, all_not_null
from spendloom.functions.dates import SATURDAY, is_weekend, month_start, year_month
from spendloom.functions.moments import exceeds
from spendloom.functions.money import (
    cents_to_dollars,
    cents_to_dollars_or_zero,
    mean_dollars,
    total_cents,
)
from spendloom.functions.utilization import (
    OVERPROVISIONED,
    EfficiencyRules,
    valid_utilization,
)
from spendloom.operators.spending_plan import CalendarFactors
from spendloom.operators.summaries import in_trailing_window, get_latest_date
from spendloom.operators.views import compute_efficiency_by, utilization_efficiency
from spendloom.scaling.groups import (
    date_streak_id,
    apply_with_single_shuffle,
    running_total_window,
)
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY, SERIES_KEY


def rightsizing_savings(
    costs: DataFrame,
    days: int = 30,
    peak_percentile: int = 95,
    rules: EfficiencyRules = EfficiencyRules(),
) -> DataFrame:
    """Estimate savings over the last ``days`` days from sizing overprovisioned resources to peak at high utilization.

    The peak percentile is computed from a utilization histogram, which has at most 101 distinct readings per resource.
    """
    valid_costs = costs.filter(all_not_null(*RESOURCE_KEY))
    histogram = (
        valid_costs.filter(in_trailing_window(get_latest_date(costs), days))
        .groupBy(*RESOURCE_KEY, valid_utilization().alias("reading"))
        .agg(count(valid_utilization()).alias("readings"), total_cents().alias("cents"))
    )
    cumulative_count = F.sum("readings").over(
        running_total_window(RESOURCE_KEY, "reading")
    )
    total_count = F.sum("readings").over(Window.partitionBy(*RESOURCE_KEY))
    recent_usage = (
        histogram.withColumn(
            "covers_peak", cumulative_count * 100 >= total_count * peak_percentile
        )
        .groupBy(*RESOURCE_KEY)
        .agg(
            F.min(when(col("covers_peak"), col("reading"))).alias("peak_utilization"),
            cents_to_dollars_or_zero(F.sum("cents")).alias("recent_cost"),
        )
        .filter(all_not_null("peak_utilization"))
    )
    overprovisioned = utilization_efficiency(valid_costs, rules).filter(
        col("efficiency_label") == OVERPROVISIONED
    )
    excess_ratio = 1 - col("peak_utilization") / rules.high_utilization
    saving = or_zero(
        when(
            (excess_ratio > 0) & (col("recent_cost") > 0),
            col("recent_cost") * excess_ratio,
        )
    )
    return recent_usage.join(
        overprovisioned, list(RESOURCE_KEY), "left_semi"
    ).withColumn("saving", saving)


def find_idle_streaks(
    costs: DataFrame, min_days: int = 7, rules: EfficiencyRules = EfficiencyRules()
) -> DataFrame:
    """Find streaks of consecutive days on which a resource's mean valid utilization was low, with their cost.

    Most resources have one charge per day, so map-side partial aggregation would only fill memory and spill.
    """
    streaks = apply_with_single_shuffle(
        costs.filter(all_not_null(*CHARGE_KEY)),
        RESOURCE_KEY,
        lambda df: _aggregate_idle_streaks(df, rules),
    )
    is_ongoing = col("end_date") == costs.agg(F.max("date")).scalar()
    return streaks.filter(col("days") >= min_days).withColumn("ongoing", is_ongoing)


def _aggregate_idle_streaks(charges: DataFrame, rules: EfficiencyRules) -> DataFrame:
    idle_days = (
        charges.groupBy(*CHARGE_KEY)
        .agg(avg(valid_utilization()).alias("load"), total_cents().alias("cents"))
        .filter(col("load") < rules.low_utilization)
    )
    return (
        idle_days.withColumn("run", date_streak_id(RESOURCE_KEY))
        .groupBy(*RESOURCE_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            cents_to_dollars_or_zero(F.sum("cents")).alias("idle_cost"),
        )
        .drop("run")
    )


def estimate_weekend_savings(costs: DataFrame, factors: CalendarFactors) -> DataFrame:
    """Find resources whose weekend-to-weekday cost ratio exceeds the plan's, with their total excess spend."""
    planned_ratio = mean(factors.weekdays[SATURDAY:]) / mean(
        factors.weekdays[:SATURDAY]
    )
    weekday_cost = when(~is_weekend(), col("cost"))
    weekend_cost = when(is_weekend(), col("cost"))
    expected_weekend_mean = col("weekday_mean") * planned_ratio
    return (
        costs.filter(all_not_null(*CHARGE_KEY, "cost"))
        .groupBy(*RESOURCE_KEY)
        .agg(
            mean_dollars(total_cents(weekday_cost), count(weekday_cost)).alias(
                "weekday_mean"
            ),
            mean_dollars(total_cents(weekend_cost), count(weekend_cost)).alias(
                "weekend_mean"
            ),
            count(weekend_cost).alias("weekend_rows"),
        )
        .filter(
            (col("weekday_mean") > 0) & exceeds("weekend_mean", expected_weekend_mean)
        )
        .withColumn(
            "saving",
            (col("weekend_mean") - expected_weekend_mean) * col("weekend_rows"),
        )
    )


def commitment_savings(
    costs: DataFrame, discount_pct: int = 30, days: int = 90
) -> DataFrame:
    """Compute the optimal daily commitment and its savings per team and category over the last ``days`` days.

    A commitment is billed daily at the discounted rate, whether used or not. Each additional dollar saves money
    if it is used on more than ``100 - discount_pct`` percent of the days, so the optimum is an order statistic
    of the daily totals. Teams and categories billed on too few days to save anything are omitted.
    """
    if not 0 < discount_pct < 100:
        raise ValueError(
            f"A discount lies between 0 and 100 percent, unlike {discount_pct}."
        )
    price_pct = 100 - discount_pct
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("cents"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    covered_cents = F.sum(least("cents", "commitment"))
    return (
        costs.filter(
            all_not_null(*SERIES_KEY, "cost")
            & in_trailing_window(get_latest_date(costs), days)
        )
        .groupBy(*SERIES_KEY, "date")
        .agg(total_cents().alias("cents"))
        .filter(col("cents") > 0)
        .withColumn(
            "commitment",
            nth_value("cents", days * price_pct // 100 + 1).over(unbounded_window),
        )
        .filter(all_not_null("commitment"))
        .groupBy(*SERIES_KEY)
        .agg(
            cents_to_dollars(F.max("commitment")).alias("daily_commitment"),
            cents_to_dollars(F.sum("cents")).alias("recent_cost"),
            cents_to_dollars(covered_cents).alias("covered_cost"),
            cents_to_dollars(
                (covered_cents * 100 - F.max("commitment") * days * price_pct) / 100
            ).alias("saving"),
        )
    )


def find_efficiency_label_changes(
    costs: DataFrame, rules: EfficiencyRules = EfficiencyRules()
) -> DataFrame:
    """Find the months in which a resource's efficiency label differs from that of its previous billed month."""
    resource_window = Window.partitionBy(*RESOURCE_KEY).orderBy("month_start")
    return (
        compute_efficiency_by(
            costs.filter(all_not_null(*CHARGE_KEY)),
            [*RESOURCE_KEY, month_start().alias("month_start")],
            rules,
        )
        .select(
            *RESOURCE_KEY,
            year_month("month_start").alias("year_month"),
            "efficiency_label",
            year_month(lag("month_start").over(resource_window)).alias(
                "prev_year_month"
            ),
            lag("efficiency_label").over(resource_window).alias("prev_label"),
        )
        .filter(col("efficiency_label") != col("prev_label"))
    )


def build_cost_utilization_heatmap(
    costs: DataFrame,
    utilization_step: int = 10,
    cost_step: int = 100,
    max_cost_bucket: int = 2000,
) -> DataFrame:
    """Count resources and sum their spend by category, mean utilization bucket and mean cost bucket."""

    def bucketize(column: str, step: int, max_bucket: int) -> Column:
        return clamp(floor(col(column) / step) * step, 0, max_bucket).cast("int")

    return (
        utilization_efficiency(costs)
        .filter(all_not_null("avg_utilization", "avg_daily_cost"))
        .groupBy(
            "resource_category",
            bucketize(
                "avg_utilization", utilization_step, 100 - utilization_step
            ).alias("utilization_from"),
            bucketize("avg_daily_cost", cost_step, max_cost_bucket).alias("cost_from"),
        )
        .agg(
            count("*").alias("resources"),
            cents_to_dollars(total_cents("total_cost")).alias("total_cost"),
        )
    )


def compute_cost_utilization_correlation(
    costs: DataFrame, min_readings: int = 30
) -> DataFrame:
    """Compute each resource's cost-utilization correlation and regression slope in dollars per percentage point."""
    both_vary = (F.min("cost") < F.max("cost")) & (
        F.min("utilization") < F.max("utilization")
    )
    covariance = when(both_vary, covar_pop("cost", "utilization"))
    return (
        costs.filter(
            all_not_null(*RESOURCE_KEY, "cost") & col("utilization").between(0, 100)
        )
        .groupBy(*RESOURCE_KEY)
        .agg(
            count("*").alias("readings"),
            try_divide(
                covariance, sqrt(var_pop("cost") * var_pop("utilization"))
            ).alias("correlation"),
            try_divide(covariance, var_pop("utilization")).alias("cost_per_point"),
        )
        .filter(col("readings") >= min_readings)
    )
