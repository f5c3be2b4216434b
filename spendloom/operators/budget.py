"""Budget reports that compare actual spend with the spending plan."""

import calendar
import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, lit, when

from spendloom.functions.columns import (
    ColumnOrName,
    or_zero,
    all_not_null,
    union_by_name,
)
from spendloom.functions.dates import month_start, year_month
from spendloom.functions.money import (
    WIDE_INTEGER,
    cents_to_dollars,
    cents_to_dollars_or_zero,
    percent,
    total_cents,
)
from spendloom.functions.text import normalize_name
from spendloom.operators.spending_plan import (
    DAYS_PER_YEAR,
    CalendarFactors,
    SpendingPlan,
    expand_series_by_day,
    project_costs,
)
from spendloom.operators.summaries import get_latest_date
from spendloom.scaling.groups import running_total_window
from spendloom.scaling.lookup import LookupTable
from spendloom.schema import SERIES_KEY


def plan_vs_actual(costs: DataFrame, plan: SpendingPlan) -> DataFrame:
    """Compare planned and actual spend per month, team and category, for the plan year up to the latest charge.

    Unplanned spend and plans with no spend are both included, so each column sums to its full total.
    """
    end_date = min(get_latest_date(costs), _end_of_plan_year(plan))
    totals = _aggregate_planned_and_actual(
        costs, plan, end_date, [month_start().alias("month_start"), *SERIES_KEY]
    )
    variance = col("actual") - col("planned")
    return totals.select(
        year_month("month_start").alias("year_month"),
        *SERIES_KEY,
        cents_to_dollars("planned").alias("planned_cost"),
        cents_to_dollars("actual").alias("actual_cost"),
        cents_to_dollars(variance).alias("variance"),
        percent(variance, "planned").alias("variance_pct"),
    )


def compute_budget_burn_dates(
    costs: DataFrame, plan: SpendingPlan, thresholds: Sequence[int] = (50, 80, 100)
) -> DataFrame:
    """Find the planned and actual dates on which each team first reaches each percentage of its annual plan."""
    cumulative_window = running_total_window(["team"], "date")
    cumulative_spend = (
        _aggregate_planned_and_actual(
            costs.filter(all_not_null("team")),
            plan,
            _end_of_plan_year(plan),
            ["team", "date"],
        )
        .select(
            "team",
            "date",
            F.sum("planned").over(cumulative_window).alias("planned"),
            F.sum("actual").over(cumulative_window).alias("actual"),
            F.sum("planned").over(Window.partitionBy("team")).alias("annual"),
        )
        .filter(col("annual") > 0)
        .withColumn("threshold_pct", explode(lit(list(thresholds))))
    )

    def find_threshold_date(spend_col: str) -> Column:
        threshold_reached = col(spend_col).cast(WIDE_INTEGER) * 100 >= col(
            "annual"
        ).cast(WIDE_INTEGER) * col("threshold_pct")
        return F.min(when(threshold_reached, col("date")))

    return (
        cumulative_spend.groupBy("team", "threshold_pct")
        .agg(
            cents_to_dollars(F.max("annual")).alias("annual_plan"),
            find_threshold_date("planned").alias("planned_date"),
            find_threshold_date("actual").alias("actual_date"),
        )
        .withColumn("days_early", datediff("planned_date", "actual_date"))
    )


def _end_of_plan_year(plan: SpendingPlan) -> datetime.date:
    return plan.base_date + datetime.timedelta(days=DAYS_PER_YEAR - 1)


def _aggregate_planned_and_actual(
    costs: DataFrame,
    plan: SpendingPlan,
    end_date: datetime.date,
    keys: Sequence[ColumnOrName],
) -> DataFrame:
    """Sum ``planned`` and ``actual`` cents per group. Using a union needs one shuffle and avoids an outer join."""
    planned = project_costs(plan).select(
        "date", *SERIES_KEY, col("expected_cost").alias("planned")
    )
    actual = costs.select("date", *SERIES_KEY, col("cost").alias("actual"))
    return (
        union_by_name([planned, actual])
        .filter(col("date").between(lit(plan.base_date), lit(end_date)))
        .groupBy(*keys)
        .agg(
            or_zero(total_cents("planned")).alias("planned"),
            or_zero(total_cents("actual")).alias("actual"),
        )
    )


def month_end_forecast(
    costs: DataFrame, factors: CalendarFactors, events: DataFrame
) -> DataFrame:
    """Forecast the latest month's total from month-to-date spend, weighting days by weekday and planned events."""
    as_of = get_latest_date(costs)
    start_date = as_of.replace(day=1)
    month_to_date = (
        costs.filter(
            all_not_null(*SERIES_KEY, "cost") & (col("date") >= lit(start_date))
        )
        .groupBy(*SERIES_KEY)
        .agg(cents_to_dollars(total_cents()).alias("month_to_date"))
    )
    weight = factors.of_weekday() * col("event_multiplier")
    elapsed_weight = F.sum(when(col("date") <= lit(as_of), weight))
    return (
        expand_series_by_day(
            month_to_date,
            events,
            start_date,
            calendar.monthrange(as_of.year, as_of.month)[1],
        )
        .groupBy(*SERIES_KEY)
        .agg(
            lit(as_of).alias("as_of"),
            F.max("month_to_date").alias("month_to_date"),
            (F.max("month_to_date") * (F.sum(weight) / elapsed_weight)).alias(
                "forecast_cost"
            ),
        )
    )


def budget_alerts(charges: DataFrame, rates: LookupTable) -> DataFrame:
    """Return the months in which a team and category's spend exceeds its monthly rate, with the date it first did."""
    daily_totals = (
        charges.filter(all_not_null("date", *SERIES_KEY))
        .groupBy(*SERIES_KEY, "date")
        .agg(or_zero(total_cents()).alias("cents"))
        .withColumn("year_month", year_month())
    )
    month_to_date = cents_to_dollars(
        F.sum("cents").over(running_total_window(["year_month", *SERIES_KEY], "date"))
    )
    return (
        rates.join(daily_totals, SERIES_KEY)
        .withColumn("over_rate", month_to_date > col("monthly_cost"))
        .groupBy("year_month", *SERIES_KEY, "monthly_cost")
        .agg(
            cents_to_dollars(F.sum("cents")).alias("month_cost"),
            F.min(when(col("over_rate"), col("date"))).alias("crossed_on"),
        )
        .filter(col("month_cost") > col("monthly_cost"))
    )


def find_unplanned_spend(costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Find spend with no matching rate and classify it as untagged, a misspelt team name, or unplanned."""
    unmatched_spend = (
        costs.groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("record_count"),
            cents_to_dollars_or_zero(total_cents()).alias("total_cost"),
        )
        .join(rates, list(SERIES_KEY), "left_anti")
        .withColumn("spelling", normalize_name("team"))
    )
    suggestions = (
        rates.withColumn("spelling", normalize_name("team"))
        .groupBy("spelling", "resource_category")
        .agg(F.min("team").alias("suggested_team"))
    )
    reason = (
        when(~all_not_null(*SERIES_KEY), "untagged")
        .when(all_not_null("suggested_team"), "misspelt")
        .otherwise("unplanned")
    )
    return unmatched_spend.join(
        suggestions, ["spelling", "resource_category"], "left"
    ).select(
        *SERIES_KEY,
        reason.alias("reason"),
        "suggested_team",
        "record_count",
        "total_cost",
    )
