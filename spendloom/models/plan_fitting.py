"""Fit the spending plan's growth rates and monthly rates to actual spend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, exp, log, median, regr_slope

from spendloom.functions.columns import all_not_null
from spendloom.functions.money import cents_to_dollars, total_cents
from spendloom.operators.events import with_event_multiplier
from spendloom.operators.spending_plan import DAYS_PER_MONTH, SpendingPlan
from spendloom.operators.summaries import in_trailing_window, get_latest_date
from spendloom.schema import SERIES_KEY


def fit_team_growth(
    costs: DataFrame, plan: SpendingPlan, min_days: int = 60
) -> DataFrame:
    """Return each team's fitted and planned annual growth factors.

    The fitted factor is the exponentiated slope of a log-linear least-squares fit to the team's positive
    daily totals, after the plan's seasonal and weekday factors are divided out.
    """
    log_level = log(col("total") / plan.factors.of_day())
    return (
        costs.filter(all_not_null("date", "team", "cost"))
        .groupBy("team", "date")
        .agg(cents_to_dollars(total_cents()).alias("total"))
        .filter(col("total") > 0)
        .select("team", log_level.alias("level"), plan.years_elapsed().alias("years"))
        .groupBy("team")
        .agg(
            count("*").alias("days"),
            exp(regr_slope("level", "years")).alias("fitted_multiple"),
        )
        .filter(col("days") >= min_days)
        .join(
            plan.growth.select(
                "team", (1 + col("annual_growth")).alias("planned_multiple")
            ),
            "team",
            "left",
        )
    )


def fit_base_rates(
    costs: DataFrame, plan: SpendingPlan, lookback_days: int = 90
) -> DataFrame:
    """For each planned rate, return the median monthly rate implied by the last ``lookback_days`` days of spend.

    Each median covers at most ``lookback_days`` values, so it is safe to compute in a single task.
    """
    latest_date = get_latest_date(costs)
    recent_totals = (
        costs.filter(
            all_not_null(*SERIES_KEY, "cost")
            & in_trailing_window(latest_date, lookback_days)
        )
        .groupBy(*SERIES_KEY, "date")
        .agg(cents_to_dollars(total_cents()).alias("total"))
    )
    totals_with_events = with_event_multiplier(recent_totals, plan.events)
    scale = plan.growth_factor() * plan.factors.of_day() * col("event_multiplier")
    return (
        plan.rates_with_growth()
        .join(totals_with_events.hint("merge"), list(SERIES_KEY), "left")
        .groupBy(*SERIES_KEY, "monthly_cost")
        .agg(
            count("total").alias("days"),
            median(DAYS_PER_MONTH * col("total") / scale).alias("fitted_monthly_cost"),
        )
    )
