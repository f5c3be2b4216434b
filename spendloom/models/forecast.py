"""Daily spend forecasts per team and category: a level times weekly profile, seasonal and event factors.

Level and profile are medians, so they are robust to spikes and credits. The profile is fitted on the full
history, weighted towards recent weeks. A series has one total per day, regardless of the number of charges.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    get,
    greatest,
    lit,
    median,
    percentile,
    row_number,
    try_divide,
    weekday,
    when,
)

from spendloom.functions.columns import all_not_null
from spendloom.functions.money import cents_to_dollars, mean_dollars, total_cents
from spendloom.operators.events import with_event_multiplier
from spendloom.operators.spending_plan import (
    WEEKDAYS,
    CalendarFactors,
    expand_series_by_day,
)
from spendloom.operators.summaries import in_trailing_window, get_latest_date
from spendloom.schema import SERIES_KEY

# A week's weight in the profile decays exponentially with this half-life, from LATEST_WEIGHT down to 1.
HALF_LIFE_WEEKS = 6
LATEST_WEIGHT = 1024

LEVEL_DAYS = 14
ACTIVE_DAYS = 28


def forecast_spend(
    costs: DataFrame,
    factors: CalendarFactors,
    events: DataFrame,
    as_of: datetime.date | None = None,
    horizon_days: int = 28,
) -> DataFrame:
    """Return ``forecast_cost`` for the ``horizon_days`` days after ``as_of`` (default: the latest charge date).

    Uses only charges up to ``as_of`` and covers each team and category with spend in the last four weeks.
    ``naive_cost``, the mean daily total of those weeks, is the baseline for evaluating the model.
    """
    as_of = as_of or _get_latest_spend_date(costs)
    models = _fit_series_models(costs, factors, events, as_of)
    weekday_factor = coalesce(get("profile", weekday("date")), factors.of_weekday())
    expected_cost = (
        cents_to_dollars("level")
        * weekday_factor
        * factors.of_month()
        * col("event_multiplier")
    )
    forecast = greatest(coalesce(expected_cost, "naive_cost"), lit(0.0))
    return expand_series_by_day(
        models, events, as_of + datetime.timedelta(days=1), horizon_days
    ).select("date", *SERIES_KEY, forecast.alias("forecast_cost"), "naive_cost")


def backtest_forecast(
    costs: DataFrame,
    factors: CalendarFactors,
    events: DataFrame,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast the last ``horizon_days`` days from earlier data and join each day's ``actual_cost``."""
    latest_date = _get_latest_spend_date(costs)
    forecast = forecast_spend(
        costs,
        factors,
        events,
        latest_date - datetime.timedelta(days=horizon_days),
        horizon_days,
    )
    held_out = _aggregate_daily_totals(
        costs.filter(in_trailing_window(latest_date, horizon_days))
    )
    actuals = held_out.select(
        "date", *SERIES_KEY, cents_to_dollars("cents").alias("actual_cost")
    )
    return forecast.join(actuals, ["date", *SERIES_KEY], "left")


def _get_latest_spend_date(costs: DataFrame) -> datetime.date:
    return get_latest_date(costs.filter(all_not_null(*SERIES_KEY, "cost")))


def _aggregate_daily_totals(costs: DataFrame) -> DataFrame:
    return (
        costs.filter(all_not_null(*SERIES_KEY, "cost"))
        .groupBy("date", *SERIES_KEY)
        .agg(total_cents().alias("cents"))
    )


def _fit_series_models(
    costs: DataFrame, factors: CalendarFactors, events: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Fit each active series' current ``level`` and its ``profile`` of weekday spend relative to the weekly median."""
    history = with_event_multiplier(
        _aggregate_daily_totals(costs.filter(col("date") <= lit(as_of))), events
    )
    age_days = datediff(lit(as_of), "date")
    weekly_median = median("plain").over(Window.partitionBy(*SERIES_KEY, "week"))
    weight = ceil(LATEST_WEIGHT * F.pow(0.5, col("week") / HALF_LIFE_WEEKS))
    profile = percentile("relative", 0.5, weight).over(
        Window.partitionBy(*SERIES_KEY, "weekday")
    )
    recent_cents = when(age_days < ACTIVE_DAYS, col("cents"))
    return (
        history.withColumns(
            {
                "plain": col("cents") / factors.of_month() / col("event_multiplier"),
                "week": floor(age_days / 7),
                "weekday": weekday("date"),
                "recency": row_number().over(
                    Window.partitionBy(*SERIES_KEY).orderBy(desc("date"))
                ),
            }
        )
        .withColumn(
            "relative",
            when(
                (weekly_median > 0) & (col("plain") >= 0), col("plain") / weekly_median
            ),
        )
        .withColumn("profile", coalesce(profile, factors.of_weekday()))
        .groupBy(*SERIES_KEY)
        .agg(
            median(
                when(col("recency") <= LEVEL_DAYS, try_divide("plain", "profile"))
            ).alias("level"),
            array(
                *(
                    F.max(when(col("weekday") == day, col("profile")))
                    for day in WEEKDAYS
                )
            ).alias("profile"),
            mean_dollars(F.sum(recent_cents), count(recent_cents)).alias("naive_cost"),
        )
        .filter(all_not_null("naive_cost"))
    )
