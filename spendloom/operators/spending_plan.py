"""The spending plan and the daily cost projections derived from it."""

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    month,
    raise_error,
    sequence,
    weekday,
    when,
)

from spendloom import settings
from spendloom.functions.money import round_to_cents
from spendloom.operators.events import with_event_multiplier
from spendloom.operators.summaries import with_calendar_columns
from spendloom.schema import SERIES_KEY

DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365
MONTHS = range(1, 13)
WEEKDAYS = range(7)


@dataclass(frozen=True)
class CalendarFactors:
    """Cost multiplier tables keyed by ``month`` (1 to 12) and by ``weekday`` (Monday is 0).

    The 19 factors are inlined as query literals, which avoids two joins wherever they are used.
    """

    month_table: DataFrame
    weekday_table: DataFrame

    @cached_property
    def months(self) -> list[float]:
        """The factors from January to December."""
        return _collect_factors(self.month_table, "month", MONTHS)

    @cached_property
    def weekdays(self) -> list[float]:
        """The factors from Monday to Sunday."""
        return _collect_factors(self.weekday_table, "weekday", WEEKDAYS)

    def of_month(self) -> Column:
        """Return the month factor for the row's ``date``."""
        return get(lit(self.months), month("date") - 1)

    def of_weekday(self) -> Column:
        """Return the weekday factor for the row's ``date``."""
        return get(lit(self.weekdays), weekday("date"))

    def of_day(self) -> Column:
        """Return the product of the month and weekday factors for the row's ``date``."""
        return self.of_month() * self.of_weekday()


def _collect_factors(table: DataFrame, key: str, periods: range) -> list[float]:
    """Collect one factor per period. Filtering and grouping first bounds the rows sent to the driver."""
    in_range = table.filter(col(key).between(periods[0], periods[-1]))
    factors = dict(
        in_range.groupBy(key)
        .agg(when(F.min("factor") == F.max("factor"), F.max("factor")))
        .collect()
    )
    invalid_periods = [period for period in periods if factors.get(period) is None]
    if invalid_periods:
        raise ValueError(
            f"The plan needs exactly one factor for {key} {', '.join(map(str, invalid_periods))}."
        )
    return [float(factors[period]) for period in periods]


@dataclass(frozen=True)
class SpendingPlan:
    """Monthly ``rates`` per team and category as of ``base_date``, with growth, calendar and event adjustments."""

    rates: DataFrame
    growth: DataFrame
    factors: CalendarFactors
    events: DataFrame
    base_date: datetime.date = datetime.date(2024, 1, 1)

    def rates_with_growth(self) -> DataFrame:
        """Join each rate to its team's ``annual_growth``. A missing value fails the query instead of dropping the row."""
        missing_growth_error = raise_error(
            concat(lit("The plan has no growth rate for team "), col("team"))
        )
        joined = self.rates.join(self.growth, "team", "left")
        return joined.withColumn(
            "annual_growth", coalesce("annual_growth", missing_growth_error)
        )

    def years_elapsed(self) -> Column:
        """Return the years from the base date to the row's ``date``, negative for earlier dates."""
        return datediff("date", lit(self.base_date)) / DAYS_PER_YEAR

    def growth_factor(self) -> Column:
        """Return the multiplier from compounding ``annual_growth`` between the base date and the row's ``date``."""
        return F.pow(1 + col("annual_growth"), self.years_elapsed())


def explode_dates(start: datetime.date, days: int) -> Column:
    """Return a generator expression that emits ``days`` consecutive dates from ``start``."""
    if days < 1:
        raise ValueError(f"A period needs at least one day, not {days}.")
    return explode(sequence(lit(start), date_add(lit(start), days - 1)))


def expand_series_by_day(
    series: DataFrame, events: DataFrame, start: datetime.date, days: int
) -> DataFrame:
    """Expand each team and category to one row per ``date`` in the period, with that day's ``event_multiplier``."""
    spark = series.sparkSession
    # Repartition before the explode: Spark sizes tasks by their input, which here is far smaller than their output.
    repartitioned = series.repartition(
        settings.get_shuffle_partitions(spark), *SERIES_KEY
    )
    daily = repartitioned.withColumn("date", explode_dates(start, days))
    return with_event_multiplier(daily, events)


def project_costs(
    plan: SpendingPlan,
    start: datetime.date | None = None,
    days: int = DAYS_PER_YEAR,
    min_cost: float = 10.0,
) -> DataFrame:
    """Project the daily cost of each planned team and category from ``start``, which defaults to the base date.

    The monthly rate is divided by 30 and multiplied by the growth, month, weekday and event factors, in that
    order. The result is floored at ``min_cost`` and rounded to cents.
    """
    daily = expand_series_by_day(
        plan.rates_with_growth(), plan.events, start or plan.base_date, days
    )
    expected = (
        col("monthly_cost")
        / DAYS_PER_MONTH
        * plan.growth_factor()
        * plan.factors.of_month()
        * plan.factors.of_weekday()
        * col("event_multiplier")
    )
    floored = daily.select(
        "date", *SERIES_KEY, greatest(expected, lit(min_cost)).alias("expected_cost")
    )
    return with_calendar_columns(
        floored.withColumn("expected_cost", round_to_cents("expected_cost"))
    )
