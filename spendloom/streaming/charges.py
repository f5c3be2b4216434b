"""Streaming jobs that maintain the latest version of each charge in the feed and the totals derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    date_add,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from spendloom.functions.columns import or_zero, all_not_null
from spendloom.functions.dates import month_start, year_month
from spendloom.functions.money import (
    HIGH_UNIT,
    WIDE_INTEGER,
    cents_as_double,
    cents_to_dollars,
    split_high_low,
    total_cents,
)
from spendloom.operators.updates import (
    ARRIVAL_ORDER_COLUMNS,
    VERSIONED_COLUMNS,
    has_charge_key,
)
from spendloom.scaling.lookup import LookupTable
from spendloom.schema import CHARGE_KEY, COST_COLUMNS, SERIES_KEY, UPDATE_SCHEMA
from spendloom.streaming.job import KeyedSink, StreamJob
from spendloom.streaming.retraction import build_charge_changelog

_DAYS_OF_A_MONTH = range(1, 32)


class CurrentCharges(StreamJob):
    """Maintains the latest version of each charge. Records with an incomplete key are deduplicated and quarantined."""

    _KEY = (*CHARGE_KEY, "set_aside_id")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = StructType([*UPDATE_SCHEMA]).add("set_aside_id", "long")
        self._records = KeyedSink(self, "current_charges", self._KEY, schema)

    def changes(self, stream: DataFrame) -> DataFrame:
        keyed_df = stream.withColumn(
            "set_aside_id", when(~has_charge_key(), col("update_id"))
        )
        version = struct(
            *ARRIVAL_ORDER_COLUMNS,
            *(name for name in COST_COLUMNS if name not in CHARGE_KEY)
        )
        return (
            keyed_df.groupBy(*self._KEY)
            .agg(F.max(version).alias("newest"))
            .select(*self._KEY, "newest.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._records.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self._records.read()
            .filter(isnull("set_aside_id"))
            .select(*VERSIONED_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the records quarantined for having an incomplete key."""
        return (
            self._records.read()
            .filter(all_not_null("set_aside_id"))
            .drop("set_aside_id")
        )


class DailySpend(StreamJob):
    """Maintains totals per day, team and category. A restatement retracts the previous amount."""

    _COLUMNS = """
        date date, team string, resource_category string, resources long, total_cost double, avg_utilization double
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._summary = KeyedSink(
            self, "daily_spend", ("date", *SERIES_KEY), self._COLUMNS
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        sign = col("sign")
        cost_count, utilization_count = (
            F.sum(when(all_not_null(name), sign)) for name in ("cost", "utilization")
        )
        daily_groups = build_charge_changelog(stream, self.state_stores()).groupBy(
            "date", *SERIES_KEY
        )
        return daily_groups.agg(
            F.sum(sign).alias("resources"),
            when(cost_count > 0, cents_to_dollars(total_cents(times=sign))).alias(
                "total_cost"
            ),
            try_divide(F.sum(sign * col("utilization")), utilization_count).alias(
                "avg_utilization"
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._summary.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._summary.read()


class BudgetAlerts(StreamJob):
    """Maintains alerts for months over budget. An alert clears if a restatement brings the month back within budget.

    The state holds daily sums per team, category and month, from which each updated month is re-evaluated. Each sum
    is split into two 64-bit integers because wide arithmetic is slow, and is null for a day with no records.
    """

    _COLUMNS = """
        year_month string, team string, resource_category string,
        monthly_cost double, month_cost double, crossed_on date
    """

    def __init__(self, spark: SparkSession, output_dir: str, rates: DataFrame):
        super().__init__(spark, output_dir)
        self._rates = LookupTable(rates)
        self._months = KeyedSink(
            self, "budget_alerts", ("year_month", *SERIES_KEY), self._COLUMNS
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        high, low = (
            part * col("sign")
            for part in split_high_low(cents_as_double(or_zero("cost")))
        )
        changelog_df = build_charge_changelog(stream, self.state_stores())
        amounts_df = changelog_df.withColumns(
            {"high": high, "low": low, "day": F.day("date")}
        )
        daily_sums = (
            struct(
                *(
                    F.sum(when(col("day") == day, col(name))).alias(name)
                    for name in ("high", "low")
                )
            )
            for day in _DAYS_OF_A_MONTH
        )
        return amounts_df.groupBy(month_start().alias("first"), *SERIES_KEY).agg(
            array(*daily_sums).alias("days")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def accumulate_day(acc: Column, daily_sum: Column) -> Column:
            spent_cents = acc["spent"] + or_zero(
                daily_sum["high"].cast(WIDE_INTEGER) * HIGH_UNIT + daily_sum["low"]
            )
            exceeds_budget = daily_sum["low"].isNotNull() & (
                cents_to_dollars(spent_cents) > col("monthly_cost")
            )
            crossed_on = coalesce(acc["crossed_on"], when(exceeds_budget, acc["date"]))
            return _month_to_date_status(
                date_add(acc["date"], 1), spent_cents, crossed_on
            )

        initial = _month_to_date_status(
            col("first"), lit(0).cast(WIDE_INTEGER), lit(None).cast("date")
        )
        monthly_df = self._rates.join(batch_df, SERIES_KEY, "left").withColumn(
            "end", aggregate("days", initial, accumulate_day)
        )
        output_columns = {
            "year_month": year_month("first"),
            "month_cost": cents_to_dollars("end.spent"),
        }
        self._months.upsert(
            monthly_df.withColumns(output_columns).select("*", "end.crossed_on"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._months.read().filter(col("month_cost") > col("monthly_cost"))


def _month_to_date_status(
    date: Column, spent_cents: Column, crossed_on: Column
) -> Column:
    """Build the month-to-date accumulator as of the start of ``date``."""
    return struct(
        date.alias("date"), spent_cents.alias("spent"), crossed_on.alias("crossed_on")
    )
