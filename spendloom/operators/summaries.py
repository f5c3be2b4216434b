"""Cost table profiling: calendar helpers, load checks and summary statistics by team and month."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lit,
    month,
    struct,
)

from spendloom.functions.columns import or_zero, all_not_null
from spendloom.functions.dates import is_weekend, quarter_label
from spendloom.functions.money import (
    cents_to_dollars,
    cents_to_dollars_or_zero,
    rounded_quotient,
    total_cents,
)
from spendloom.functions.utilization import OVERPROVISIONED
from spendloom.operators.baselines import CRITICAL
from spendloom.operators.views import compute_anomalies_and_efficiency, resource_totals


def get_latest_date(costs: DataFrame) -> datetime.date:
    """Collect the table's latest date, so that filters can use it as a literal and benefit from file skipping.

    Falls back to 1970-01-01 if the table has no dates, in which case no date filter would match a row anyway.
    """
    return costs.agg(F.max("date")).first()[0] or datetime.date(1970, 1, 1)


def in_trailing_window(end_date: datetime.date, days: int) -> Column:
    """Check whether the row's ``date`` is within the ``days`` days ending on ``end_date``, inclusive."""
    return col("date").between(date_sub(lit(end_date), days - 1), lit(end_date))


def calendar_columns() -> dict[str, Column]:
    """Return the expressions that derive the cost table's three calendar columns from ``date``."""
    return {
        "is_weekend": is_weekend(),
        "month": month("date"),
        "quarter": quarter_label(),
    }


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Derive ``is_weekend``, ``month`` and ``quarter`` from ``date``, overwriting them if they exist."""
    return df.withColumns(calendar_columns())


def load_checks(costs: DataFrame) -> DataFrame:
    """Return one row of record, anomaly and overprovisioned resource counts for sanity-checking a load."""
    resources = resource_totals(costs)
    anomalies, efficiency = compute_anomalies_and_efficiency(costs, resources)
    overprovisioned = efficiency.filter(col("efficiency_label") == OVERPROVISIONED)
    anomaly_counts = anomalies.agg(
        count("*").alias("anomalies"),
        count_if(col("severity") == CRITICAL).alias("critical_anomalies"),
    )
    return anomaly_counts.select(
        resources.rows.agg(or_zero(F.sum("records"))).scalar().alias("raw_records"),
        "anomalies",
        "critical_anomalies",
        overprovisioned.agg(count("*")).scalar().alias("overprovisioned"),
    )


def profile_team_costs(costs: DataFrame) -> DataFrame:
    """Compute the min, mean, max and total cost for each non-null team. The mean is rounded half to even."""
    return (
        costs.filter(all_not_null("team"))
        .groupBy("team")
        .agg(
            F.min("cost").alias("min_cost"),
            cents_to_dollars(
                rounded_quotient(total_cents(), count("cost"), half_even=True)
            ).alias("mean_cost"),
            F.max("cost").alias("max_cost"),
            cents_to_dollars_or_zero(total_cents()).alias("total_cost"),
        )
    )


def monthly_total_spend(costs: DataFrame) -> DataFrame:
    """Sum spend by the stored ``month`` column, across all years, to show seasonality."""
    return (
        costs.filter(all_not_null("month"))
        .groupBy("month")
        .agg(cents_to_dollars_or_zero(total_cents()).alias("total_cost"))
    )


def profile_column_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, data type, non-null count and the total row count."""
    by_position = df.toDF(
        *(f"column_{position}" for position in range(1, len(df.columns) + 1))
    )
    column_profiles = [
        struct(
            lit(field.name),
            lit(position),
            lit(field.dataType.simpleString()),
            count(f"column_{position}"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    profile_schema = "array<struct<column_name: string, position: int, data_type: string, filled: bigint>>"
    counts = by_position.agg(
        count("*").alias("records"),
        array(*column_profiles).cast(profile_schema).alias("columns"),
    )
    return counts.select(inline("columns"), "records")
